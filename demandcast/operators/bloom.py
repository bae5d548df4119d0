"""Bloom filtering to prefilter a large table by join key without shuffling it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, collect_list, expr, get, sort_array, struct

KEYS_PER_WORD = 4

# Maximum filter size in 64-bit words. Exceeding its key capacity only raises the false positive rate.
MAX_WORDS = 2**21


def apply_bloom_filter(
    df: DataFrame, build_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return all rows whose ``keys`` appear in the materialized ``build_df``, with about a 1% false positive rate.

    Uses a blocked Bloom filter in which each key sets three bits of a single word.
    """
    num_words = min(build_df.count() // KEYS_PER_WORD + 1, MAX_WORDS)
    key_hash = f"xxhash64({', '.join(keys)})"
    word_index = expr(f"int(pmod({key_hash} >> 18, {num_words}))")
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, int({key_hash} >> {shift} & 63))" for shift in (0, 6, 12)
        )
    )
    zero_words = build_df.sparkSession.range(num_words).selectExpr("int(id)", "0L")
    by_word = (
        build_df.select(word_index.alias("word"), bitmask.alias("bits"))
        .union(zero_words)
        .groupBy("word")
    )
    sorted_words = sort_array(collect_list(struct("word", "bits")))["bits"]
    bloom_filter = by_word.agg(bit_or("bits").alias("bits")).agg(sorted_words).scalar()
    return df.filter(get(bloom_filter, word_index).bitwiseAND(bitmask) == bitmask)
