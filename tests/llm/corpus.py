"""Small corpora for the tests. All texts are synthetic."""

import random
from collections.abc import Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.datasets import create_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "12345 !!! ###",
    "one",
    "One TWO  three",
    "one two three",
    "one two three",
    "it's  two\n\nlines,\r\n and\N{NO-BREAK SPACE}a \N{IDEOGRAPHIC SPACE} gap ",
    "\N{WRAPPED PRESENT} e\N{COMBINING ACUTE ACCENT} İSTANBUL ΟΔΟΣ 東京に行く \x00 <|endoftext|>",
    "x" * 5_000,
    " ".join(f"word{i % 977}" for i in range(60_000)),
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "bits cell content copy count fingerprint grade ids keep label layout length node offset payload priority row"
    " score segment sequence_id size spans start stream"
).split()


def documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Sequence[int | None] | None = None,
) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text``, with extra columns to expose name collisions in operators."""
    rows = list(zip(range(len(texts)) if ids is None else ids, texts, strict=True))
    return with_conflicting_columns(create_df(spark, rows, "doc_id long, text string"))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("extra")))


def generate_text(
    rng: random.Random,
    num_words: int,
    syllables: Sequence[str] = "ba de fi go ku la me ni po ru".split(),
) -> str:
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def find_connected_components(
    nodes: Sequence[int], edges: Sequence[tuple[int, int]]
) -> dict[int, int]:
    """Compute connected components by propagating the minimum label along edges until convergence."""
    labels = {node: node for node in nodes}
    while pending_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in pending_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
