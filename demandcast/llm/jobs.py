"""Jobs that run the corpus operators on the tables in a data directory, using production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    sha2,
    size,
    transform,
    when,
)

from demandcast.llm import (
    decontamination,
    language,
    neighbours,
    packing,
    pii,
    quality,
    records,
    simhash,
    warc,
)
from demandcast.llm.fitting import is_held_out
from demandcast.llm.pii_patterns import PII_KINDS
from demandcast.llm.tokens import Vocabulary
from demandcast.sources.scratch import make_application_folder
from demandcast.sources.tables import table_path

TOXIC, POOR, GOOD = range(3)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, repartitioning by its key if it has too few partitions for the cores."""
    df = spark.read.parquet(table_path(data_dir, name))
    parallelism = spark.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, df.columns[0])
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def packing_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    return Vocabulary.named(
        "byte_bpe_50k.json", end_id=2, folder=tokenizer_dir, wordwise=True
    )


def record_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    return Vocabulary.named(
        "word_bpe_49k.json", end_id=1, folder=tokenizer_dir, wordwise=True
    )


def graded_ratings(labels: DataFrame) -> DataFrame:
    """Return ``doc_id`` and an ordinal ``grade`` (toxic < poor < good), null where the two labels are inconclusive."""
    quality_grade = when(col("quality") == 0, POOR).when(col("quality") == 1, GOOD)
    grade = when(col("toxic") == 1, TOXIC).when(col("toxic") == 0, quality_grade)
    return labels.select("doc_id", grade.alias("grade"))


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade, its probability of being good, and whether to keep it."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    ratings = graded_ratings(spark.read.parquet(table_path(data_dir, "labels")))
    model = quality.fit_grader(docs, ratings.filter(~is_held_out()))
    return (
        quality.grade_documents(docs, model, min_grade=GOOD)
        .drop("text")
        .withColumn("held_out", is_held_out())
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, *, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Return the top ``k`` other embeddings by inner product for each one whose id is a multiple of ``query_every``.

    Components are first quantised by rounding down to multiples of 1/64, so that scores are exact integers.
    """
    embeddings = spark.read.parquet(table_path(data_dir, "embeddings"))
    vectors = embeddings.select(
        "vec_id", neighbours.quantize("embedding", 64).alias("vector")
    )
    return neighbours.top_k_join(
        vectors.filter(col("vec_id") % query_every == 0), vectors, k, exclude_self=True
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return simhash.find_near_duplicates(read_table(spark, data_dir, "documents"))


def token_records(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Export all documents as binary token records and read back a per-document inventory of the output."""
    output_path = output_dir or make_application_folder(spark)
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    records.export_tokens(docs, output_path, record_vocabulary(tokenizer_dir))
    return records.read_records(spark, output_path, keep_ids=False)


def archived_pages(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives and read back a per-page inventory of the output."""
    output_path = output_dir or make_application_folder(spark)
    warc.archive_pages(spark.read.parquet(table_path(data_dir, "pages")), output_path)
    return warc.read_page_inventory(spark, output_path)


def corpus_language_model(docs: DataFrame) -> language.LanguageModel:
    """Fit a language identification model on the documents outside the holdout set."""
    return language.fit_language_model(docs.filter(~is_held_out()))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and score, with ``ambiguous`` and ``held_out`` flags."""
    docs = read_table(spark, data_dir, "documents")
    predictions = language.identify_languages(docs, corpus_language_model(docs))
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def _format_spans(spans: Column) -> Column:
    return array_join(
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
        ",",
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: pattern match counts by kind, a digest of those matches, and all detected ``spans``."""
    docs = read_table(spark, data_dir, "documents")
    spans_df = docs.select(
        "doc_id", pii.detect_pii("text", pii.fit_corpus_tagger(docs)).alias("spans")
    )
    pattern_spans = F.filter("spans", lambda span: span.by_pattern)

    def count_matches(kind: str) -> Column:
        return (
            size(F.filter(pattern_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    digest = sha2(_format_spans(pattern_spans), 256).alias("base_sha256")
    return spans_df.select(
        "doc_id",
        *map(count_matches, PII_KINDS),
        digest,
        _format_spans(col("spans")).alias("spans"),
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 1024-token training sequences and return the position of each document chunk."""
    docs = read_table(spark, data_dir, "documents")
    return packing.pack_documents(
        docs, packing_vocabulary(tokenizer_dir), keep_ids=False
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains exact or approximate matches of benchmark items, and which items."""
    benchmark = spark.read.parquet(table_path(data_dir, "benchmark"))
    return decontamination.contamination_report(
        read_table(spark, data_dir, "documents"), benchmark
    )
