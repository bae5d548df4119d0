"""Pipeline that converts raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input table directory. Its result is
checkpointed to Parquet, so losing an executor only recomputes part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from demandcast.llm import decontamination, jobs, language, packing, pii, simhash
from demandcast.sources.scratch import make_application_folder, scratch_scope
from demandcast.sources.tables import table_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, contains no letters or has an ambiguous language.

    If no document has a language label to train on, no language can be identified and all documents are dropped.
    """
    return language.filter_identified_languages(docs, jobs.corpus_language_model(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate each SimHash group, keeping one row with the smallest id. Rows with a null id are dropped."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    return decontamination.decontaminate(
        docs, spark.read.parquet(table_path(sf_dir, "benchmark"))
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with its entity type and recompute ``n_chars``. No documents are dropped."""
    return pii.redact(docs, pii.fit_corpus_tagger(docs)).withColumn(
        "n_chars", length("text").cast("long")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ``ids`` and its position in a 1024-token sequence."""
    return packing.pack_documents(docs, jobs.packing_vocabulary())


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("pii_redaction", redact_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(
    spark: SparkSession, sf_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Empty input produces empty output.

    Each stage writes a new table, named after the stage, to ``output_dir`` (default: the shared checkpoint directory).
    """
    base_dir = output_dir or make_application_folder(spark)
    docs = jobs.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with scratch_scope():
            stage(spark, docs, sf_dir).write.parquet(table_path(base_dir, name))
        docs = spark.read.parquet(table_path(base_dir, name))
    return docs
