"""Idempotent streaming sinks that upsert into keyed tables, so micro-batches can be safely replayed."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from demandcast.sources import files
from demandcast.sources.keyed_table import Change, KeyedTable
from demandcast.sources.scratch import scratch_scope

# State grows with key cardinality, so keep it in RocksDB rather than on the heap and checkpoint only the changelog.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def run_stream(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_dir: str,
    every: str | None = None,
) -> None:
    """Process all available input and stop, or run indefinitely if ``every`` is an interval like ``"1 minute"``."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    with _apply_state_defaults(spark):
        query = (
            writer.option("checkpointLocation", checkpoint_dir)
            .trigger(**trigger)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _apply_state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store settings. A query copies the settings when it starts."""
    unset_keys = [key for key in _STATE_DEFAULTS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _STATE_DEFAULTS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def upsert_stream(
    stream_df: DataFrame,
    transforms: Mapping[KeyedTable, Change],
    every: str | None = None,
) -> None:
    """Transform and upsert each micro-batch of a stateless stream into each table in order, exactly once.

    The tables themselves hold the state, so a transform may increment stored values. Each upsert is labelled with its
    batch id; when a batch is replayed after a crash, upserts that were already committed are skipped.
    """

    @scratch_scope()
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        label = f"batch-{batch_id}"
        for table, transform in transforms.items():
            if not table.has_applied(label):
                table.upsert(transform(batch_df), label)

    run_stream(
        stream_df.sparkSession,
        stream_df.writeStream.foreachBatch(process_batch),
        _checkpoint_path(next(iter(transforms))),
        every,
    )


def upsert_deduplicated_stream(
    stream_df: DataFrame,
    id_column: str,
    day: Column,
    table: KeyedTable,
    transform: Change,
    every: str | None = None,
) -> None:
    """Like ``upsert_stream``, but deduplicate by record id across all batches before applying ``transform``.

    Unlike streaming ``dropDuplicates``, this deduplicates map-side before the shuffle, so
    a record that is redelivered many times does not cause skew.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        table.upsert_once(batch_df, id_column, transform, day)

    run_stream(
        table.spark,
        stream_df.writeStream.foreachBatch(process_batch),
        _checkpoint_path(table),
        every,
    )


def upsert_stream_aggregates(
    totals_df: DataFrame,
    table: KeyedTable,
    transform: Change | None = None,
    every: str | None = None,
) -> None:
    """Upsert the groups of a streaming aggregation updated by each micro-batch, applying ``transform`` if given.

    The aggregation emits running totals rather than deltas, so replaying a batch is idempotent.
    """

    def process_batch(updates_df: DataFrame, batch_id: int) -> None:
        if transform is None:
            table.upsert(updates_df, f"batch-{batch_id}")
            return
        # State is only committed once the batch is fully consumed, and a join may skip part of its input.
        updates_df.persist().count()
        try:
            table.upsert(transform(updates_df), f"batch-{batch_id}")
        finally:
            updates_df.unpersist()

    run_stream(
        table.spark,
        totals_df.writeStream.outputMode("update").foreachBatch(process_batch),
        _checkpoint_path(table),
        every,
    )


def _checkpoint_path(table: KeyedTable) -> str:
    """Return the checkpoint path, which is inside the table's folder so that both are moved or dropped together."""
    return files.child(table.folder, "_checkpoint")
