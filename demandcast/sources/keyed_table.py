"""A merge-on-read Parquet table that supports inserts and upserts without rewriting existing data."""

import json
import uuid
from collections.abc import Callable, Iterator, Sequence
from datetime import date
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, row_number
from pyspark.sql.types import StructType

from demandcast.sources import files
from demandcast.sources.scratch import materialize, scratch_scope

MAX_PENDING_WRITES = 16

_LAYOUT_FILE = "_layout.json"
_LEDGER_PREFIX = "records-"
_DEFAULT_DATE = date(1970, 1, 1)

# Transforms incoming rows into the rows to upsert.
Change = Callable[[DataFrame], DataFrame]


class _Commit(NamedTuple):
    """A committed write. Its dot-joined fields form the name of both its data folder and its commit marker."""

    number: str
    kind: str
    token: str
    label: str

    @property
    def name(self) -> str:
        return ".".join(self)

    @property
    def has_ledger(self) -> bool:
        return self.label.startswith(_LEDGER_PREFIX)


class KeyedTable:
    """A single-writer table with one row per key.

    Each write goes to a new Parquet folder and becomes visible only once its commit marker exists, so a crash leaves
    the table unchanged and write cost scales with the batch size rather than the table size. Reads return the
    latest row for each key. After ``MAX_PENDING_WRITES`` commits, the table is compacted into a new snapshot.
    Nothing is ever deleted.

    A commit can be labelled so that a rerun can detect that it has already been applied.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        keys: Sequence[str],
        partition_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.folder = str(folder)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.keys = list(keys)
        self.partition_by = list(partition_by)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "KeyedTable":
        """Open an existing table using its stored schema, keys and partition columns."""
        layout = json.loads(files.read_text(spark, files.child(folder, _LAYOUT_FILE)))
        return cls(
            spark,
            folder,
            StructType.fromJson(layout["schema"]),
            layout["keys"],
            layout["partition_by"],
        )

    def exists(self) -> bool:
        return any(self._writes())

    def has_applied(self, label: str) -> bool:
        return any(self._writes(label))

    def read(self) -> DataFrame:
        """Return the current state of the table. Later commits are not visible in the returned DataFrame."""
        commits = self._current_writes()
        base_dfs = [
            self._rows(commit, self.schema)
            for commit in commits
            if commit.kind != "upsert"
        ]
        upsert_dfs = [
            self._rows(commit, self.schema).withColumn(
                "_write", lit(int(commit.number))
            )
            for commit in commits
            if commit.kind == "upsert"
        ]
        base_df = reduce(DataFrame.union, base_dfs) if base_dfs else self._no_rows()
        if not upsert_dfs:
            return base_df
        updates_df = reduce(DataFrame.union, upsert_dfs)
        if len(upsert_dfs) > 1:
            recency_rank = row_number().over(
                Window.partitionBy(*self.keys).orderBy(desc("_write"))
            )
            updates_df = updates_df.withColumn("_recency", recency_rank).filter(
                "_recency = 1"
            )
        updates_df = updates_df.select(*self.schema.names)
        join_condition = [base_df[key].eqNullSafe(updates_df[key]) for key in self.keys]
        return base_df.join(updates_df, join_condition, "left_anti").union(updates_df)

    def insert(self, rows: DataFrame, label: str = "rows") -> DataFrame:
        """Append rows and return them as written. Their keys must not already exist in the table."""
        return self._commit("insert", rows, label)

    def upsert(self, rows: DataFrame, label: str = "rows") -> DataFrame:
        """Upsert rows, which must be unique by key, and return them as written, including any extra columns.

        The first write has nothing to replace, so it is committed as an insert, which readers do not need to sort.
        """
        return self._commit("upsert" if self.exists() else "insert", rows, label)

    @scratch_scope()
    def upsert_once(
        self,
        records_df: DataFrame,
        id_column: str,
        transform: Change,
        day: Column | None = None,
    ) -> DataFrame:
        """Deduplicate records by id, drop those already processed, apply ``transform`` and upsert the result.

        New ids are written to a ledger named after the upsert's label, so one marker commits the ids and the data
        atomically. ``day`` must be the same date for all duplicates of a record; ledgers are partitioned by it, and
        each batch scans only the partitions in its date range.
        """
        day = coalesce(lit(None) if day is None else day, lit(_DEFAULT_DATE)).alias(
            "day"
        )
        new_df = records_df.dropDuplicates([id_column])
        if (processed_ids_df := self._seen()) is not None:
            min_day, max_day = records_df.agg(F.min(day), F.max(day)).first()
            new_df = new_df.join(
                processed_ids_df.filter(col("day").between(min_day, max_day)),
                id_column,
                "left_anti",
            )
        new_df = materialize(new_df)
        if new_df.isEmpty():
            return transform(new_df).limit(0)
        return self.upsert(
            transform(new_df), self._write_ledger(new_df.select(id_column, day))
        )

    def compact(self) -> None:
        """Compact all commits into one snapshot that can be read without a join, and merge their ledgers into one."""
        processed_ids_df = self._seen()
        self._commit(
            "snapshot",
            self.read(),
            (
                "rows"
                if processed_ids_df is None
                else self._write_ledger(processed_ids_df)
            ),
        )

    def superseded_folders(self) -> list[str]:
        """Return the folders superseded by the latest snapshot, which a retention policy can delete."""
        superseded = sorted(set(self._writes()) - set(self._current_writes()))
        names = [commit.name for commit in superseded] + [
            commit.label for commit in superseded if commit.has_ledger
        ]
        return [self._path(name) for name in names]

    def _seen(self) -> DataFrame | None:
        """Return the id and ``day`` of every processed record, or ``None`` if there are none."""
        ledger_paths = [
            self._path(commit.label)
            for commit in self._current_writes()
            if commit.has_ledger
        ]
        return (
            reduce(DataFrame.union, map(self.spark.read.parquet, ledger_paths))
            if ledger_paths
            else None
        )

    def _write_ledger(self, ids_df: DataFrame) -> str:
        label = _LEDGER_PREFIX + uuid.uuid4().hex
        ids_df.write.partitionBy("day").parquet(self._path(label))
        return label

    def _commit(self, kind: str, rows: DataFrame, label: str) -> DataFrame:
        active_commits = self._current_writes()
        if not active_commits:
            layout = {
                "schema": self.schema.jsonValue(),
                "keys": self.keys,
                "partition_by": self.partition_by,
            }
            files.write_text(self.spark, self._path(_LAYOUT_FILE), json.dumps(layout))
        version = int(active_commits[0].number) + 1 if active_commits else 0
        commit = _Commit(f"{version:010d}", kind, uuid.uuid4().hex[:12], label)
        # Upserts are small relative to the table, so write them unpartitioned to avoid creating many small files.
        rows.write.partitionBy(
            *([] if kind == "upsert" else self.partition_by)
        ).parquet(self._path(commit.name))
        files.touch(self.spark, self._path("_committed", commit.name))
        if kind != "snapshot" and len(active_commits) >= MAX_PENDING_WRITES:
            self.compact()
        return self._rows(commit, rows.schema)

    def _writes(self, label: str = "*") -> Iterator[_Commit]:
        """Yield the commits matching ``label``, newest first."""
        names = files.list_names(self.spark, self._path("_committed"), f"*.*.*.{label}")
        return (_Commit(*name.split(".", 3)) for name in names)

    def _current_writes(self) -> list[_Commit]:
        """Return the active commits, from the newest back to and including the latest snapshot."""
        commits = []
        for commit in self._writes():
            commits.append(commit)
            if commit.kind == "snapshot":
                break
        return commits

    def _rows(self, commit: _Commit, schema: StructType) -> DataFrame:
        return (
            self.spark.read.schema(schema)
            .parquet(self._path(commit.name))
            .selectExpr(*schema.names)
        )

    def _no_rows(self) -> DataFrame:
        columns = [
            f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
            for field in self.schema
        ]
        return self.spark.range(1).selectExpr(*columns).filter("false")

    def _path(self, *names: str) -> str:
        return files.child(self.folder, *names)
