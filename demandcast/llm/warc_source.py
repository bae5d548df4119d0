"""The ``warc`` data source, which exposes a folder of ``.warc`` or ``.warc.gz`` files as one row per record.

Read options: ``payloads`` (``false`` reads headers only), ``partitionBytes`` and ``minPartitions``.
Write options: ``maxFileBytes`` and ``splitBytes``.

Crawler files (those listed in the folder's ``warc.paths``, or else all visible archives) are not split. Each write
adds hidden files and commits its own manifest of splits aligned to record boundaries. This allows concurrent writers
and parallel reads of large files, and ensures that output from failed or speculative task attempts is never read.

With ``pushDown``, the reader applies filters on the header columns. Spark reuses the filters last pushed to a loaded
Python data source in later scans, so the option is only safe if every scan of the loaded DataFrame pushes the same
filters. ``warc.read_warc`` guarantees this.
"""

import fnmatch
import io
import json
import operator
import uuid
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import chain, pairwise
from typing import Any, NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import datasource as ds
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from demandcast.llm.warc_format import (
    MalformedArchiveError,
    gzip_member,
    payload_of,
    read_compressed_records,
    read_records,
    serialize_record,
)
from demandcast.llm.workers import resolve_filesystem

MANIFEST_FILE = "warc.paths"
ARCHIVE_SUBDIR = "_archives"
SPLIT_BYTES = 2**25
PARTITION_BYTES = 2**27
MAX_FILE_BYTES = 2**30
BATCH_BYTES = 2**23
BUFFER_BYTES = 2**16

# Maps column names to WARC headers. WARC-Page-ID is an extension field in which the writer stores the page id.
HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "page_id": "WARC-Page-ID",
    "payload_digest": "WARC-Payload-Digest",
    "profile": "WARC-Profile",
    "refers_to": "WARC-Refers-To",
    "content_type": "Content-Type",
    "content_length": "Content-Length",
}
NUMERIC_COLUMNS = ("page_id", "content_length")
RECORDS_SCHEMA = pa.schema(
    {
        name: pa.int64() if name in NUMERIC_COLUMNS else pa.string()
        for name in HEADER_COLUMNS
    }
    | {
        "headers": pa.map_(pa.string(), pa.string()),
        "file": pa.string(),
        "payload": pa.binary(),
    }
)

COMPARISONS = {
    ds.EqualTo: operator.eq,
    ds.GreaterThan: operator.gt,
    ds.GreaterThanOrEqual: operator.ge,
    ds.LessThan: operator.lt,
    ds.LessThanOrEqual: operator.le,
    ds.In: lambda value, candidates: value in candidates
    or (None if None in candidates else False),
    ds.StringStartsWith: str.startswith,
    ds.StringEndsWith: str.endswith,
    ds.StringContains: operator.contains,
}


def _is_header_filter(condition: ds.Filter) -> bool:
    if isinstance(condition, ds.Not):
        return _is_header_filter(condition.child)
    is_supported = isinstance(condition, (*COMPARISONS, ds.IsNull, ds.IsNotNull))
    return (
        is_supported
        and len(condition.attribute) == 1
        and condition.attribute[0] in HEADER_COLUMNS
    )


def _evaluate_filter(condition: ds.Filter, row: Mapping[str, Any]) -> bool | None:
    """Evaluate a filter using SQL three-valued logic, where None means unknown."""
    if isinstance(condition, ds.Not):
        child_result = _evaluate_filter(condition.child, row)
        return None if child_result is None else not child_result
    value = row[condition.attribute[0]]
    if isinstance(condition, (ds.IsNull, ds.IsNotNull)):
        return (value is None) == isinstance(condition, ds.IsNull)
    return (
        None if value is None else COMPARISONS[type(condition)](value, condition.value)
    )


def _headers_to_row(headers: Mapping[str, str]) -> dict[str, Any]:
    row: dict[str, Any] = {
        column: headers.get(name.lower()) for column, name in HEADER_COLUMNS.items()
    }
    for column in NUMERIC_COLUMNS:
        row[column] = (
            int(row[column])
            if (row[column] or "").removeprefix("-").isdecimal()
            else None
        )
    return row


def _is_visible_archive(name: str) -> bool:
    return name.endswith((".warc", ".warc.gz")) and not any(
        part.startswith(("_", ".")) for part in name.split("/")
    )


class FileSplit(NamedTuple):
    """A file's byte range from ``start`` to ``stop`` (exclusive), aligned to record boundaries."""

    path: str
    start: int
    stop: int

    @property
    def size(self) -> int:
        return self.stop - self.start


@dataclass
class TaskSplits(ds.InputPartition, ds.WriterCommitMessage):
    """The file splits read or written by a single task."""

    splits: list[FileSplit]


class WarcReader(ds.DataSourceReader):
    def __init__(self, options: Mapping[str, str]) -> None:
        self.location = options["path"]
        self.payloads = options.get("payloads", "true").lower() == "true"
        self.partition_bytes = int(options.get("partitionBytes", PARTITION_BYTES))
        self.min_partitions = int(options.get("minPartitions", 1))
        self.push_down = options.get("pushDown", "false").lower() == "true"
        self.conditions: list[ds.Filter] = []

    def pushFilters(self, filters: list[ds.Filter]) -> list[ds.Filter]:
        if not self.push_down:
            return filters
        self.conditions = [
            condition for condition in filters if _is_header_filter(condition)
        ]
        return [condition for condition in filters if not _is_header_filter(condition)]

    def _splits(self) -> list[FileSplit]:
        filesystem, root = resolve_filesystem(self.location)
        if (info := filesystem.get_file_info(root)).is_file:
            return [FileSplit(root, 0, info.size)]

        def read_text(name: str) -> str:
            with filesystem.open_input_stream(f"{root}/{name}") as stream:
                return stream.read().decode()

        listing = filesystem.get_file_info(fs.FileSelector(root, recursive=True))
        sizes = {
            info.path.removeprefix(root).lstrip("/"): info.size
            for info in listing
            if info.is_file
        }
        crawl_files = (
            read_text(MANIFEST_FILE).splitlines()
            if MANIFEST_FILE in sizes
            else filter(_is_visible_archive, sizes)
        )
        ranges = [(name, 0, sizes.get(name)) for name in crawl_files]
        for manifest in fnmatch.filter(sizes, f"{ARCHIVE_SUBDIR}/*.json"):
            ranges += json.loads(read_text(manifest))
        if missing := {name for name, _, _ in ranges} - sizes.keys():
            raise FileNotFoundError(
                f"{root} lacks {len(missing)} of its listed files, such as {min(missing)}"
            )
        return [
            FileSplit(f"{root}/{name}", start, stop) for name, start, stop in ranges
        ]

    def partitions(self) -> list[TaskSplits]:
        """Bin-pack the splits, largest first, into partitions of roughly equal size."""
        splits = sorted(self._splits(), key=lambda split: (-split.size, split))
        target_bytes = min(
            self.partition_bytes,
            sum(split.size for split in splits) / self.min_partitions,
        )
        partitions, size = [TaskSplits([])], 0
        for split in splits:
            if size and size + split.size > target_bytes:
                partitions.append(TaskSplits([]))
                size = 0
            partitions[-1].splits.append(split)
            size += split.size
        return partitions

    def _rows(self, split: FileSplit) -> Iterator[dict[str, Any]]:
        filesystem, _ = resolve_filesystem(self.location)
        path, start, stop = split
        with filesystem.open_input_file(path) as source:
            stream = io.BufferedReader(source, BUFFER_BYTES)
            stream.seek(start)
            records = (
                read_compressed_records(stream, stop)
                if path.endswith(".gz")
                else read_records(stream)
            )
            for headers, read_block in records:
                row = _headers_to_row(headers)
                if all(
                    _evaluate_filter(condition, row) for condition in self.conditions
                ):
                    payload = (
                        payload_of(headers, read_block()) if self.payloads else None
                    )
                    yield row | {
                        "headers": list(headers.items()),
                        "file": path,
                        "payload": payload,
                    }
            if stream.tell() != stop:
                raise MalformedArchiveError(
                    f"the records of {path} end at byte {stream.tell()} instead of {stop}"
                )

    def read(self, partition: TaskSplits) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for row in chain.from_iterable(map(self._rows, partition.splits)):
            rows.append(row)
            size += len(row["payload"] or b"") + sum(
                len(name) + len(value) for name, value in row["headers"]
            )
            if size >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, RECORDS_SCHEMA)
                rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, RECORDS_SCHEMA)


class WarcWriter(ds.DataSourceArrowWriter):
    """Writes rows with any of the header columns and a binary ``block``, using one gzip member per record."""

    def __init__(self, options: Mapping[str, str]) -> None:
        self.location = options["path"]
        self.max_file_bytes = int(options.get("maxFileBytes", MAX_FILE_BYTES))
        self.split_bytes = int(options.get("splitBytes", SPLIT_BYTES))

    def _fill_file(self, members: Iterator[bytes]) -> list[FileSplit]:
        """Write gzip members to a new file until it reaches ``max_file_bytes`` or input ends, and return its splits."""
        filesystem, root = resolve_filesystem(self.location)
        filesystem.create_dir(f"{root}/{ARCHIVE_SUBDIR}")
        name = f"{ARCHIVE_SUBDIR}/{uuid.uuid4().hex}.warc.gz"
        split_offsets, size = [0], 0
        with filesystem.open_output_stream(
            f"{root}/{name}", compression=None, buffer_size=BUFFER_BYTES
        ) as stream:
            for member in members:
                if size - split_offsets[-1] >= self.split_bytes:
                    split_offsets.append(size)
                size += stream.write(member)
                if size >= self.max_file_bytes:
                    break
        return [
            FileSplit(name, start, stop)
            for start, stop in pairwise([*split_offsets, size])
        ]

    def write(self, iterator: Iterator[pa.RecordBatch]) -> TaskSplits:
        def encode_row(row: Mapping[str, Any]) -> bytes:
            headers = {name: row.get(column) for column, name in HEADER_COLUMNS.items()}
            return gzip_member(serialize_record(headers, row["block"] or b""))

        members = (encode_row(row) for batch in iterator for row in batch.to_pylist())
        splits = []
        while first_member := next(members, None):
            splits += self._fill_file(chain([first_member], members))
        return TaskSplits(splits)

    def commit(self, messages: list[TaskSplits]) -> None:
        """Atomically publish a new manifest listing the splits written by successful tasks."""
        filesystem, root = resolve_filesystem(self.location)
        filesystem.create_dir(f"{root}/{ARCHIVE_SUBDIR}")
        temp_path = f"{root}/{ARCHIVE_SUBDIR}/{uuid.uuid4().hex}"
        with filesystem.open_output_stream(temp_path) as stream:
            stream.write(
                json.dumps(
                    [split for message in messages for split in message.splits]
                ).encode()
            )
        filesystem.move(temp_path, f"{temp_path}.json")


class WarcDataSource(ds.DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> StructType:
        return from_arrow_schema(RECORDS_SCHEMA)

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only ever appended to")
        return WarcWriter(self.options)
