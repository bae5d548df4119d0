"""Normalize chat records with different JSON layouts into canonical turns.

A record's fingerprint is a hash of its nested field paths, such as ``messages[].role``. The fingerprint selects a
``Layout``, a declarative mapping from fields to turns that is compiled to Spark expressions.
"""

import json
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from itertools import combinations
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    flatten,
    format_string,
    from_json,
    lit,
    nullif,
    posexplode,
    raise_error,
    struct,
    to_json,
    transform,
    try_variant_get,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    StringType,
    StructField,
    StructType,
    VariantType,
)
from xxhash import xxh64_hexdigest

from demandcast.llm.workers import make_text_udf


def _get_nested_field(value: Column, path: str) -> Column:
    return reduce(lambda parent, name: parent.getField(name), path.split("."), value)


def _build_turn(role: Column, text: Column) -> Column:
    return struct(
        coalesce(role, lit("")).alias("role"), coalesce(text, lit("")).alias("text")
    )


@dataclass(frozen=True)
class Says:
    """Rule that builds a turn with a fixed ``role`` by joining the non-empty fields with a blank line.

    If ``optional`` is set, the turn is omitted when all fields are null or empty.
    """

    role: str
    paths: Sequence[str]
    optional: bool = False

    def turns(self, record: Column) -> Column:
        text = concat_ws(
            "\n\n",
            *(nullif(_get_nested_field(record, path), lit("")) for path in self.paths),
        )
        turns = array(_build_turn(lit(self.role), text))
        return F.filter(turns, lambda turn: turn.text != "") if self.optional else turns


@dataclass(frozen=True)
class Message:
    """Rule that reads a turn's role and text from fields. ``aliases`` remaps roles; unmapped roles are unchanged."""

    role_path: str
    text_path: str
    aliases: Mapping[str, str] = field(default_factory=dict)

    @property
    def paths(self) -> list[str]:
        return [self.role_path, self.text_path]

    def text(self, record: Column) -> Column:
        return _get_nested_field(record, self.text_path)

    def turns(self, record: Column) -> Column:
        role = _get_nested_field(record, self.role_path)
        normalized_role = coalesce(
            *(when(role == alias, name) for alias, name in self.aliases.items()), role
        )
        return array(_build_turn(normalized_role, self.text(record)))


@dataclass(frozen=True)
class MultipartMessage(Message):
    """Rule for a message whose content is a string or an array of parts. Text parts are joined with newlines."""

    part_field: str = "text"

    @property
    def paths(self) -> list[str]:
        return [*super().paths, f"{self.text_path}[].{self.part_field}"]

    def text(self, record: Column) -> Column:
        content = _get_nested_field(record, self.text_path)
        parts = try_variant_get(
            content, "$", f"array<struct<`{self.part_field}`: string>>"
        )
        return coalesce(
            array_join(parts[self.part_field], "\n"), content.cast("string")
        )


@dataclass(frozen=True)
class ForEach:
    """Rule that extracts turns by applying ``rules`` to each element of an array."""

    array_path: str
    rules: Sequence["Says | Message | Each"]

    @property
    def paths(self) -> list[str]:
        return [
            f"{self.array_path}[].{path}" for rule in self.rules for path in rule.paths
        ]

    def turns(self, record: Column) -> Column:
        return _extract_array_turns(
            _get_nested_field(record, self.array_path), self.rules
        )


def _extract_array_turns(
    elements: Column, rules: Sequence[Says | Message | ForEach]
) -> Column:
    turns = transform(
        elements, lambda element: concat(*(rule.turns(element) for rule in rules))
    )
    return coalesce(flatten(turns), array())


def _build_schema(paths: Iterable[str]) -> DataType:
    """Build a schema with exactly these field paths. Leaves are strings, or variants if they may also be arrays."""
    children: dict[str, list[str]] = {}
    for path in sorted(filter(None, paths)):
        name, _, rest = path.partition(".")
        children.setdefault(name, []).append(rest)
    field_types: dict[str, DataType] = {}
    for segment, rest in children.items():
        name = segment.removesuffix("[]")
        data_type = (
            _build_schema(rest) if name == segment else ArrayType(_build_schema(rest))
        )
        field_types[name] = VariantType() if name in field_types else data_type
    return (
        StructType([StructField(*item) for item in field_types.items()])
        if field_types
        else StringType()
    )


def fingerprint_paths(paths: Iterable[str]) -> str:
    return xxh64_hexdigest(json.dumps(sorted(paths)).encode())


@dataclass(frozen=True)
class Layout:
    """Ordered turn extraction rules for one record format. ``may_lack`` lists the optional field paths."""

    name: str
    rules: Sequence[Says | Message | ForEach]
    may_lack: Sequence[str] = ()

    @property
    def paths(self) -> set[str]:
        return {path for rule in self.rules for path in rule.paths}

    def fingerprints(self) -> Iterator[str]:
        for count in range(len(self.may_lack) + 1):
            yield from (
                fingerprint_paths(self.paths.difference(missing))
                for missing in combinations(self.may_lack, count)
            )

    def turns(self, record: Column) -> Column:
        # Wrap in a single-element array so that the JSON is parsed once for all rules.
        return _extract_array_turns(
            array(from_json(record, _build_schema(self.paths))), self.rules
        )


SYSTEM_PROMPT_RULE = Says("system", ["system"], optional=True)
ROLE_ALIASES = {
    "human": "user",
    "gpt": "assistant",
    "bot": "assistant",
    "model": "assistant",
}
LAYOUTS = (
    Layout("turn", [Message("role", "text")]),
    Layout("message", [Message("role", "content")]),
    Layout("authored_message", [Message("author.role", "content.text", ROLE_ALIASES)]),
    Layout(
        "messages",
        [SYSTEM_PROMPT_RULE, ForEach("messages", [Message("role", "content")])],
        ["system"],
    ),
    Layout(
        "messages_in_parts",
        [
            SYSTEM_PROMPT_RULE,
            ForEach("messages", [MultipartMessage("role", "content")]),
        ],
        ["system", "messages[].content"],
    ),
    Layout(
        "speakers",
        [
            SYSTEM_PROMPT_RULE,
            ForEach("conversations", [Message("from", "value", ROLE_ALIASES)]),
        ],
        ["system"],
    ),
    Layout(
        "completion",
        [
            SYSTEM_PROMPT_RULE,
            Says("user", ["prompt"]),
            Says("assistant", ["completion"]),
        ],
        ["system"],
    ),
    Layout(
        "answer",
        [Says("user", ["context", "question"]), Says("assistant", ["answer"])],
        ["context"],
    ),
    Layout(
        "instruction",
        [
            SYSTEM_PROMPT_RULE,
            Says("user", ["instruction", "input"]),
            Says("assistant", ["output"]),
        ],
        ["system", "input"],
    ),
    Layout(
        "response_with_history",
        [
            SYSTEM_PROMPT_RULE,
            ForEach(
                "history", [Says("user", ["prompt"]), Says("assistant", ["response"])]
            ),
            Says("user", ["prompt"]),
            Says("assistant", ["response"]),
        ],
        ["system", "history[].prompt", "history[].response"],
    ),
)


def _iter_leaf_paths(value: Any, path: str) -> Iterator[str]:
    if isinstance(value, dict):
        for name, child in value.items():
            segment = json.dumps(name) if "." in name or "[" in name else name
            yield from _iter_leaf_paths(child, f"{path}.{segment}" if path else segment)
    elif isinstance(value, list):
        for child in value:
            yield from _iter_leaf_paths(child, f"{path}[]")
    elif path:
        yield path


def extract_field_paths(record: str) -> set[str]:
    """Return all leaf field paths of a JSON record, including null fields. Invalid JSON returns an empty set."""
    try:
        return set(_iter_leaf_paths(json.loads(record), ""))
    except (ValueError, RecursionError):
        return set()


def detect_layout(record: Column | str, layouts: Sequence[Layout] = LAYOUTS) -> Column:
    """Return the name of the layout matching a record's fingerprint, or null if none matches.

    Fields not referenced by any layout are excluded from the fingerprint.
    """
    known_paths = {path for layout in layouts for path in layout.paths}
    layout_names: dict[str, str] = {}
    for layout in layouts:
        for fingerprint in layout.fingerprints():
            if layout_names.setdefault(fingerprint, layout.name) != layout.name:
                raise ValueError(
                    f"the layouts {layout_names[fingerprint]} and {layout.name} fit the same records"
                )

    def match_layouts(texts: list[str]) -> list[str | None]:
        return [
            layout_names.get(fingerprint_paths(extract_field_paths(text) & known_paths))
            for text in texts
        ]

    return make_text_udf(match_layouts, "string")(record)


def count_records_by_layout(
    records_df: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Count records by their set of field ``paths`` and ``layout``. A null ``layout`` means that none matched."""
    paths = make_text_udf(
        lambda texts: [sorted(extract_field_paths(text)) for text in texts],
        "array<string>",
    )("record")
    classified_df = records_df.select(
        paths.alias("paths"), detect_layout("record", layouts).alias("layout")
    )
    return classified_df.groupBy("paths", "layout").agg(F.count("*").alias("records"))


def normalize_turns(
    records_df: DataFrame, layouts: Sequence[Layout] = LAYOUTS, strict: bool = False
) -> DataFrame:
    """Explode each JSON ``record`` into one row per turn, with ``step``, ``role`` and ``text``.

    ``conv_id`` and ``position`` are passed through, and ``step`` is the turn's index within its record. A null role or
    text becomes an empty string. Records that are null, malformed or match no layout are dropped; use
    ``count_records_by_layout`` to count them. If ``strict`` is set, such records fail the job instead.
    """
    classified_df = records_df.select(
        "conv_id",
        "position",
        "record",
        detect_layout("record", layouts).alias("layout"),
    )
    turns = coalesce(
        *(
            when(col("layout") == layout.name, layout.turns(col("record")))
            for layout in layouts
        )
    )
    if strict:
        error_message = format_string(
            "a record of conversation %s has no known layout", "conv_id"
        )
        turns = coalesce(turns, raise_error(error_message))
    exploded_df = classified_df.select(
        "conv_id", "position", posexplode(turns).alias("step", "turn")
    )
    return exploded_df.select("conv_id", "position", "step", "turn.role", "turn.text")


def to_json_records(
    df: DataFrame, position: Column | str, fields: Sequence[str]
) -> DataFrame:
    """Serialize typed, possibly nested ``fields`` to a JSON ``record``, alongside ``conv_id`` and ``position``."""
    record = to_json(struct(*fields), {"ignoreNullFields": "false"})
    return df.select("conv_id", position, record).toDF("conv_id", "position", "record")
