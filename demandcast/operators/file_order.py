"""Row numbering and sort order checks based on physical row order in a directory, with files sorted by name.

Both operators require a DataFrame that comes directly from a file reader. They process each block (the file split
read by one task) independently, then combine the results using a few summary rows per block.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, count_if, row_number, struct

from demandcast.functions.numbers import total
from demandcast.operators.skew import join_summary, number_rows, with_running_totals

_BLOCK_KEYS = ["_file", "_start"]


def _with_file_positions(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*",
        "_metadata.file_name AS _file",
        "_metadata.file_block_start AS _start",
        "monotonically_increasing_id() AS _place",
    )


def number_lines(df: DataFrame) -> DataFrame:
    """Add ``row_no``, the row's one-based position among all data lines."""
    positioned = _with_file_positions(df)
    blocks = with_running_totals(
        positioned.groupBy(*_BLOCK_KEYS).agg(count("*").alias("_lines")),
        [],
        _BLOCK_KEYS,
        ["_lines"],
    )
    line_in_block = row_number().over(
        Window.partitionBy(*_BLOCK_KEYS).orderBy("_place")
    )
    numbered = join_summary(
        positioned.withColumn("_line", line_in_block), blocks, _BLOCK_KEYS
    )
    return numbered.selectExpr(*df.columns, "_lines_upto - _lines + _line AS row_no")


def count_order_violations(df: DataFrame, keys: Sequence[str]) -> int:
    """Count the rows that sort before the preceding row by ``keys``, which must be numeric and non-null.

    Adjacent rows are compared in the task that reads them; a window would shuffle and sort every row first.
    """

    def summarise_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            previous, current = batch[:-1], batch[1:]
            same_block = np.logical_and(
                *(pc.equal(previous[name], current[name]) for name in _BLOCK_KEYS)
            )
            out_of_order = np.zeros(len(current), dtype=bool)
            for key in reversed(keys):
                prev_values = previous["key"].field(key).to_numpy()
                curr_values = current["key"].field(key).to_numpy()
                out_of_order = (curr_values < prev_values) | (
                    (curr_values == prev_values) & out_of_order
                )
            starts = np.flatnonzero(np.append(True, ~same_block))
            ends = np.append(starts[1:], len(batch)) - 1
            violations = np.add.reduceat(
                np.append(0, out_of_order & same_block), starts
            )
            yield batch.take(starts).append_column(
                "last", batch["key"].take(ends)
            ).append_column("breaks", violations)

    positioned = _with_file_positions(df).select(
        *_BLOCK_KEYS, "_place", struct(*keys).alias("key")
    )
    runs = positioned.mapInArrow(
        summarise_runs, positioned.selectExpr("*", "key AS last", "0L AS breaks").schema
    )
    runs = number_rows(runs, [], [*_BLOCK_KEYS, "_place"], "run_no")
    boundaries = runs.join(
        runs.selectExpr("run_no + 1 AS run_no", "last AS before"), "run_no", "left"
    )
    return boundaries.agg(
        total("breaks") + count_if(col("key") < col("before"))
    ).first()[0]
