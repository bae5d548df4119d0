"""Stored tables stay consistent across reruns, replays and crashes."""

import re
import shutil
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from demandcast import Settings
from demandcast.plans.incremental import (
    append_panel_month,
    merge_late_sales,
    refresh_lags_after_late_sales,
    get_panel_table,
)
from demandcast.plans.incremental_sql import MERGED_MONTHLY_TOTALS
from demandcast.plans.panel_sql import MONTHLY_LAG_PANEL
from demandcast.sources import files, keyed_table
from demandcast.sources.keyed_table import KeyedTable
from demandcast.sources.outputs import Outputs
from demandcast.sources.schemas import INPUTS
from tests.compare import assert_matches_sql, plan_text, to_sorted_tuples
from tests.datasets import make_edge_case_tables, create_df, write_tables

SCHEMA = "key int, units long"


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, tmp_path / "table", SCHEMA, ["key"])


def crash(*_):
    raise OSError("the application died here")


def test_read_returns_latest_row_per_key(spark, table):
    assert to_sorted_tuples(table.read()) == []
    table.insert(create_df(spark, [(1, 1), (2, 1), (None, 1)], SCHEMA))
    table.upsert(create_df(spark, [(2, 2), (3, 2), (None, 2)], SCHEMA))
    earlier_df = table.read()
    table.insert(create_df(spark, [(4, 3)], SCHEMA))
    table.upsert(create_df(spark, [(3, 4)], SCHEMA))
    assert to_sorted_tuples(table.read()) == [(None, 2), (1, 1), (2, 2), (3, 4), (4, 3)]
    assert to_sorted_tuples(
        KeyedTable.open(spark, table.folder).read()
    ) == to_sorted_tuples(table.read())
    assert to_sorted_tuples(earlier_df) == [(None, 2), (1, 1), (2, 2), (3, 2)]


def test_first_batch_is_used_as_base_without_window_sort(spark, table):
    table.upsert(create_df(spark, [(1, 1), (2, 1)], SCHEMA))
    table.upsert(create_df(spark, [(2, 2)], SCHEMA))
    assert to_sorted_tuples(table.read()) == [(1, 1), (2, 2)]
    assert "Window" not in plan_text(table.read())


def test_small_batch_prunes_month_and_ledger_day_partitions(
    spark, awkward_dir, tmp_path, written_frames
):
    merge_late_sales(spark, awkward_dir, output_dir=str(tmp_path))
    written_frames.clear()
    batch_df = create_df(
        spark,
        [(999, datetime(2023, 11, 5, 12), "", 31, 1, 0, 5.0, 1.0)],
        INPUTS["late_sales"],
    )
    merge_late_sales(spark, awkward_dir, output_dir=str(tmp_path), batches=[batch_df])
    plans = "".join(plan_text(df, "formatted") for df in written_frames)
    ledger_filter, totals_filter = re.findall("PartitionFilters:.*", plans)
    assert (
        ">= 2023-11-05" in ledger_filter
        and "<= 2023-11-05" in ledger_filter
        and "= 31" in totals_filter
    )


def test_pending_writes_are_compacted_into_snapshot(spark, table, monkeypatch):
    monkeypatch.setattr(keyed_table, "MAX_PENDING_WRITES", 2)
    for step in range(3):
        table.upsert(
            create_df(spark, [(0, step), (step + 1, step)], SCHEMA), f"step-{step}"
        )
    assert to_sorted_tuples(table.read()) == [(0, 2), (1, 0), (2, 1), (3, 2)]
    assert "Exchange" not in plan_text(table.read())
    assert table.has_applied("step-0")


def test_compaction_preserves_deduplication_state(spark, table):
    table.upsert_once(create_df(spark, [(1, 1)], SCHEMA), "key", lambda new_df: new_df)
    assert table.superseded_folders() == []
    table.compact()
    assert len(table.superseded_folders()) == 2
    for folder in table.superseded_folders():
        shutil.rmtree(folder)
    table.upsert_once(
        create_df(spark, [(1, 9), (2, 9)], SCHEMA), "key", lambda new_df: new_df
    )
    assert to_sorted_tuples(table.read()) == [(1, 1), (2, 9)]


def test_retry_after_crashed_upsert_applies_records_exactly_once(
    spark, table, monkeypatch
):
    records_df = create_df(
        spark, [(10, 1, 5), (10, 1, 5), (11, 1, 2)], f"record int, {SCHEMA}"
    )

    def merge_totals(new_df):
        return (
            new_df.drop("record")
            .union(table.read())
            .groupBy("key")
            .agg(F.sum("units").alias("units"))
        )

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(files, "touch", crash)
        table.upsert_once(records_df, "record", merge_totals)
    assert to_sorted_tuples(table.read()) == []
    for _ in range(2):
        table.upsert_once(records_df, "record", merge_totals)
        assert to_sorted_tuples(table.read()) == [(1, 7)]


def test_late_records_are_deduplicated_across_batches_and_runs(
    spark, awkward_dir, tmp_path
):
    late_sales = make_edge_case_tables()["late_sales"]
    first_df, second_df, third_df = (
        create_df(spark, late_sales[start::3], INPUTS["late_sales"])
        for start in range(3)
    )
    assert not second_df.intersect(third_df).isEmpty()
    merge_late_sales(
        spark, awkward_dir, output_dir=str(tmp_path), batches=[third_df, first_df]
    )
    merged_df = merge_late_sales(
        spark, awkward_dir, output_dir=str(tmp_path), batches=[first_df, second_df]
    )
    assert_matches_sql(merged_df, MERGED_MONTHLY_TOTALS, awkward_dir)


def test_incremental_panel_refresh_matches_full_rebuild(spark, awkward_dir, tmp_path):
    tables = make_edge_case_tables()
    tables["daily_sales"] += {
        record[0]: record[2:] for record in tables["late_sales"]
    }.values()
    combined_dir = write_tables(tmp_path / "combined", tables)
    outputs = Outputs(spark, tmp_path / "out")

    assert not refresh_lags_after_late_sales(
        spark, awkward_dir, output_dir=outputs.folder
    ).isEmpty()
    assert refresh_lags_after_late_sales(
        spark, awkward_dir, output_dir=outputs.folder
    ).isEmpty()
    assert_matches_sql(get_panel_table(outputs).read(), MONTHLY_LAG_PANEL, combined_dir)
    with pytest.raises(ValueError, match="does not end with month 34"):
        refresh_lags_after_late_sales(
            spark, awkward_dir, output_dir=outputs.folder, settings=Settings(months=35)
        )


def test_month_append_is_idempotent_and_needs_no_older_sales(
    spark, awkward_dir, tmp_path
):
    tables = make_edge_case_tables()
    tables["daily_sales"] = [sale for sale in tables["daily_sales"] if sale[1] == 33]
    latest_month_dir = write_tables(tmp_path / "newest", tables)
    outputs = Outputs(spark, tmp_path / "out")

    append_panel_month(
        spark, awkward_dir, output_dir=outputs.folder, settings=Settings(months=33)
    )
    assert not append_panel_month(
        spark, latest_month_dir, output_dir=outputs.folder
    ).isEmpty()
    assert append_panel_month(
        spark, latest_month_dir, output_dir=outputs.folder
    ).isEmpty()
    assert_matches_sql(get_panel_table(outputs).read(), MONTHLY_LAG_PANEL, awkward_dir)
    with pytest.raises(ValueError, match="does not end with month 34"):
        append_panel_month(
            spark,
            latest_month_dir,
            output_dir=outputs.folder,
            settings=Settings(months=36),
        )
