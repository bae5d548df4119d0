"""Idempotent jobs that update stored tables incrementally."""

from collections.abc import Iterable
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from demandcast.columns import SHOP_ITEM_MONTH_KEYS, MONTH_COL
from demandcast.operators.cleaning import filter_outliers
from demandcast.operators.panel import lag_panel
from demandcast.operators.restatement import (
    build_initial_monthly_totals,
    build_next_panel_rows,
    restate_monthly_totals,
    restate_panel,
)
from demandcast.plans.panel import build_modelled_histories
from demandcast.settings import DEFAULTS, Settings
from demandcast.sources.keyed_table import KeyedTable
from demandcast.sources.outputs import Outputs
from demandcast.sources.schemas import panel_schema
from demandcast.sources.tables import Tables


def get_monthly_totals_table(outputs: Outputs) -> KeyedTable:
    """Return the monthly totals table, partitioned by month so a late sales batch reads only the months it affects."""
    schema = f"shop_id long, item_id long, {MONTH_COL} int, target double, late_units double, outcome string"
    return KeyedTable(
        outputs.spark,
        outputs.path("monthly_totals"),
        schema,
        SHOP_ITEM_MONTH_KEYS,
        partition_by=[MONTH_COL],
    )


def get_panel_table(outputs: Outputs, settings: Settings = DEFAULTS) -> KeyedTable:
    """Return the lag panel table, partitioned by month so a month-end run reads a single partition."""
    return KeyedTable(
        outputs.spark,
        outputs.path("lag_panel"),
        panel_schema(settings),
        SHOP_ITEM_MONTH_KEYS,
        partition_by=[MONTH_COL],
    )


def month_commit_label(month: int) -> str:
    """Return the label of the commit that loads a stored table through ``month``."""
    return f"through-month-{month}"


def check_latest_month(table: KeyedTable, month: int) -> None:
    if not table.has_applied(month_commit_label(month)) or table.has_applied(
        month_commit_label(month + 1)
    ):
        raise ValueError(f"{table.folder} does not end with month {month}")


def received_day() -> Column:
    """Return the date a late record was first received, which is the same for all of its duplicates."""
    return col("received_at").cast("date")


def _initialize_panel(panel: KeyedTable, tables: Tables, settings: Settings) -> None:
    if not panel.exists():
        panel.insert(
            lag_panel(build_modelled_histories(tables, settings), settings),
            month_commit_label(settings.last_month),
        )


def merge_late_sales(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    batches: Iterable[DataFrame] | None = None,
) -> DataFrame:
    """Upsert late-arriving sales into the stored monthly totals, and return the table.

    The first run initializes the totals from the historical sales. ``batches`` are merged in order; by default all
    late sales form a single batch. Records are deduplicated within and across batches, so each counts exactly once.
    """
    tables = Tables.from_folder(spark, data_dir)
    totals = get_monthly_totals_table(Outputs(spark, output_dir))
    if not totals.exists():
        totals.insert(
            build_initial_monthly_totals(filter_outliers(tables.sales, settings))
        )
    for batch in [tables["late_sales"]] if batches is None else batches:
        late_sales = filter_outliers(batch, settings)
        totals.upsert_once(
            late_sales,
            "record_id",
            partial(restate_monthly_totals, totals.read()),
            received_day(),
        )
    return totals.read()


def refresh_lags_after_late_sales(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Apply late-arriving sales to the stored lag panel, and return the upserted rows.

    The first run initializes the panel from the historical sales. Records applied by an earlier run are skipped.
    """
    tables = Tables.from_folder(spark, data_dir)
    panel = get_panel_table(Outputs(spark, output_dir), settings)
    _initialize_panel(panel, tables, settings)
    check_latest_month(panel, settings.last_month)
    late_sales = filter_outliers(tables["late_sales"], settings)
    return panel.upsert_once(
        late_sales,
        "record_id",
        partial(restate_panel, panel.read(), settings=settings),
        received_day(),
    )


def append_panel_month(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Append the latest month to the stored lag panel at month end, and return the inserted rows.

    The first run initializes the panel from the earlier months. Later runs read only the latest month's sales and
    the previous month of the panel. If the month is already loaded, nothing is inserted.
    """
    tables = Tables.from_folder(spark, data_dir)
    month = settings.last_month
    panel = get_panel_table(Outputs(spark, output_dir), settings)
    _initialize_panel(panel, tables, replace(settings, months=month))
    new_rows = build_next_panel_rows(
        panel.read(), filter_outliers(tables.sales, settings), month, settings
    )
    if panel.has_applied(month_commit_label(month)):
        return new_rows.limit(0)
    check_latest_month(panel, month - 1)
    return panel.insert(new_rows, month_commit_label(month))
