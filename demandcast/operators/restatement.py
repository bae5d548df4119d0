"""Compute the rows to upsert into a stored monthly table or lag panel when new sales arrive.

Each operator filters the stored table to the keys affected by the new sales before joining, so a
small batch costs at most one scan of the table and never shuffles it.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    explode,
    greatest,
    isnull,
    lit,
    sequence,
    when,
)

from demandcast.columns import SHOP_ITEM_MONTH_KEYS, MONTH_COL, SHOP_ITEM_KEYS
from demandcast.functions.labels import first_match
from demandcast.operators.panel import (
    lag_panel,
    aggregate_monthly_sales,
    build_pair_history,
    units_in,
)
from demandcast.operators.prices import aggregate_price_cells
from demandcast.operators.skew import join_summary
from demandcast.settings import DEFAULTS, Settings
from demandcast.sources.scratch import materialize


def filter_affected_rows(
    stored: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the stored rows whose ``keys`` match an incoming row."""
    return join_summary(stored, incoming.select(*keys).distinct(), keys, "left_semi")


def filter_affected_cells(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Apply ``filter_affected_rows`` by shop, item and month. Months are inlined to prune other months' files."""
    months = [month for (month,) in incoming.select(MONTH_COL).distinct().collect()]
    return filter_affected_rows(
        stored.filter(col(MONTH_COL).isin(months)), incoming, SHOP_ITEM_MONTH_KEYS
    )


def merge_aggregates(
    stored: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    agg_funcs: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """Return a small summary table's upserts for the incoming keys, merging each metric with its aggregate function."""
    columns = [*keys, *agg_funcs]
    combined = incoming.selectExpr(*columns, "true AS arrived").union(
        stored.selectExpr(*columns, "false")
    )
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
    return (
        combined.groupBy(*keys)
        .agg(*agg_exprs, bool_or("arrived").alias("arrived"))
        .filter("arrived")
        .drop("arrived")
    )


def build_initial_monthly_totals(sales: DataFrame) -> DataFrame:
    """Build the monthly totals for the initial load, before any late-arriving sales."""
    return aggregate_monthly_sales(sales).selectExpr(
        *SHOP_ITEM_MONTH_KEYS, "target", "0D AS late_units", "'unchanged' AS outcome"
    )


def restate_monthly_totals(stored: DataFrame, late: DataFrame) -> DataFrame:
    """Return upserts for the monthly totals affected by late sales. A row with only late sales stays ``inserted``."""
    deltas = aggregate_monthly_sales(late).select(
        *SHOP_ITEM_MONTH_KEYS, col("target").alias("gain")
    )
    joined = deltas.join(
        filter_affected_cells(stored, late), SHOP_ITEM_MONTH_KEYS, "left"
    ).fillna(0.0, ["target", "late_units"])
    return joined.select(
        *SHOP_ITEM_MONTH_KEYS,
        (col("target") + col("gain")).alias("target"),
        (col("late_units") + col("gain")).alias("late_units"),
        first_match(
            {"updated": col("outcome") != "inserted"}, otherwise="inserted"
        ).alias("outcome"),
    )


def restate_price_cells(stored: DataFrame, late: DataFrame) -> DataFrame:
    """Return upserts for the price cells affected by late sales."""
    agg_funcs = {"sale_rows": F.sum, "item_cnt_day": F.sum}
    return merge_aggregates(
        filter_affected_cells(stored, late),
        aggregate_price_cells(late),
        [*SHOP_ITEM_MONTH_KEYS, "item_price"],
        agg_funcs,
    )


def restate_panel(
    stored: DataFrame, late: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the panel rows changed by late sales: ``updated`` rows, and every month of an ``inserted`` pair.

    Targets and lags are additive, so each stored row is incremented by the deltas in its pair's late sales history.
    """
    histories = materialize(build_pair_history(late))
    deltas = {
        name: units_in(f"{MONTH_COL} - {lag}")
        for lag, name in enumerate(["target", *settings.lag_columns])
    }
    updated = (
        stored.join(histories, SHOP_ITEM_KEYS)
        .filter(greatest(*(delta != 0 for delta in deltas.values())))
        .select(
            *SHOP_ITEM_MONTH_KEYS,
            *((col(name) + delta).alias(name) for name, delta in deltas.items()),
        )
    )
    inserted = lag_panel(
        histories.join(stored.filter(col(MONTH_COL) == 0), SHOP_ITEM_KEYS, "left_anti"),
        settings,
    )
    return updated.withColumn("outcome", lit("updated")).union(
        inserted.withColumn("outcome", lit("inserted"))
    )


def build_next_panel_rows(
    stored: DataFrame, sales: DataFrame, month: int, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the panel rows to append for ``month``, backfilling earlier months with zeros for each ``new_pair``.

    The previous month's rows already contain all the required lags, so no other month is read.
    """
    lags = settings.lag_columns
    shifted = (
        stored.filter(col(MONTH_COL) == month - 1)
        .select(*SHOP_ITEM_KEYS, "target", *lags[:-1])
        .toDF(*SHOP_ITEM_KEYS, *lags)
    )
    monthly_totals = aggregate_monthly_sales(
        sales.filter(col(MONTH_COL) == month)
    ).select(*SHOP_ITEM_KEYS, "target")
    pairs = (
        shifted.join(monthly_totals, SHOP_ITEM_KEYS, "full")
        .withColumn("new_pair", isnull(lags[0]))
        .fillna(0.0, ["target", *lags])
    )
    missing_months = sequence(when(col("new_pair"), 0).otherwise(month), lit(month))
    return (
        pairs.withColumn(MONTH_COL, explode(missing_months))
        .withColumn(
            "target", when(col(MONTH_COL) == month, col("target")).otherwise(0.0)
        )
        .select(*SHOP_ITEM_MONTH_KEYS, "target", *lags, "new_pair")
    )
