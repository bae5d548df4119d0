"""The training and scoring tables of the forecaster.

The daily sales are scanned once, into price cells, and all lookups are made once per pair. Both tables are then cut
from the same pair rows, so they cannot disagree about a code, a price or a default.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, least, lit, try_element_at

from demandcast.columns import SHOP_ITEM_MONTH_KEYS, MONTH_COL, SHOP_ITEM_KEYS
from demandcast.operators.cleaning import filter_outliers, impute_price
from demandcast.operators.dimensions import LABEL_CODES, enrich_dimensions, label_encode
from demandcast.operators.first_sales import (
    item_release_month,
    shop_open_month,
    with_first_sale_months,
)
from demandcast.operators.panel import (
    build_dense_panel,
    with_lag_features,
    build_pair_history,
)
from demandcast.operators.prices import (
    aggregate_price_cells,
    price_feature,
    compute_point_in_time_prices,
    compute_typical_prices,
)
from demandcast.operators.skew import join_summary
from demandcast.session import (
    NARROW_ROW_ARROW_SETTINGS,
    SMALL_SPLIT_SETTINGS,
    run_concurrently,
    session_settings,
    repartition_by_keys,
    task_count,
)
from demandcast.settings import DEFAULTS, Settings
from demandcast.sources.scratch import materialize
from demandcast.sources.tables import Tables


def materialize_price_cells(tables: Tables, settings: Settings = DEFAULTS) -> DataFrame:
    """The price cells of the kept sales, stored for their several readers."""
    with session_settings(tables.sales.sparkSession, SMALL_SPLIT_SETTINGS):
        return materialize(
            aggregate_price_cells(filter_outliers(tables.sales, settings))
        )


def build_encoded_pairs(
    cells: DataFrame, tables: Tables, extra_labels: Sequence[str] = ()
) -> DataFrame:
    """The stored history of every sold or requested pair, with its category and its coded ``sub_category``.

    The model does not use the main category or the city; name them in ``extra_labels`` to get their codes too.
    """
    histories = build_pair_history(cells, tables.requests, stored_cells=True)
    codes = {label: LABEL_CODES[label] for label in ["sub_category", *extra_labels]}
    coded = label_encode(materialize(enrich_dimensions(histories, tables)), codes)
    return coded.drop(*LABEL_CODES).withColumnRenamed("sub_code", "sub_category")


def build_pair_features(
    tables: Tables,
    settings: Settings = DEFAULTS,
    extra_labels: Sequence[str] = (),
    cells: DataFrame | None = None,
) -> DataFrame:
    """The coded pairs with their first-sale months and price, stored for reuse.

    A shop or item that never sold, or that its dimension does not list, counts as new in the forecast month.
    These features are taken from the whole history; ``point_in_time_panel`` gives them without hindsight.
    Given stored price ``cells``, the daily sales are not read.
    """
    cells = materialize_price_cells(tables, settings) if cells is None else cells

    def pairs_and_shops() -> tuple[DataFrame, DataFrame]:
        coded = build_encoded_pairs(cells, tables, extra_labels)
        return coded, shop_open_month(coded.join(tables.shops, "shop_id", "left_semi"))

    def item_prices() -> DataFrame:
        return compute_typical_prices(
            impute_price(cells, weight="sale_rows"), tables.items, weight="sale_rows"
        )

    with session_settings(cells.sparkSession, NARROW_ROW_ARROW_SETTINGS):
        (pairs, by_shop), prices = run_concurrently(
            cells.sparkSession, [pairs_and_shops, item_prices]
        )
    releases = item_release_month(pairs).join(tables.items, "item_id", "left_semi")
    by_item = prices.join(releases, "item_id", "left").select(
        "item_id",
        "release_month",
        "category_mean",
        price_feature(
            col("item_median"), col("category_mean"), settings.price_mode
        ).alias("item_price_median"),
    )
    # Stored, the item figures have a known size, and the pairs are shuffled only if that is too large to broadcast.
    with_items = join_summary(pairs, materialize(by_item), ["item_id"], "left")
    described = join_summary(with_items, by_shop, ["shop_id"], "left")
    return materialize(
        described.fillna(settings.forecast_month, ["open_month", "release_month"])
    )


def _count_panel_values(pairs: DataFrame, settings: Settings) -> int:
    """The size of the training table of stored pairs. Its tasks are sized by that, as writers sort a task's rows."""
    return pairs.count() * settings.months * (len(settings.features) + 1)


def _expand_to_panel(pairs: DataFrame, settings: Settings, values: int) -> DataFrame:
    """The dense panel in an order set by the keys alone, so a recomputed partition comes back as it was."""
    return build_dense_panel(
        repartition_by_keys(pairs, SHOP_ITEM_KEYS, values).sortWithinPartitions(
            *SHOP_ITEM_KEYS
        ),
        settings.months,
    )


def select_features(
    panel: DataFrame, settings: Settings = DEFAULTS, extra: Sequence[str] = ()
) -> DataFrame:
    """The model inputs and ``target`` of a dense panel of pair features, plus any ``extra`` columns."""
    return with_lag_features(panel, settings.lags).select(
        *settings.features, "target", *extra
    )


def training_frame(
    pairs: DataFrame, settings: Settings = DEFAULTS, extra: Sequence[str] = ()
) -> DataFrame:
    """One row per pair and month of the history: the model inputs and the unclipped ``target``.

    An item's pairs are neighbours, so the features that they share compress well and are cheap to fit on.
    """
    tasks = task_count(pairs.sparkSession, _count_panel_values(pairs, settings))
    order = ["item_id", "shop_id"]
    by_item = pairs.repartitionByRange(tasks, *order).sortWithinPartitions(*order)
    return select_features(build_dense_panel(by_item, settings.months), settings, extra)


def sorted_training_frame(pairs: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """The training rows by shop, item and month. The pairs are range-partitioned, so the panel need not be."""
    ranged = pairs.repartitionByRange(
        task_count(pairs.sparkSession, _count_panel_values(pairs, settings)),
        *SHOP_ITEM_KEYS
    )
    return select_features(
        build_dense_panel(ranged, settings.months), settings
    ).orderBy(*SHOP_ITEM_MONTH_KEYS)


def build_requested_pair_features(
    pairs: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """One row per requested pair: the model inputs for the forecast month."""
    rows = pairs.filter("requested").withColumn(MONTH_COL, lit(settings.forecast_month))
    return with_lag_features(rows, settings.lags).select(*settings.features)


def build_scoring_features(
    requests: DataFrame, pairs: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """One row per request: its ``id`` and the model inputs of its pair."""
    return join_summary(
        requests, build_requested_pair_features(pairs, settings), SHOP_ITEM_KEYS
    ).select("id", *settings.features)


def build_features(
    tables: Tables, settings: Settings = DEFAULTS, cells: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """The training table and the scoring table, from the raw tables or from stored price ``cells``."""
    pairs = build_pair_features(tables, settings, cells=cells)
    return training_frame(pairs, settings), build_scoring_features(
        tables.requests, pairs, settings
    )


def with_timelines(
    pairs: DataFrame, cells: DataFrame, tables: Tables, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add first-sale months and month-by-month prices to stored pair histories that have their category."""
    medians, means = compute_point_in_time_prices(
        impute_price(cells, weight="sale_rows"), tables.items, settings.months
    )
    priced = join_summary(with_first_sale_months(pairs), medians, ["item_id"], "left")
    return join_summary(priced, materialize(means), ["item_category_id"], "left")


def build_point_in_time_panel(
    timelines: DataFrame, settings: Settings = DEFAULTS, pairs: int | None = None
) -> DataFrame:
    """The dense panel with first-sale months and prices as they were known when each month began.

    A shop or item without earlier sales counts as new in the row's own month. Tasks are sized by the number of
    ``pairs``; give it if the timelines are not stored, and so are costly to count.
    """
    # A pair has up to three maps, each with a key and a value per month.
    values = (timelines.count() if pairs is None else pairs) * 6 * settings.months
    month = col(MONTH_COL)
    price = price_feature(
        try_element_at("medians", month),
        try_element_at("means", month),
        settings.price_mode,
    )
    return _expand_to_panel(timelines, settings, values).withColumns(
        {
            "open_month": least("open_month", month),
            "release_month": least("release_month", month),
            "item_price_median": price,
        }
    )
