"""Idempotent jobs that ingest new sales and produce an updated submission.

Both maintain ``price_cells``, the valid sales aggregated by shop, item, month and price. All features are derived
from that table, so only the first run reads the daily sales.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from demandcast.columns import SHOP_ITEM_MONTH_KEYS, MONTH_COL
from demandcast.models.boosting import Forecaster, TreeParams
from demandcast.models.forecasting import forecast_requests, refit
from demandcast.operators.cleaning import filter_outliers
from demandcast.operators.features import build_features
from demandcast.operators.prices import aggregate_price_cells
from demandcast.operators.restatement import restate_price_cells
from demandcast.plans.delivery import deliver
from demandcast.plans.features import store_feature_tables
from demandcast.plans.incremental import (
    check_latest_month,
    received_day,
    month_commit_label,
)
from demandcast.session import SMALL_SPLIT_SETTINGS, session_settings
from demandcast.settings import DEFAULTS, Settings
from demandcast.sources import files
from demandcast.sources.csv_tables import read_submission, write_submission
from demandcast.sources.keyed_table import KeyedTable
from demandcast.sources.outputs import Outputs
from demandcast.sources.scratch import materialize, scratch_scope
from demandcast.sources.tables import Tables


def _get_price_cells_table(
    outputs: Outputs, tables: Tables, settings: Settings
) -> KeyedTable:
    schema = f"shop_id long, item_id long, {MONTH_COL} int, item_price double, sale_rows long, item_cnt_day double"
    price_cells = KeyedTable(
        outputs.spark,
        outputs.path("price_cells"),
        schema,
        [*SHOP_ITEM_MONTH_KEYS, "item_price"],
        [MONTH_COL],
    )
    if not price_cells.exists():
        with session_settings(outputs.spark, SMALL_SPLIT_SETTINGS):
            price_cells.insert(
                aggregate_price_cells(filter_outliers(tables.sales, settings)),
                month_commit_label(settings.last_month),
            )
    return price_cells


def close_month(
    outputs: Outputs,
    tables: Tables,
    month: int,
    sales: DataFrame,
    settings: Settings = DEFAULTS,
) -> tuple[DataFrame, DataFrame]:
    """Idempotently ingest the ``sales`` for ``month``, then store and return the refreshed train and scoring tables.

    The first run also stores the tables as of the previous month. They are then overwritten rather than appended
    to, because a new month's prices and first sales also change the features of all earlier months.
    """
    previous_settings = replace(settings, months=month)
    current_settings = replace(settings, months=month + 1)
    price_cells = _get_price_cells_table(outputs, tables, previous_settings)
    if not price_cells.has_applied(month_commit_label(month)):
        check_latest_month(price_cells, month - 1)
        if not files.exists(outputs.spark, outputs.path("train.parquet")):
            store_feature_tables(
                outputs, *build_features(tables, previous_settings, price_cells.read())
            )
        price_cells.insert(
            aggregate_price_cells(
                filter_outliers(sales, current_settings).filter(col(MONTH_COL) == month)
            ),
            month_commit_label(month),
        )
    check_latest_month(price_cells, month)
    return store_feature_tables(
        outputs, *build_features(tables, current_settings, price_cells.read())
    )


@scratch_scope()
def roll_forecast_forward(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    params: TreeParams = TreeParams(),
) -> DataFrame:
    """Run the monthly cycle: close the last forecast month, refit the model and deliver the next month's forecast.

    The month to close is ``settings.forecast_month``, and its sales are read from ``next_month_sales``. Returns each
    request with its new features and forecast.
    """
    outputs = Outputs(spark, output_dir)
    tables = Tables.from_folder(spark, data_dir)
    train, scoring = close_month(
        outputs, tables, settings.forecast_month, tables["next_month_sales"], settings
    )
    model = refit(train, params, settings)
    model.save(outputs)
    return deliver(model, scoring, outputs, settings)


@scratch_scope()
def revise_forecast_after_late_sales(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    params: TreeParams = TreeParams(),
) -> DataFrame:
    """Update the submission with late-arriving sales, scoring with the saved model instead of refitting.

    The first run stores the ``model``, its ``category_codes``, the ``scoring`` table and the ``first_submission``.
    Every run merges any unprocessed late records. Returns each request with its revised features and both the
    original and revised forecasts.
    """
    outputs = Outputs(spark, output_dir)
    tables = Tables.from_folder(spark, data_dir)
    price_cells = _get_price_cells_table(outputs, tables, settings)
    check_latest_month(price_cells, settings.last_month)
    delivery_marker = outputs.path("_delivered", f"month-{settings.forecast_month}")
    if not files.exists(spark, delivery_marker):
        train, scoring = build_features(tables, settings, price_cells.read())
        model = refit(train, params, settings)
        scoring = outputs.write("scoring", scoring)
        model.save(outputs)
        outputs.write(
            "category_codes",
            train.select("item_category_id", "sub_category").distinct(),
        )
        write_submission(
            forecast_requests(model, scoring, settings), outputs, "first_submission"
        )
        files.touch(spark, delivery_marker)

    late_sales = filter_outliers(tables["late_sales"], settings)
    price_cells.upsert_once(
        late_sales,
        "record_id",
        lambda new_records: restate_price_cells(price_cells.read(), new_records),
        received_day(),
    )
    # Reading the upserted table requires a join. Materialize it so that each consumer does not repeat the join.
    _, revised_scoring = build_features(
        tables, settings, materialize(price_cells.read())
    )
    # A late sale can add a subcategory and shift the label encoding, so restore the codes the model was trained on.
    recoded_scoring = revised_scoring.drop("sub_category").join(
        outputs.read("category_codes"), "item_category_id", "left"
    )
    scoring = outputs.write("scoring", recoded_scoring.select(*revised_scoring.columns))
    previous_forecasts = read_submission(outputs, "first_submission").withColumnRenamed(
        "item_cnt_month", "previous_forecast"
    )
    forecasts = deliver(
        Forecaster.load(outputs.path("model")), scoring, outputs, settings
    ).join(previous_forecasts, "id")
    return forecasts.select(*scoring.columns, "previous_forecast", "item_cnt_month")
