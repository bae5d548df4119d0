import math
from datetime import date

from pyspark.sql.functions import col

from demandcast.functions.dates import month_index, parse_sale_date
from demandcast.functions.labels import city, first_match, main_category, sub_category
from demandcast.functions.numbers import clip, finite, mae, nan_to_null, rmse, total
from tests.datasets import INF, NAN, create_df


def evaluate(spark, column_fn, values, data_type):
    df = create_df(spark, [(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.select(column_fn(col("x"))).collect()]


def test_category_names_split_only_on_exact_separator(spark):
    names = [
        "a - b",
        "a - b - c",
        "alone",
        "a-b",
        " - b",
        "a - ",
        "a  -  b",
        "a \N{EN DASH} b",
        "",
        None,
    ]
    expected_main = [
        "a",
        "a",
        "alone",
        "a-b",
        "",
        "a",
        "a ",
        "a \N{EN DASH} b",
        "",
        None,
    ]
    expected_sub = ["b", "b", "", "", "b", "", " b", "", "", None]
    assert evaluate(spark, main_category, names, "string") == expected_main
    assert evaluate(spark, sub_category, names, "string") == expected_sub


def test_city_ends_at_first_ascii_space(spark):
    names = [
        "Nizhny Novgorod Centre",
        "Online",
        " Lead",
        "a\N{NO-BREAK SPACE}b c",
        None,
    ]
    assert evaluate(spark, city, names, "string") == [
        "Nizhny",
        "Online",
        "",
        "a\N{NO-BREAK SPACE}b",
        None,
    ]


def test_first_match_respects_rule_order_and_skips_null_conditions(spark):
    def classify_size(x):
        return first_match({"huge": x > 100, "big": x > 10}, otherwise="other")

    assert evaluate(spark, classify_size, [500, 50, 5, None], "int") == [
        "huge",
        "big",
        "other",
        "other",
    ]


def test_clip_preserves_null_and_nan(spark):
    *clipped, nan_result = evaluate(
        spark, lambda x: clip(x, 20), [-1, 0.5, 21, INF, -INF, None, NAN], "double"
    )
    assert clipped == [0, 0.5, 20, 20, 0, None]
    assert math.isnan(nan_result)


def test_nan_and_infinity_become_null(spark):
    values = [1.5, NAN, INF, -INF, None]
    assert evaluate(spark, nan_to_null, values, "double") == [
        1.5,
        None,
        INF,
        -INF,
        None,
    ]
    assert evaluate(spark, finite, values, "double") == [1.5, None, None, None, None]


def test_error_metrics_and_total_on_populated_and_empty_input(spark):
    df = create_df(spark, [(0, 1), (0, -7)], "label double, prediction double")
    metrics = [
        rmse("label", "prediction"),
        mae("label", "prediction"),
        total("prediction"),
    ]
    assert tuple(df.agg(*metrics).first()) == (5, 4, -6)
    assert tuple(df.limit(0).agg(*metrics).first()) == (None, None, 0)


def test_parse_sale_date_accepts_only_valid_dates_in_exact_format(spark):
    valid = {
        "29.02.2024": date(2024, 2, 29),
        "01.01.1900": date(1900, 1, 1),
        "31.12.9999": date(9999, 12, 31),
    }
    invalid = [
        "29.02.2023",
        "31.12.1899",
        "1.1.2021",
        " 01.01.2021",
        "01.01.2021\n",
        "2021-01-01",
        "00.00.0000",
        "",
        None,
    ]
    assert evaluate(spark, parse_sale_date, [*valid, *invalid], "string") == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_month_index_counts_from_january_of_start_year(spark):
    dates = [date(2021, 1, 31), date(2023, 10, 1), date(2020, 12, 31)]
    assert evaluate(
        spark, lambda date_col: month_index(date_col, 2021), dates, "date"
    ) == [0, 33, -1]
