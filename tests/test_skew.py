"""Skew-aware operators split hot keys and match their reference implementations."""

import itertools
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, when

from demandcast.operators.quantiles import (
    box_outliers,
    box_stats,
    compute_quantiles,
    rank_values,
)
from demandcast.operators.skew import join_summary, number_rows, with_running_totals
from tests.compare import plan_text, to_sorted_tuples
from tests.datasets import INF, NAN, create_df

PROBABILITIES = {"p0": 0.0, "p05": 0.05, "p50": 0.5, "p75": 0.75, "p100": 1.0}


@pytest.mark.parametrize("slice_rows", [10_000, 25])
@pytest.mark.parametrize("keys", [["key"], []])
def test_running_totals_match_reference_loop(spark, keys, slice_rows):
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot"] * 20 + [None] * 6 + ["cold"]), position, rng.randint(0, 5))
        for position in range(300)
    ]
    expected = {}
    for group in {key if keys else "all" for key, _, _ in rows}:
        group_rows = [
            (position, weight)
            for key, position, weight in rows
            if not keys or key == group
        ]
        running_totals = list(itertools.accumulate(weight for _, weight in group_rows))
        expected |= {
            position: (total, running_totals[-1])
            for (position, _), total in zip(group_rows, running_totals)
        }

    shuffled_df = create_df(
        spark, rng.sample(rows, len(rows)), "key string, place int, weight long"
    )
    result_df = with_running_totals(
        shuffled_df, keys, ["place"], ["weight"], slice_rows
    )
    assert sorted(result_df.columns) == [
        "key",
        "place",
        "weight",
        "weight_total",
        "weight_upto",
    ]
    actual = [
        (row.place, (row.weight_upto, row.weight_total)) for row in result_df.collect()
    ]
    assert sorted(actual) == sorted(expected.items())
    assert ("_slice" in plan_text(result_df)) == (slice_rows == 25)


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(
    rows=st.lists(
        st.tuples(
            st.sampled_from([None, 1, 1, 2]),
            st.none() | st.integers(-3, 3) | st.floats(-1e6, 1e6),
        ),
        min_size=30,
    ),
    slice_rows=st.sampled_from([3, 1000]),
)
def test_quantiles_match_numpy(spark, rows, slice_rows):
    ranked_df = rank_values(
        create_df(spark, rows, "key int, x double"), ["key"], "x", slice_rows
    )
    actual = {
        row.key: list(row[1:])
        for row in compute_quantiles(ranked_df, ["key"], PROBABILITIES).collect()
    }
    assert set(actual) == {key for key, x in rows if x is not None}
    for group, quantiles in actual.items():
        values = [x for key, x in rows if key == group and x is not None]
        assert quantiles == pytest.approx(
            np.quantile(values, list(PROBABILITIES.values())), abs=1e-6
        )


def test_rows_are_numbered_within_their_group(spark):
    df = create_df(
        spark, [(1, "b"), (1, "a"), (2, "c"), (1, "")], "key int, label string"
    )
    assert to_sorted_tuples(number_rows(df, ["key"], ["label"], "n")) == [
        (1, "", 0),
        (1, "a", 1),
        (1, "b", 2),
        (2, "c", 0),
    ]


def test_skew_join_splits_hot_key_when_summary_is_not_broadcast(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    df = spark.range(0, 50_000, 1, 8).withColumn(
        "key", when(col("id") % 10 == 0, col("id"))
    )
    joined_df = join_summary(df, df.groupBy("key").count(), ["key"], "left")
    assert sorted({row["count"] for row in joined_df.collect()}) == [1, 45_000]
    assert "skew=true" in plan_text(joined_df)


def test_box_plot_whiskers_never_end_inside_iqr(spark):
    df = create_df(
        spark,
        [(x, None) for x in [0, 0, 0, 100, NAN, INF, None]],
        "x double, blank double",
    )
    assert to_sorted_tuples(box_stats(df, ["x", "blank"])) == [
        ("blank", 0, None, None, None, None, None, 0, 0),
        ("x", 4, 0, 0, 25, 0, 25, 0, 1),
    ]


def test_value_on_tukey_fence_is_not_an_outlier(spark):
    df = create_df(
        spark, [(x,) for x in [-4.5, -4, 2, 2, 4, 6, 6, 12, 12.5]], "x double"
    )
    assert to_sorted_tuples(box_outliers(df, ["x"])) == [
        ("x", "high", 12.5),
        ("x", "low", -4.5),
    ]
