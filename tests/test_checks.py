"""Tests for table-agnostic operators: validation, previews, downcasting and label encoding."""

import json

import pytest
from pyspark.errors import PySparkException
from demandcast.operators.dimensions import label_encode
from tests.compare import to_sorted_tuples
from tests.datasets import create_df


def test_label_encode_fails_on_unseen_label(spark):
    train_df = create_df(spark, [("b",), ("a",), (None,), ("b",)], "city string")
    assert to_sorted_tuples(label_encode(train_df, {"city": "code"})) == [
        (None, None),
        ("a", 0),
        ("b", 1),
        ("b", 1),
    ]
    with pytest.raises(PySparkException, match="city has no code for c"):
        label_encode(
            create_df(spark, [("c",)], "city string"), {"city": "code"}, fit_on=train_df
        ).collect()
