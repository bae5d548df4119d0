"""Input split size used when aggregating daily sales into price cells."""

from demandcast.operators import features
from demandcast.sources.tables import Tables

SPLIT_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


def test_sales_aggregation_uses_small_splits_and_restores_session_config(
    spark, example_dir, configure, monkeypatch
):
    configure({SPLIT_BYTES_KEY: "1g"})
    split_sizes = []
    materialize = features.materialize
    monkeypatch.setattr(
        features,
        "materialize",
        lambda df: split_sizes.append(spark.conf.get(SPLIT_BYTES_KEY))
        or materialize(df),
    )
    assert not features.materialize_price_cells(
        Tables.from_folder(spark, example_dir)
    ).isEmpty()
    assert (split_sizes, spark.conf.get(SPLIT_BYTES_KEY)) == (["8m"], "1g")
