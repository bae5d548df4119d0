"""Tests for CSV I/O, upload parsing and output locations. All file contents are synthetic."""

from types import SimpleNamespace

import pytest
from demandcast.session import run_concurrently
from demandcast.sources import files
from demandcast.sources.outputs import Outputs
from demandcast.sources.schemas import RAW_TABLES
from demandcast.sources.scratch import materialize, scratch_scope, get_checkpoint_root
from demandcast.sources.tables import read_input, verify_columns
from demandcast.sources.uploads import parse_uploads
from tests.compare import assert_same_rows, to_sorted_tuples
from tests.datasets import create_df

SHOPS_SCHEMA = RAW_TABLES["shops"]


def test_read_fails_on_incomplete_input_or_missing_column(spark, tmp_path):
    (tmp_path / "daily_sales.parquet" / "_temporary").mkdir(parents=True)
    with pytest.raises(FileNotFoundError):
        read_input(spark, str(tmp_path), "daily_sales")
    create_df(spark, [(1, "Oslo")], "shop_id long, name string").write.parquet(
        str(tmp_path / "shops.parquet")
    )
    with pytest.raises(ValueError, match="shop_name"):
        verify_columns(spark, str(tmp_path))
    with pytest.raises(ValueError, match="shop_name"):
        read_input(spark, str(tmp_path), "shops")


def test_upload_parsing_is_independent_of_chunk_size(spark, awkward_dir):
    uploads_df = read_input(spark, awkward_dir, "sales_files")
    assert_same_rows(
        parse_uploads(uploads_df, chunk_lines=2), parse_uploads(uploads_df)
    )


def test_output_store_does_not_overwrite_unmanaged_files(spark, tmp_path):
    unmanaged_file = tmp_path / "train.parquet"
    unmanaged_file.write_text("someone else's")
    with pytest.raises(FileExistsError):
        Outputs(spark, tmp_path).write("train", spark.range(1))
    assert unmanaged_file.read_text() == "someone else's"


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )
    assert materialized_df.count() == 3


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(1))
    with scratch_scope():
        scoped_dfs = [
            materialize(outer_df),
            *run_concurrently(spark, [lambda: materialize(outer_df)]),
        ]
        result_df = Outputs(spark).write("result", scoped_dfs[0])
    assert not any(
        files.exists(spark, path) for df in scoped_dfs for path in df.inputFiles()
    )
    assert outer_df.count() == result_df.count() == 1


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(SimpleNamespace(conf={}, sparkContext=context))
