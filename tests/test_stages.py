"""End-to-end job runs and the CLI."""

import pytest
from demandcast.cli import JOBS, build_parser, main
from demandcast.sources.outputs import Outputs
from tests.compare import to_sorted_tuples


def test_cli_writes_output_under_job_name(spark, example_dir, tmp_path, capsys):
    main(
        [
            "monthly_lag_panel",
            "--input",
            example_dir,
            "--output",
            str(tmp_path),
            "--months",
            "6",
            "--lags",
            "2",
        ]
    )
    stored_df = Outputs(spark, tmp_path).read("monthly_lag_panel")
    assert (stored_df.count(), stored_df.columns[-1]) == (24, "target_2")
    assert "target_2" in capsys.readouterr().out


def test_cli_help_lists_every_job():
    help_text = build_parser().format_help()
    assert {"run_stages", "load_csv_tables", "stream_sales_files"} <= set(JOBS)
    assert all(name in help_text for name in JOBS)
