"""The command-line runner writes a job's result where it is told to."""

from tests.oracle import assert_same_rows, data_dir
from viewhouse.__main__ import jobs, main
from viewhouse.plans import reports


def test_every_job_is_runnable_by_name():
    names = jobs()
    assert "rank_correlation_report" in names and "catch_up_all_intervals" in names
    assert "fetch_tracked_documents" not in names


def test_runner_writes_the_result(spark, tmp_path):
    root = data_dir("sf0.01")
    out = str(tmp_path / "out")
    main(["monthly_channel_totals", root, "--out", out])
    assert_same_rows(spark.read.parquet(out), root, reports.MONTHLY_CHANNEL_TOTALS_SQL)
