"""The command line lists every job and runs one to a Parquet folder."""

from tickwise import cli


def test_runs_a_job_to_parquet(spark, small_dir, scratch_dir):
    out = f"{scratch_dir}/board"
    assert cli.main(["run", "exchange_board", small_dir, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
