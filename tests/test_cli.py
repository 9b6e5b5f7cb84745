import re

import pytest

from tabledoc import cli
from tabledoc.session import run_concurrently


def test_runs_job_with_options(spark, awkward_dir, tmp_path, capsys):
    cli.main(["top_k", awkward_dir, "--count", "2", "--output", str(tmp_path / "best")])
    assert spark.read.parquet(str(tmp_path / "best")).count() == 2

    cli.main(
        [
            "top_up_rows",
            awkward_dir,
            "--size",
            "16",
            "--database-dir",
            str(tmp_path / "database"),
        ]
    )
    assert capsys.readouterr().out.count("Dummy") == 1


def test_nested_settings_are_exposed_as_options(spark, awkward_dir, capsys):
    cli.main(["schema_diff", awkward_dir, "--ignore-collation"])
    output = capsys.readouterr().out
    assert "max_length" in output and "collation_name" not in output


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_tokens = capsys.readouterr().out.split()
    assert set(cli.discover_jobs()) <= set(help_tokens)


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(3).count())
        )
    assert counts == [3]
