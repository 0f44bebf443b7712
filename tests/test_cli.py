"""The command-line entry point lists every job and writes a result."""

import os

import pytest

from ludoscope import __main__ as cli


def test_every_job_is_listed():
    names = cli.job_names()
    assert "top_year_for_genre" in names and "full_build" in names and "stream_lines_per_hour" in names
    assert not any(n.startswith("_") for n in names)


def test_cli_writes_a_result(spark, data_root, scratch):
    out = os.path.join(scratch, "top")
    cli.main(["top_year_for_genre", f"{data_root}/sf0.001", "--arg", "genre=ACTION", "--out", out])
    rows = spark.read.parquet(out).collect()
    assert len(rows) == 1 and rows[0].genre.lower() == "action"


def test_cli_rejects_unknown_arguments(data_root):
    with pytest.raises(SystemExit):
        cli.main(["top_year_for_genre", f"{data_root}/sf0.001", "--arg", "colour=red"])
