"""Test the command-line interface and the job catalog."""

import pytest

from squadworth.__main__ import build_parser, main
from squadworth.catalog import JOB_MODULES, JOBS, discover_jobs
from squadworth.sources.store import Outputs


def test_job_names_are_unique_and_listed_in_help():
    assert sum(len(discover_jobs(module)) for module in JOB_MODULES) == len(JOBS)
    assert set(JOBS) <= set(build_parser().format_help().split())


def test_passes_options_to_job_and_writes_result(spark, made_up_dir, tmp_path, capsys):
    main(["preview_rows", made_up_dir, str(tmp_path), "--count", "7", "--show", "2"])
    assert "only showing top 2 rows" in capsys.readouterr().out
    assert Outputs(spark, str(tmp_path)).read("preview_rows").count() == 7


def test_passes_output_dir_to_job_that_writes_outputs(spark, made_up_dir, tmp_path):
    main(["lasso_fit", made_up_dir, str(tmp_path), "--alpha", "1e15", "--show", "0"])
    assert (
        Outputs(spark, str(tmp_path))
        .read("valuation_model")
        .filter("coefficient != 0")
        .count()
        == 1
    )


def test_unknown_job_exits_with_usage_error():
    with pytest.raises(SystemExit):
        main(["no_such_job", "somewhere"])
