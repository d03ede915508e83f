"""Tests for configuration and the command-line interface."""

import pytest

from fetchframe import FetchOptions
from fetchframe.cli import JOBS, main
from tests.checking import check_result
from tests.conftest import settings


def test_option_precedence_is_kwargs_then_session_then_defaults(spark):
    with settings(
        spark, {"spark.fetchframe.timeout": "5", "spark.fetchframe.keep_alive": "FALSE"}
    ):
        options = FetchOptions.from_session(spark, timeout=7)
    assert (options.timeout, options.keep_alive, options.max_concurrency) == (
        7,
        False,
        32,
    )


@pytest.mark.parametrize(
    "wrong",
    [{"on_error": "skip"}, {"timeout": 0}, {"retries": -1}, {"proxy": "user@gate"}],
)
def test_invalid_settings_are_rejected(wrong):
    with pytest.raises(ValueError):
        FetchOptions(**wrong)


def test_job_writes_output_tables_and_report(spark, odd, output, capsys):
    main(["submit_forms", odd.folder, "--output", output.path])
    assert "form_body" in capsys.readouterr().out
    assert (
        len(check_result("submit_forms", output("report"), odd))
        == output("receipts").count()
    )


def test_parameters_and_settings_are_passed_to_job(spark, odd, output):
    main(
        [
            "dispatch_waves",
            odd.folder,
            "--output",
            output.path,
            "--set",
            "max_concurrency=0",
        ]
    )
    assert {row.slot for row in output("report").collect()} == {1}
    main(
        [
            "outage_windows",
            odd.folder,
            "--output",
            output.path,
            "--set",
            "min_failures=12",
        ]
    )
    assert [row.origin for row in output("report").collect()] == ["http://down.example"]


@pytest.mark.parametrize("job", ["get_text", "split_urls"])
def test_unknown_setting_exits_with_usage_error(job, capsys):
    with pytest.raises(SystemExit):
        main([job, "anywhere", "--set", "speed=11"])
    assert "'speed'" in capsys.readouterr().err


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_tokens = capsys.readouterr().out.split()
    assert set(JOBS) <= set(help_tokens)
