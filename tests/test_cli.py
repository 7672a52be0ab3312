import pytest
from pyspark.errors import AnalysisException

from tallyglass import cli
from tests.stopping import read_stored_rows

JAN_31_LOG_PARTITION = "alert_log/event_date=2024-01-31"


@pytest.mark.parametrize("command", ["", *cli.JOBS, "stream", "query"])
def test_help_prints_usage_for_every_command(capsys, command):
    with pytest.raises(SystemExit, match="0"):
        cli.main([*command.split(), "--help"])
    assert "usage: tallyglass" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("command", "table", "n_rows"),
    [
        ("feed-report --as-of 2024-01-30T09:00 --days 3", "feed_series", 12),
        (
            "bootstrap --period 2024-01-15:2024-01-21 --pairs 1:2 0:3 --n-replicates 7",
            "bootstrap_differences",
            14,
        ),
        (
            "monitor-catch-up --as-of 2024-01-31T01:15 --monitors configured --cooldown 1",
            JAN_31_LOG_PARTITION,
            51,
        ),
        (
            "ratio-bootstrap --numerator likes --session-gap 5 --n-replicates 3",
            "ratio_intervals",
            8,
        ),
        ("stream experiments --to-end", "experiment_summary", 8),
        ("query feed_daily_report", "feed_daily_report", 7),
    ],
)
def test_options_are_passed_to_job(spark, sample_dir, store, command, table, n_rows):
    cli.main(
        [*command.split(), "--data", sample_dir, "--output", store.location], spark
    )
    assert len(read_stored_rows(store, table)) == n_rows


def test_parameter_without_default_is_required(capsys):
    with pytest.raises(SystemExit, match="2"):
        cli.main("ab-test --data in --output out --groups 1:2".split())
    assert "--period" in capsys.readouterr().err


def test_errors_are_not_swallowed(spark, tmp_path, store):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        cli.main(
            ["monitor", "--data", str(tmp_path), "--output", store.location], spark
        )
