"""Tests for the CLI and rules file parsing."""

from __future__ import annotations

from datetime import time
from decimal import Decimal

import pytest

from stallwise import cli
from stallwise.catalog import JOBS
from stallwise.settings import (
    DEAL_WEIGHTS,
    AlertRule,
    DealRule,
    TargetRule,
    parse_rules,
)
from stallwise.streaming.runner import Pace
from tests.support import read_parquet_rows
from tests.tables import TODAY, make_alert_line


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    return lambda *args: cli.main(list(map(str, args)))


def parse_job_arguments(job_name: str, *options: str) -> dict[str, object]:
    args = cli.build_parser().parse_args([job_name, "--data-dir", "tables", *options])
    return cli.build_job_kwargs(JOBS[job_name], args)


def test_lists_every_job_with_summary(capsys):
    cli.main(["list"])
    job_lines = [
        line.split() for line in capsys.readouterr().out.splitlines() if line[0] == " "
    ]
    assert [name for name, *summary in job_lines if len(summary) > 3] == list(JOBS)


def test_parses_options_into_job_kwargs():
    assert parse_job_arguments("alert_threshold_sweep", "--percents", "5", "25") == {
        "as_of": TODAY,
        "rule": AlertRule(),
        "percents": [5, 25],
    }
    streaming_kwargs = parse_job_arguments(
        "stream_order_line_upsert", "--output-dir=out", "--poll-seconds=60"
    )
    assert streaming_kwargs == {"output_dir": "out", "pace": Pace(poll_seconds=60)}
    cutoff_options = ["--output-dir=out", "--earlier-cutoff=none", "--cutoff=15:30"]
    rerun_kwargs = parse_job_arguments("alert_new_since_last_run", *cutoff_options)
    assert (rerun_kwargs["earlier_cutoff"], rerun_kwargs["cutoff"]) == (
        None,
        time(15, 30),
    )


def test_job_uses_rules_from_file(run, tables, tmp_path):
    data_dir = tables(
        trade_hourly=[make_alert_line(paid_price=price) for price in (4, 5)]
    )
    rules_path = tmp_path / "rules.toml"
    output_path = tmp_path / "saved"
    rules_path.write_text("[alert]\nthreshold = 0.45\n")
    options = ["--as-of", "2024-03-15", "--rules", rules_path, "--save", output_path]
    run("alert_lines", "--data-dir", data_dir, *options)
    assert [row["paid_price"] for row in read_parquet_rows(output_path)] == [4]


@pytest.mark.parametrize(
    "job", ["daily_report_run", "order_line_history", "stream_discount_alert"]
)
def test_missing_source_exits_with_error_message(run, tmp_path, capsys, job):
    with pytest.raises(SystemExit, match="1"):
        run(job, "--data-dir", tmp_path, "--output-dir", tmp_path / "out")
    assert "lacks trade_hourly" in capsys.readouterr().err


def test_omitted_rules_use_defaults():
    rules = parse_rules("[alert]\nthreshold = 0.3\n[deals]\nmaster_campaign_id = 7\n")
    assert rules == {
        AlertRule: AlertRule(threshold=Decimal("0.3")),
        TargetRule: TargetRule(),
        DealRule: DealRule(master_campaign_id=7),
    }


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ("[alerts]", "unknown sections"),
        ("[alert]\nlimit = 1", "limit"),
        ("[alert]\nthreshold = 0", "must be positive"),
        ("[alert]\nexcluded_categories = 'Bags'", "must be a list"),
        ("[deals]\ndropped_categories = 'Motors'", "must be a list"),
        ("[targets]\nwindow_days = 400", "window_days"),
    ],
)
def test_rejects_invalid_rules(text, complaint):
    with pytest.raises(ValueError, match=complaint):
        parse_rules(text)


@pytest.mark.parametrize(
    ("changes", "complaint"),
    [
        ({"cr": None}, "missing for: cr"),
        ({"clicks": 0}, "unknown metrics: clicks"),
        ({"cr": 0.06}, "sum to 1"),
        ({"cr": float("nan")}, "sum to 1"),
    ],
)
def test_rejects_invalid_weights(changes, complaint):
    with pytest.raises(ValueError, match=complaint):
        DealRule(weights=DEAL_WEIGHTS | changes)
