"""Tests for the corpus jobs CLI."""

from __future__ import annotations

import pytest

from stallwise.llm import __main__ as cli
from stallwise.llm.jobs import JOBS
from tests.support import read_parquet_rows


def test_job_saves_result(spark, corpus, output_dir, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    data_dir = corpus(pages=[(1, "u", "<nav>Home</nav><p>Café")])
    cli.main(["page_texts", "--data-dir", data_dir, "--save", output_dir])
    assert read_parquet_rows(output_dir) == [
        {"page_id": 1, "url": "u", "text": "Café", "n_chars": 4}
    ]


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert len(JOBS) == 10 and all(job.__name__ in help_text for job in JOBS)
