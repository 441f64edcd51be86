"""Test the command-line interface."""

import json
from pathlib import Path

import pytest

from flowwarden import cli
from flowwarden.sources.event_log import EventLog
from tests.support import event, make_table_df


def test_help_and_documentation_list_every_job():
    for text in (
        cli.build_parser().format_help(),
        (Path(__file__).parent.parent / "JOBS.md").read_text(),
    ):
        assert [name for name in cli.discover_jobs() if name not in text] == []


def test_job_requires_data_dir():
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(["soc_summary"])


def test_invalid_input_exits_with_error_message(spark, tmp_path, out):
    with pytest.raises(SystemExit, match="absent does not exist"):
        cli.main(["prepare", "--raw", str(tmp_path / "absent"), "--output", out], spark)


def test_passes_options_to_job_and_saves_result(spark, tiny_dir, out):
    cli.main(
        ["--save", out, "soc_summary", "--data-dir", tiny_dir, "--events", "7"], spark
    )
    assert spark.read.parquet(out).first()["total_requests"] == 7


def test_export_flags_include_synced_and_benign_events(spark, tmp_path, out, capsys):
    events_df = make_table_df(
        spark,
        "security_events",
        [event(1), event(2, synced=True), event(3, is_attack=0)],
    )
    log = EventLog(spark, str(tmp_path / "log")).adopt(events_df)
    for flags, expected_count in [
        ([], 1),
        ([], 0),
        (["--include-synced"], 2),
        (["--include-benign"], 1),
    ]:
        cli.main(["export", "--event-log", log.path, "--to", out, *flags], spark)
        assert json.loads(capsys.readouterr().out)["event_count"] == expected_count
