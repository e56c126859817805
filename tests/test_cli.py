"""End-to-end tests for the command-line interface."""

from __future__ import annotations

import pytest

from eventknit import cli
from tests.support.model import case_logs, case_summaries
from tests.support.tables import collect_by_key, log, message, write_tables

CLOSED_STATUSES = {
    key: case[0] for key, case in case_summaries("complete", "expired").items()
}


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Return a CLI runner that expands `@` to the temp directory, with input tables in `@data`."""
    write_tables(
        tmp_path / "data",
        service_logs=[*case_logs(), log(-1, "clock", "Z", 1000)],
        result_messages=[
            message(1, "Events_Expired", b'{"transaction": "single event"}')
        ],
    )
    monkeypatch.setattr(cli, "build_session", lambda _name: spark)
    return lambda command: cli.main(command.replace("@", f"{tmp_path}/").split())


def closed(df) -> dict:
    return {
        key: row["status"]
        for key, row in collect_by_key(df.filter("status != 'pending'")).items()
    }


def test_rejects_unknown_query(run):
    with pytest.raises(SystemExit):
        run("query nothing --data @data")
