"""Tests for the command-line interface. The access key and URL are fake."""

import json
import os
import subprocess
import sys
from functools import partial
from pathlib import Path

import pytest

from squadlake import cli, schemas
from squadlake.incremental.silver import append_to_history
from squadlake.sources.service import Response, Service
from tests.support.builders import (
    make_document,
    create_df,
    make_group,
    make_member,
    make_snapshot_row,
    create_snapshots_df,
)


@pytest.fixture
def command(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run(command_line: str) -> str:
        cli.main(command_line.split())
        return capsys.readouterr().out

    return run


def test_end_to_end_from_api_ingestion_to_leaderboard(command, monkeypatch, tmp_path):
    response = Response(
        200, json.dumps(make_document(make_group(make_member(1, name="Zoë"))))
    )
    monkeypatch.setattr(
        cli, "Service", partial(Service, transport=lambda request: response)
    )
    monkeypatch.setenv(cli.ACCESS_KEY_ENV_VAR, "made-up-key")
    ingest_cmd = f"ingest {tmp_path}/landing --mode api --url https://squads.example"

    assert command(f"{ingest_cmd} --team-id 1 2").split()[-2:] == ["ok", "2"]
    resume_output = command(
        f"{ingest_cmd} --team-id 1 2 3 --resume --call-log {tmp_path}/log"
    )
    assert resume_output.split()[-2:] == ["ok", "1"]
    assert command(f"ingest {tmp_path}/landing").split()[-3:] == ["True", "None", "3"]
    leaderboard = command(
        f"run {tmp_path}/landing {tmp_path}/lake --database cli --carry team_id"
    )
    assert leaderboard.count("Zoë") == 3


def test_run_accepts_extra_fields_and_constraints(spark, command, tmp_path):
    (tmp_path / "squad.json").write_text(
        json.dumps(make_document(make_group(make_member(1, shirt=7))))
    )
    run_cmd = f"run {tmp_path}/squad.json {tmp_path}/lake --database wider --field shirt shirt int"
    command(f"{run_cmd} --require gold shirt>0")
    with pytest.raises(Exception, match="breaks the constraint"):
        command(f"{run_cmd} --require silver shirt>7 --require silver goals>0")
    assert spark.table("wider.gold_performance").first().shirt == 7


def test_refresh_prints_leaderboard(command, tmp_path):
    metadata = {"team_id": 1, "ingested_at": "2024-02-01T00:00:00Z"}
    payload = {
        "_ingestion_metadata": metadata,
        **make_document(make_group(make_member(1, name="Zoë"))),
    }
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing/squad.json").write_text(json.dumps(payload))
    assert "Zoë" in command(
        f"refresh {tmp_path}/landing {tmp_path}/lake --database refreshed"
    )


def test_history_is_compacted_and_published_as_star_schema(spark, command, tmp_path):
    history_path = f"{tmp_path}/history"
    teams_path = f"{tmp_path}/teams"
    for i in range(2):
        append_to_history(
            create_snapshots_df(spark, [make_snapshot_row(i, i)]), history_path
        )
    create_df(spark, [], schemas.TEAMS).write.save(teams_path)
    assert "Compacted 1 " in command(f"compact {history_path} 2025-01-01")
    fact_table, *_ = command(
        f"star {history_path} {teams_path} {tmp_path}/star --database dashboard"
    ).split()
    assert spark.table(fact_table).count() == 2


def test_api_ingestion_requires_url_and_access_key(command, monkeypatch, tmp_path):
    monkeypatch.delenv(cli.ACCESS_KEY_ENV_VAR, raising=False)
    with pytest.raises(SystemExit, match="--url"):
        command(f"ingest {tmp_path} --mode api")
    with pytest.raises(ValueError, match="access key"):
        command(
            f"ingest {tmp_path} --mode api --url https://squads.example --team-id 1"
        )


def test_lists_and_runs_queries_and_saves_results(spark, command, sample_dir, tmp_path):
    assert "top_performers" in command("list")
    assert "market_tier" in command(
        f"query top_performers {sample_dir} --output {tmp_path}"
    )
    assert spark.read.load(str(tmp_path)).count() == 10


def test_ascii_locale_does_not_corrupt_names(tmp_path):
    (tmp_path / "squad.json").write_text(
        json.dumps(make_document(make_group(make_member(1, name="Zoë"))))
    )
    result = subprocess.run(
        [sys.executable, "-m", "squadlake", "run", "squad.json", "lake"],
        cwd=tmp_path,
        env={
            **os.environ,
            "LC_ALL": "C",
            "PYTHONPATH": str(Path(cli.__file__).parents[1]),
        },
        capture_output=True,
        encoding="utf-8",
        timeout=300,
    )
    assert "Zoë" in result.stdout or "start Spark with LC_ALL=C.UTF-8" in result.stderr
