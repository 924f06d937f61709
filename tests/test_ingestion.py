"""Tests for API ingestion and landing, using a stub transport. API keys and hosts are fake."""

import email
import io
import json
import logging
import urllib.error
import urllib.request
import urllib.response
import uuid
from pathlib import Path

import pytest

from squadlake.plans import ingestion
from squadlake.sources import landing
from squadlake.sources.service import Response, Service, fetch
from tests.support.builders import make_document, create_df, make_group, make_member
from tests.support.comparing import records, to_sorted_tuples

URL = "https://squads.example/roster?lang=en"
KEY = "made-up-key"
SQUAD_JSON = json.dumps(
    make_document(make_group(make_member(1, name="Zoë"), make_member(2)))
)


def make_stub_service(responses: dict, marker_dir: Path | None = None) -> Service:
    """Create a service with a stub transport.

    ``responses`` maps each team ID to a ``(status, body)`` tuple or an exception to raise.
    If ``marker_dir`` is set, one marker file is created there per request.
    """

    def transport(request):
        team_id = request.team["team_id"]
        if marker_dir:
            (marker_dir / f"{team_id}_{uuid.uuid4()}").touch()
        if isinstance(responses[team_id], Exception):
            raise responses[team_id]
        return Response(*responses[team_id])

    return Service(URL, KEY, transport, tasks=2)


def create_teams_df(spark, team_ids):
    return create_df(spark, [(team_id,) for team_id in team_ids], "team_id long")


def run_ingestion(
    spark, base_dir: Path, responses: dict, marker_dir: Path | None = None, **options
):
    options.update(
        teams=create_teams_df(spark, responses),
        service=make_stub_service(responses, marker_dir),
    )
    return ingestion.ingest(
        spark, "api", f"{base_dir}/landing", call_log=f"{base_dir}/log", **options
    )


def read_landed_team_ids(spark, base_dir: Path) -> list[int]:
    return [
        team_id
        for (team_id,) in to_sorted_tuples(
            landing.read_landing(spark, f"{base_dir}/landing"), "team_id"
        )
    ]


def stub_http_transport(monkeypatch, status: int, headers: str = "") -> list[tuple]:
    """Patch urllib's HTTPS handler and return a list that records outgoing requests."""
    sent_requests = []

    def fake_https_open(_, request):
        sent_requests.append((request.full_url, request.headers, request.timeout))
        body = io.BytesIO("né".encode())
        response_headers = email.message_from_string(headers)
        response = urllib.response.addinfourl(
            body, response_headers, request.full_url, status
        )
        response.msg = ""
        return response

    monkeypatch.setattr(urllib.request.HTTPSHandler, "https_open", fake_https_open)
    return sent_requests


@pytest.mark.parametrize("target", ["https://elsewhere.example/", "https://[malformed"])
def test_redirect_is_not_followed(monkeypatch, target):
    sent_requests = stub_http_transport(monkeypatch, 302, f"Location: {target}")
    assert (
        Service(URL, KEY).call({"team_id": 12})["status_code"] == 302
        and len(sent_requests) == 1
    )


def test_request_includes_team_id_host_and_api_key(monkeypatch):
    sent_requests = stub_http_transport(monkeypatch, 403)
    result = Service(URL, KEY).call({"team_id": 12})
    headers = {"X-rapidapi-host": "squads.example", "X-rapidapi-key": KEY}
    assert sent_requests == [(f"{URL}&equipe=12", headers, 15)]
    assert (result["status_code"], result["error"], result["body"]) == (403, None, "né")


@pytest.mark.parametrize("key", [None, "", "made-up\nkey"])
def test_service_rejects_missing_or_invalid_api_key(key):
    with pytest.raises(ValueError, match="access key") as exc_info:
        Service(URL, key)
    assert "made-up" not in str(exc_info.value)


def test_ingest_rejects_invalid_arguments(spark, tmp_path):
    with pytest.raises(ValueError, match="Unknown mode"):
        ingestion.ingest(spark, "live", str(tmp_path))
    with pytest.raises(ValueError, match="access key"):
        ingestion.ingest(spark, "api", str(tmp_path))
    with pytest.raises(FileNotFoundError):
        ingestion.ingest(spark, "test", str(tmp_path / "absent"))
    inputs = {"teams": create_teams_df(spark, [1]), "service": make_stub_service({})}
    with pytest.raises(ValueError, match="separate folders"):
        ingestion.ingest(
            spark, "api", str(tmp_path), call_log=f"{tmp_path}/log", **inputs
        )


def test_ingest_requests_each_team_once_and_continues_on_failure(
    spark, tmp_path, caplog
):
    cases = {
        1: ((200, SQUAD_JSON), "ok", True, 2),
        2: ((200, '{"status": "failed"}'), "ok", False, 0),
        3: ((200, "[]"), "bad_body", None, None),
        4: ((403, SQUAD_JSON), "forbidden", None, None),
        5: ((404, None), "not_found", None, None),
        6: ((429, ""), "http_error", None, None),
        7: (urllib.error.URLError(TimeoutError()), "timeout", None, None),
        8: (ConnectionResetError(), "connection_error", None, None),
        9: (ValueError("Made-up malformed answer"), "connection_error", None, None),
    }
    marker_dir = tmp_path / "tally"
    marker_dir.mkdir()
    report_df = run_ingestion(
        spark,
        tmp_path,
        {team_id: case[0] for team_id, case in cases.items()},
        marker_dir,
    )
    actual = to_sorted_tuples(report_df, "team_id", "outcome", "is_valid", "n_members")
    assert actual == [(team_id, *case[1:]) for team_id, case in cases.items()]
    assert read_landed_team_ids(spark, tmp_path) == [1, 2]
    assert len(list(marker_dir.iterdir())) == len(cases)
    assert "1 of 2 documents lack the expected shape" in caplog.text
    assert "1 requests ended in forbidden: the access key" in caplog.text
    assert "2 requests ended in connection_error" in caplog.text


def test_landed_document_has_metadata_and_is_unescaped_and_readable_offline(
    spark, tmp_path
):
    run_ingestion(spark, tmp_path, {7: (200, SQUAD_JSON)})
    text = "".join(
        part.read_text("utf-8") for part in (tmp_path / "landing").glob("part-*")
    )
    document = json.loads(text)["document"]
    metadata = document.pop("_ingestion_metadata")
    assert "Zoë" in text and document == json.loads(SQUAD_JSON)
    assert (metadata["source"], metadata["team_id"], metadata["ingested_at"][-1]) == (
        URL,
        7,
        "Z",
    )
    offline_report_df = ingestion.ingest(spark, "test", f"{tmp_path}/landing")
    assert to_sorted_tuples(offline_report_df, "team_id", "is_valid", "n_members") == [
        (7, True, 2)
    ]


def test_landing_decodes_non_ascii_escapes_and_preserves_other_content(spark, tmp_path):
    unchanged_suffix = (
        f'"n": {"1234567890" * 4}12345, '
        + r'"x": 1e400, "s": "\ud83d \\u00e9 \u0022\u000a"}'
    )
    run_ingestion(
        spark,
        tmp_path,
        {7: (200, r'{"name": "\u00E9\ud83d\ude00", ' + unchanged_suffix)},
    )
    ((content,),) = to_sorted_tuples(
        landing.read_landing(spark, f"{tmp_path}/landing"), "content"
    )
    assert content.endswith('"name": "é😀", ' + unchanged_suffix)


def test_ingest_overwrites_landing_unless_all_requests_fail(spark, tmp_path):
    run_ingestion(spark, tmp_path, {1: (200, SQUAD_JSON)})
    run_ingestion(spark, tmp_path, {2: (200, SQUAD_JSON)})
    report_df = run_ingestion(spark, tmp_path, {2: (500, ""), 3: TimeoutError()})
    assert read_landed_team_ids(spark, tmp_path) == [2]
    assert to_sorted_tuples(report_df, "team_id", "is_valid") == [(2, None), (3, None)]


def test_strict_mode_lands_all_teams_or_none(spark, tmp_path):
    run_ingestion(spark, tmp_path, {1: (200, SQUAD_JSON)}, strict=True)
    with pytest.raises(ingestion.FetchError, match="'forbidden': 1"):
        run_ingestion(
            spark, tmp_path, {2: (200, SQUAD_JSON), 3: (403, "")}, strict=True
        )
    assert read_landed_team_ids(spark, tmp_path) == [1]


def test_api_key_does_not_leak_into_output_query_plan_or_logs(
    spark, tmp_path, caplog, capsys
):
    responses = {1: (200, SQUAD_JSON), 2: OSError(f"refused {KEY}")}
    with caplog.at_level(logging.DEBUG, "squadlake"):
        report_df = run_ingestion(spark, tmp_path, responses)
    service = make_stub_service(responses)
    fetch(create_teams_df(spark, responses), service).explain(extended=True)
    output_dfs = [
        spark.read.load(f"{tmp_path}/log"),
        spark.read.text(f"{tmp_path}/landing"),
        report_df,
    ]
    objects_to_check = [
        *map(records, output_dfs),
        service,
        service.request_for({"team_id": 1}),
    ]
    assert KEY not in repr(objects_to_check) + caplog.text + capsys.readouterr().out


def test_resume_requests_only_missing_teams(spark, tmp_path):
    teams_df = create_teams_df(spark, [1, 2, 3])
    paths = (f"{tmp_path}/landing", f"{tmp_path}/log")
    ok, error = (200, SQUAD_JSON), (503, "")
    for responses in [
        {1: error, 2: error, 3: error},
        {1: ok, 2: error, 3: error},
        {2: ok, 3: error},
    ]:
        mtimes_before = {
            part: part.stat().st_mtime_ns for part in tmp_path.glob("landing/part-*")
        }
        ingestion.resume(teams_df, make_stub_service(responses), *paths)
        assert all(
            part.stat().st_mtime_ns == mtime for part, mtime in mtimes_before.items()
        )
    progress = to_sorted_tuples(ingestion.get_ingestion_progress(spark, *paths))
    assert [
        (team_id, n_attempts, call is not None)
        for team_id, n_attempts, call in progress
    ] == [
        (1, 2, True),
        (2, 3, True),
        (3, 3, False),
    ]


def test_task_retry_does_not_land_duplicates(spark, tmp_path):
    def flaky_transport(request):
        if request.team["team_id"] == 13 and not (tmp_path / "died").exists():
            (tmp_path / "died").touch()
            raise RuntimeError("Made-up loss of the task")
        return Response(200, SQUAD_JSON)

    teams_df = create_teams_df(spark, range(20))
    service = Service(URL, KEY, flaky_transport, tasks=2)
    ingestion.ingest(
        spark, "api", f"{tmp_path}/landing", teams=teams_df, service=service
    )
    assert (tmp_path / "died").exists() and read_landed_team_ids(
        spark, tmp_path
    ) == list(range(20))


def test_offline_mode_reads_empty_and_nested_files_without_modifying_them(
    spark, tmp_path
):
    contents = {
        "a b%.json": SQUAD_JSON,
        "empty.json": "",
        "2024/08/é.json": "{}",
        "_SUCCESS": "",
    }
    for name, content in contents.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(content)
    assert to_sorted_tuples(
        ingestion.ingest(spark, "test", str(tmp_path)), "source_file", "reason"
    ) == [
        ("2024/08/é.json", "missing_path"),
        ("a b%.json", None),
        ("empty.json", "malformed_json"),
    ]
    assert all(
        (tmp_path / name).read_text() == content for name, content in contents.items()
    )
    single_file_report_df = ingestion.ingest(spark, "test", str(tmp_path / "a b%.json"))
    assert to_sorted_tuples(single_file_report_df, "is_valid", "n_members") == [
        (True, 2)
    ]
