"""Tests that ingestion reports failures without leaking the access key."""

import logging

from squadlake.plans import failures, ingestion
from squadlake.sources.service import Response, Service
from tests.support.builders import create_df
from tests.support.comparing import to_sorted_tuples

# Dummy value for testing, not a real credential.
FAKE_ACCESS_KEY = "made-up-access-key"


def test_failure_report_matches_logged_warnings_when_all_requests_fail(
    spark, tmp_path, caplog
):
    def failing_transport(request):
        if request.team["status"] is None:
            raise TimeoutError
        return Response(request.team["status"], "")

    service = Service(
        f"https://me:{FAKE_ACCESS_KEY}@squads.example/{FAKE_ACCESS_KEY}/roster?key={FAKE_ACCESS_KEY}",
        FAKE_ACCESS_KEY,
        failing_transport,
    )
    team_statuses = [(1, 404), (2, 403), (3, 403), (4, None), (5, 500), (6, 200)]
    teams_df = create_df(spark, team_statuses, "team_id long, status int")
    with caplog.at_level(logging.INFO, "squadlake"):
        calls_df, _ = ingestion.fetch_and_land(teams_df, service, f"{tmp_path}/landing")

    report_df = failures.build_failure_report(calls_df, service)
    assert to_sorted_tuples(report_df.drop("message")) == [
        ("bad_body", None, 1, 6),
        ("forbidden", "key_or_quota", 2, 2),
        ("http_error", None, 1, 5),
        ("not_found", "address_or_parameter", 1, 1),
        ("timeout", "no_answer_in_time", 1, 4),
    ]
    messages = dict(to_sorted_tuples(report_df, "outcome", "message"))
    warnings = [
        record.message for record in caplog.records if record.levelname == "WARNING"
    ]
    assert sorted(warnings) == sorted(messages.values())
    assert (
        "https://squads.example/***/roster or its parameter equipe"
        in messages["not_found"]
    )
    assert "15 seconds" in messages["timeout"]
    assert FAKE_ACCESS_KEY not in caplog.text
