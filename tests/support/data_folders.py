"""Builders for complete test datasets, either empty or with synthetic edge cases and skewed keys."""

import json
from collections.abc import Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from squadlake import schemas
from squadlake.sources import datasets
from tests.support.builders import make_document, make_group, make_member

SCHEMAS = {
    "teams": schemas.TEAMS,
    "api_responses": schemas.CALL_LOG,
    "landed_files": schemas.LANDED_FILES,
    "squad_documents": schemas.SQUAD_DOCUMENTS,
    "player_snapshots": schemas.PLAYER_SNAPSHOTS,
}
INT_MAX = 2**31 - 1

_TEAM_IDS = [7] * 10 + [-3, 0, 2**40, *range(10, 30)]
_PLAYER_IDS = [5] * 60 + [-8, 0, 2**62, 2**62 + 1, *range(100, 220)]
_NAMES = [
    "Zoë Ärt",
    "zoe\u0308  art ",
    "ZOE ART",
    "",
    "  ",
    'Li "Ace", Jr',
    "Юрий",
    "😀",
    "\uffee",
]
_POSITION_GROUPS = ["Attack"] * 6 + [
    "Defence",
    "Keepers",
    "attack",
    "Loan/Out",
    "01",
    " ",
    "",
    None,
]
_NATIONALITIES = ["Norland"] * 4 + [" NORLAND ", "Éstia", "éstia", "", " ", None]
_MARKET_VALUES = [0.0, -1.0, 5e5, 9_999_999.0, 1e7, 49_999_999.5, 5e7, 1e8, 2.5e8]
_COUNTS = [*range(9), 23, 40]
_EDGE_CASE_NUMBERS = [None, -1, INT_MAX, INT_MAX + 1, -(2**31), 2**53 + 1]
_EDGE_CASE_JSON_VALUES = [
    "7",
    " 7 ",
    "+3",
    "-0.5",
    "12.7",
    2.9,
    3.0,
    1e30,
    "1e2",
    "n/a",
    "",
    False,
    [2],
    {},
]
_BOUNDARY_TIMESTAMPS = [
    datetime(*month, 1, tzinfo=UTC) + timedelta(microseconds=offset)
    for month in [(2023, 7), (2024, 3), (2024, 7), (2024, 12), (2025, 1), (2025, 6)]
    for offset in (-1, 0, 120_000)
]
_DELAYS = [
    timedelta(0),
    timedelta(hours=24),
    timedelta(hours=24, microseconds=1),
    timedelta(90),
]
_MALFORMED_GROUPS = [
    None,
    5,
    [],
    {},
    {"members": None},
    {"members": "x"},
    {"members": {"id": 1}},
]
_MALFORMED_PAYLOADS = [
    *(
        "",
        " \r\n",
        "<html>busy</html>",
        '{"status": "cut',
        "{} {}",
        "{}, 1",
        "{'a': 1}",
    ),
    *(
        "[{}]",
        '"text"',
        "null",
        "12",
        "{}",
        '{"status": 5, "Response": {}}',
        '{"response": []}',
    ),
    '{"response": {"list": {"squad": null}}}',
    '{"response": {"list": {"squad": {"members": []}}}}',
]


def write(data_dir: Path, tables: Mapping[str, list[dict]]) -> str:
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema))
        pq.write_table(table, datasets.path(str(data_dir), name))
    return str(data_dir)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate tables with many duplicates, where one team and one player hold a third of the rows."""
    rng = Random(seed)
    team_choices = {
        "team_name": ["Rovers", "", None],
        "league": ["North", "North", "north", "", None],
    }
    return {
        "teams": [
            {"team_id": team_id, **_random_fields(rng, team_choices)}
            for team_id in [7, 0, *range(12, 34)]
        ],
        "api_responses": _shuffle_with_duplicates(
            rng, [_random_call_log_row(rng, i) for i in range(-5, 150)]
        ),
        "landed_files": [
            {
                "file_id": i,
                "landed_at": rng.choice(_BOUNDARY_TIMESTAMPS),
                "content": content,
            }
            for i, content in enumerate(
                _MALFORMED_PAYLOADS + [_random_payload_text(rng) for _ in range(50)], -3
            )
        ],
        "squad_documents": [
            {
                "doc_id": i,
                "loaded_at": rng.choice(_BOUNDARY_TIMESTAMPS),
                **_random_document(Random(min(i, 45))),
            }
            for i in range(70)
        ],
        "player_snapshots": _shuffle_with_duplicates(
            rng, [_row(rng, i) for i in range(-5, 700)]
        ),
    }


def _random_fields(rng: Random, choices: Mapping[str, list]) -> dict:
    return {name: rng.choice(values) for name, values in choices.items()}


def _shuffle_with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    rows = (
        rows + rng.sample(rows, len(rows) // 10) + [rng.choice(rows)] * (len(rows) // 3)
    )
    return rng.sample(rows, len(rows))


def _row(rng: Random, row_id: int) -> dict:
    choices = {
        "team_id": _TEAM_IDS,
        "player_id": _PLAYER_IDS,
        "name": _NAMES + [f"Player {i}" for i in range(200)],
        "age": [*range(17, 36), -1, 0, 140, None],
        "nationality": _NATIONALITIES,
        "position": ["ST", "CB", "GK", "", None],
        "position_group": _POSITION_GROUPS,
        "goals": _COUNTS * 4 + [INT_MAX],
        "assists": _COUNTS * 2 + [None, None, -1, -(2**31)],
        "appearances": _COUNTS + list(range(10, 30)),
        "transfer_value_eur": _MARKET_VALUES,
        "processed_at": _BOUNDARY_TIMESTAMPS,
    }
    row = {"row_id": row_id, **_random_fields(rng, choices)}
    return {**row, "loaded_at": row["processed_at"] + rng.choice(_DELAYS)}


def _random_call_log_row(rng: Random, request_id: int) -> dict:
    choices = {
        "team_id": _TEAM_IDS,
        "requested_at": _BOUNDARY_TIMESTAMPS,
        "source": ["https://squads.example/é", 'a "quoted" \\ place'],
        "status_code": [200] * 14 + [204, 399, 400, 403, 404, 500, None],
        "error": [None] * 16 + ["timeout", "connection_error", "Timeout", ""],
        "elapsed_ms": [*range(0, 400, 10), None],
        "body": [_random_payload_text(rng)] * 4
        + [_random_payload_text(Random(0))] * 3
        + [rng.choice([None, *_MALFORMED_PAYLOADS])],
    }
    row = {"request_id": request_id, **_random_fields(rng, choices)}
    return {**row, "logged_at": row["requested_at"] + rng.choice(_DELAYS)}


def _random_member(rng: Random, edge_cases: list) -> dict | None:
    fields = _random_fields(
        rng, dict.fromkeys(("goals", "assists", "appearances"), _COUNTS)
    )
    fields.update(
        _random_fields(
            rng, {"id": _PLAYER_IDS, "name": _NAMES, "transfer_value": _MARKET_VALUES}
        )
    )
    overrides = [{}, {}, {"name": None}, {"stats": None}, {"transfer_value": None}]
    overrides += [
        {name: rng.choice(edge_cases)}
        for name in ("id", "age", "goals", "assists", "appearances")
    ]
    return (
        make_member(**{**fields, **rng.choice(overrides)})
        if rng.random() < 0.95
        else None
    )


def _squad(rng: Random, edge_cases: list) -> list[dict]:
    return [
        make_group(
            *(_random_member(rng, edge_cases) for _ in range(rng.randrange(7))),
            type=position_group,
        )
        for position_group in rng.choices(_POSITION_GROUPS, k=rng.randrange(4))
    ]


def _random_ingestion_metadata(rng: Random) -> dict:
    timestamps = [
        "2024-03-05T06:07:08Z",
        "2024-03-05T06:07:08.1Z",
        "2025-01-01T00:00:00.000001Z",
    ] * 3
    timestamps += ["2025-02-30T00:00:00Z", "5 March 2026", None]
    return _random_fields(
        rng,
        {
            "ingested_at": timestamps,
            "source": ["s", None],
            "team_id": [*_TEAM_IDS, None],
        },
    )


def _random_document(rng: Random) -> dict:
    squad = _squad(rng, _EDGE_CASE_NUMBERS) + rng.choice(
        [[], [], [None], [{"type": "Staff"}]]
    )
    rng.shuffle(squad)
    incomplete_payloads = [{}, {"response": {}}, {"response": {"list": {}}}]
    payload = rng.choice([make_document(*squad)] * 12 + incomplete_payloads)
    return {
        "_ingestion_metadata": rng.choice(
            [_random_ingestion_metadata(rng)] * 8 + [{}, None]
        ),
        **payload,
    }


def _random_payload_text(rng: Random) -> str:
    squad = _squad(rng, _EDGE_CASE_NUMBERS + _EDGE_CASE_JSON_VALUES)
    schema_drift_group = make_group(
        make_member(
            2, shirt=None, Name="x", transfer_value=rng.choice(_EDGE_CASE_JSON_VALUES)
        ),
        make_member(
            3,
            name=rng.choice([12, True, ["a"]]),
            stats=rng.choice(["x", {"minutes": [{}]}]),
        ),
        rng.choice(["text", 4, [make_member()]]),
        type=rng.choice(["Attack", 3]),
    )
    squad += rng.choice(
        [
            [],
            [rng.choice(_MALFORMED_GROUPS)],
            [{**schema_drift_group, "coach": {"id": 1}}],
        ]
    )
    rng.shuffle(squad)
    invalid_metadata = {
        "ingested_at": 5,
        "source": [],
        "team_id": rng.choice(["7", 7.5, 2**63]),
    }
    extra_fields = [
        {},
        {},
        {"notice é": "a.b"},
        {"_ingestion_metadata": _random_ingestion_metadata(rng)},
    ]
    extra_fields += [{"_ingestion_metadata": rng.choice([None, "x", invalid_metadata])}]
    payload = {**make_document(*squad), **rng.choice(extra_fields)}
    text = json.dumps(
        payload, indent=rng.choice([None, 2]), ensure_ascii=rng.random() < 0.5
    )
    return rng.choice([text, text.replace("\n", "\r\n"), f" \n{text}\t"])
