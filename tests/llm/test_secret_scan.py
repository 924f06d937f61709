"""Tests for secret detection and redaction. All keys, tokens and passwords are fake."""

import base64
import hashlib
import random
import re
import uuid

import pyarrow as pa
import pyarrow.parquet as pq

from squadlake.llm import queries
from squadlake.llm.secret_scan import redact_secrets, with_secrets
from tests.llm.support import (
    with_passthrough_columns,
    collect_and_check_passthrough,
    make_df,
    edge_case_rows,
    prose,
    read_parquet_records,
)
from tests.support.comparing import records, to_sorted_tuples

# Secret kind -> (regex, capture group to measure, minimum length of that group).
RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
        2,
        12,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}


def random_key(seed: int) -> str:
    return base64.b64encode(random.Random(seed).randbytes(18 + seed % 30)).decode()


def find_high_entropy_spans(spark, texts: list[str]) -> list[list[tuple]]:
    rows = records(with_secrets(make_df(spark, enumerate(texts))))
    return [
        [(s["start"], s["end"]) for s in row["secrets"] if s["kind"] == "random"]
        for row in rows
    ]


def test_secret_spans_query_matches_reference_regexes(spark, sample_dir, tmp_path):
    fragments = [
        "Token",
        "toKen",
        "API_key",
        "passwd'",
        "=",
        " : ",
        '"',
        "AKIA",
        "ABCDEF7",
        "0123abcd",
        "😀",
        " ",
    ]
    rng = random.Random(1)
    texts = [doc["text"] for doc in read_parquet_records(sample_dir, "documents")] + [
        None,
        "",
    ]
    texts += ["".join(rng.choices(fragments, k=30)) for _ in range(500)]
    pq.write_table(
        pa.table({"doc_id": range(len(texts)), "text": texts}),
        tmp_path / "documents.parquet",
    )

    for text, row in zip(
        texts, to_sorted_tuples(queries.secret_spans(spark, str(tmp_path))), strict=True
    ):
        spans = [
            (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
            for rule_index, (kind, (pattern, group, min_length)) in enumerate(
                RULES.items()
            )
            for match in re.finditer(pattern, text or "")
            if len(match[group]) >= min_length
        ]
        expected_spans = [span for *_, span in sorted(spans)]
        counts = [
            sum(span.startswith(kind) for span in expected_spans) for kind in RULES
        ]
        assert row[1:5] == (
            *counts,
            hashlib.sha256(",".join(expected_spans).encode()).hexdigest(),
        )
        assert [
            span for span in row[5].split(",") if span and not span.startswith("random")
        ] == expected_spans


def test_detects_high_entropy_strings_without_keywords(spark):
    keys = list(map(random_key, range(200)))
    actual = find_high_entropy_spans(spark, [f"😀 use {key}, then" for key in keys])
    assert sum(spans == [(6, 6 + len(key))] for key, spans in zip(keys, actual)) >= 190


def test_words_digests_and_identifiers_are_not_flagged_as_high_entropy(spark):
    texts = [
        prose(1, 3000),
        "antidisestablishmentarianism Donaudampfschifffahrtsgesellschaft",
        "AbstractSingletonProxyFactoryBean xQzXMLHttpRequestV2 MAX_RETRY_COUNT_PER_HOST",
        "/usr/lib/x86_64-linux-gnu/libz 2024-03-05/17/0042/9981/77 123456789012345678901234",
        f"id-{uuid.UUID(int=random.Random(1).getrandbits(128))}",
        f"commit/{hashlib.sha1(b'a').hexdigest()} {hashlib.sha256(b'a').hexdigest().upper()}",
        f"sha512-{base64.b64encode(hashlib.sha512(b'a').digest()).decode()}",
        "-" * 80 + " " + "a" * 500_000,
    ]
    assert find_high_entropy_spans(spark, texts) == [[]] * len(texts)


def test_redacts_secrets_and_preserves_edge_case_rows(spark):
    text_with_secrets = f"é token = '{'ab12' * 5}' and {random_key(1)}."
    rows = edge_case_rows() + [(1, prose(1, 200_000) + " " + text_with_secrets, None)]
    actual = collect_and_check_passthrough(
        with_secrets(with_passthrough_columns(make_df(spark, rows))).withColumn(
            "text", redact_secrets()
        )
    )
    assert [row["text"] for row in actual[:-1]] == [
        text for _, text, _ in edge_case_rows()
    ]
    assert actual[-1]["text"] == prose(1, 200_000) + " é [SECRET]' and [SECRET]."
    assert with_secrets(make_df(spark, [])).collect() == []
