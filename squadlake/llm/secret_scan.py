"""Detects secrets in text using regexes and token efficiency, in one pass and without a shuffle.

A BPE vocabulary encodes human-written text as long tokens, but splits random strings into tokens of
one or two characters. A long string with few characters per token is therefore flagged as a secret,
unless it matches a known digest or identifier format.
"""

import base64
import os
import re
from functools import cached_property
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squadlake.llm.frames import map_texts

PATTERN_KINDS = ("assign", "access", "hex")
SECRET_KINDS = (*PATTERN_KINDS, "random")
DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
_MAX_VOCABULARY_BYTES = 64 << 20
_PRETOKENISER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)

# Patterns for credential assignments, cloud access key ids and long hex strings.
_ASSIGNMENT_PATTERN = r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_LENGTH = 12
_ACCESS_KEY_PATTERN = r"AKIA[A-Z0-9]{14,}"
_HEX_PATTERN = r"[0-9a-f]{16,}"

# Allowlist of strings that look random but are public: UUIDs, MD5 to SHA-512 hex digests, and
# package manager integrity hashes.
_KNOWN_FORMAT_PATTERN = re.compile(
    r"""(?<![a-z0-9])(?:
        [0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}
      | (?:0x)?(?:[0-9a-f]{128}|[0-9a-f]{96}|[0-9a-f]{64}|[0-9a-f]{56}|[0-9a-f]{40}|[0-9a-f]{32})
      | sha(?:1|256|384|512)-[a-z0-9+/]{27,}=*
    )(?![a-z0-9])""",
    re.IGNORECASE | re.VERBOSE,
)
# One segment of an identifier, path or date: a number, or a short word or camel-case words with
# optional digits.
_IDENTIFIER_PART_PATTERN = re.compile(
    r"\d*|\d{8}T\d+Z?"
    r"|\d{0,4}(?:[a-z]{1,12}|[A-Z]{1,12}|[a-z]*+(?:[A-Z]{1,4}[a-z]{2,}+\d{0,3})++)\d{0,4}"
)
# Encoding is quadratic in the length of a run of letters, so long strings are encoded in chunks.
_ENCODE_CHUNK_SIZE = 512


def with_secrets(
    docs: DataFrame,
    vocabulary_path: str | None = None,
    min_length: int = 20,
    max_chars_per_token: float = 1.8,
) -> DataFrame:
    """Add ``secrets``, an array of (kind, start, end) spans with offsets in code points.

    Spans are sorted by start, then in `SECRET_KINDS` order. Spans of the same kind never overlap.
    An ``assign`` span starts at the secret's name. A ``random`` span is a run of at least
    ``min_length`` base64 characters that averages below ``max_chars_per_token``. A null or empty
    text has no spans.

    ``vocabulary_path`` is a tiktoken rank file on the driver. It defaults to `DEFAULT_VOCABULARY`
    in the directory given by the TOKENIZER_DIR environment variable.
    """
    path = Path(
        vocabulary_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
    if path.stat().st_size > _MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is too large for a vocabulary")
    ranks = docs.sparkSession.sparkContext.broadcast(path.read_bytes())
    scanner = _SecretScanner(ranks, min_length, max_chars_per_token)
    return docs.withColumn("secrets", map_texts(scanner.scan, "text", _SPANS_TYPE))


def redact_secrets(
    text_col: str = "text", secrets_col: str = "secrets", placeholder: str = "[SECRET]"
) -> Column:
    """Replace each secret span with ``placeholder``; overlapping spans share one placeholder."""
    initial_acc = F.struct(F.lit("").alias("text"), F.lit(0).alias("n_read"))

    def redact_span(acc: Column, span: Column) -> Column:
        start = span["start"].cast("int")
        end = span["end"].cast("int")
        n_read = acc["n_read"]
        appended = F.concat(
            acc["text"],
            F.substring(text_col, n_read + 1, start - n_read),
            F.lit(placeholder),
        )
        redacted = F.when(start >= n_read, appended).otherwise(acc["text"])
        return F.struct(redacted.alias("text"), F.greatest(end, n_read).alias("n_read"))

    def append_remainder(acc: Column) -> Column:
        return F.concat(acc["text"], F.substr(text_col, acc["n_read"] + 1))

    return F.aggregate(secrets_col, initial_acc, redact_span, append_remainder)


class _SecretScanner:
    def __init__(self, ranks: Broadcast, min_length: int, max_chars_per_token: float):
        self._ranks = ranks
        self._min_length = min_length
        self._max_chars_per_token = max_chars_per_token
        self._patterns = (
            _ASSIGNMENT_PATTERN,
            _ACCESS_KEY_PATTERN,
            _HEX_PATTERN,
            rf"[A-Za-z0-9+/_-]{{{min_length},}}=?=?",
        )

    def scan(self, texts: pa.Array) -> pa.Array:
        spans = [[] for _ in range(len(texts))]
        for kind, pattern in zip(SECRET_KINDS, self._patterns):
            # Prefilter with Arrow, which skips the many non-matching texts far faster than `re`.
            for row_idx in pc.indices_nonzero(
                pc.match_substring_regex(texts, pattern)
            ).to_pylist():
                text = texts[row_idx].as_py().decode(errors="replace")
                for match in re.finditer(pattern, text, re.ASCII):
                    if self._holds(kind, match):
                        spans[row_idx].append((kind, *match.span()))
        return pa.array(
            [sorted(row_spans, key=lambda span: span[1]) for row_spans in spans],
            _SPANS_TYPE,
        )

    def _holds(self, kind: str, match: re.Match) -> bool:
        if kind == "assign":
            return len(match[1]) >= _MIN_ASSIGNED_LENGTH
        return kind != "random" or self._looks_random(match[0])

    def _looks_random(self, candidate: str) -> bool:
        remainder = _KNOWN_FORMAT_PATTERN.sub("", candidate)
        is_identifier = all(
            map(_IDENTIFIER_PART_PATTERN.fullmatch, re.split("[-_/+=]", remainder))
        )
        if is_identifier or len(remainder) < self._min_length:
            return False
        chunks = (
            remainder[start : start + _ENCODE_CHUNK_SIZE]
            for start in range(0, len(remainder), _ENCODE_CHUNK_SIZE)
        )
        n_tokens = sum(len(self._encoding.encode_ordinary(chunk)) for chunk in chunks)
        return len(remainder) < self._max_chars_per_token * n_tokens

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        entries = (line.split() for line in self._ranks.value.splitlines() if line)
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        return tiktoken.Encoding(
            "ranks",
            pat_str=_PRETOKENISER_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
