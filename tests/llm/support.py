"""Helpers for building small, fully synthetic test corpora."""

import random
import re
import string
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)
# Column names that collide with the operators' internal columns or require quoting.
PASSTHROUGH_COLUMNS = (
    *"row _row KEY fields hits more_hits cuts offset total place bucket identity".split(),
    *"keeper data host paths epoch count node id".split(),
    "a.b",
    "with space",
)
_SYLLABLES = "ka lo mi ra tu ve zo ni sha ber dun gel fé ño".split()
_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def prose(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(
        word + rng.choice(["", "", "", "", ",", "."]) for word in words
    ).capitalize()


def edge_case_rows() -> list[tuple]:
    """Return rows with nulls in every column, empty/blank/long texts, and duplicate rows and IDs."""
    duplicate_row = (905, prose(905, 90), "odd")
    return [
        (900, None, "odd"),
        (901, "", None),
        (902, " \t\n", ""),
        (903, prose(903, 45_000), "odd"),
        (904, "Éa 😀 \x00 one", None),
        duplicate_row,
        duplicate_row,
        (906, prose(906, 40), "odd"),
        (906, prose(907, 40), "odd"),
        (None, prose(908, 40), "odd"),
        (None, None, None),
    ]


def make_df(
    spark: SparkSession, rows: Iterable[tuple], schema: pa.Schema = DOCUMENTS_SCHEMA
) -> DataFrame:
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).coalesce(2)


def with_passthrough_columns(df: DataFrame) -> DataFrame:
    """Add columns that an operator must preserve, each holding its own name as a literal."""
    return df.withColumns({name: F.lit(name) for name in PASSTHROUGH_COLUMNS})


def collect_and_check_passthrough(df: DataFrame) -> list[dict]:
    """Collect rows, verifying and dropping the columns added by `with_passthrough_columns`."""
    rows = df.toArrow().to_pylist()
    assert all(row.pop(name) == name for row in rows for name in PASSTHROUGH_COLUMNS)
    return rows


def read_parquet_records(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def lower(text: str | None) -> str:
    return (text or "").translate(_LOWER_CASE)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def split_tokens(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
