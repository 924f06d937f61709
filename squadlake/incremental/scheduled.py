"""Scheduled incremental run that processes only new landing files through Bronze and Silver.

Bronze and Silver are history tables partitioned by *load*, a run that found new files. Gold holds
each team's latest squad. It is built from the previous Gold table and the new Silver rows, so a
run reads only file names from the history.
"""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampType,
)

from squadlake import schemas
from squadlake.functions import dates
from squadlake.incremental.bronze import list_new_files
from squadlake.operators.latest import latest_per_key
from squadlake.operators.lookup import join_lookup
from squadlake.plans import bronze, gold, silver
from squadlake.plans.medallion import TABLE_NAMES, Layers, TableNames, register_gold
from squadlake.sources import catalog, filesystem, inventory
from squadlake.sources.landing import require_no_envelopes
from squadlake.sources.tables import read_table, replace_table
from squadlake.workspace import materialize_with_size

logger = logging.getLogger(__name__)

LOAD_COLUMN = "load_number"
# Lineage columns that trace Silver and Gold rows back to their source file.
LINEAGE_SCHEMA = (
    StructType()
    .add("team_id", LongType())
    .add("ingested_at", TimestampType())
    .add("source_file", StringType())
)
_SILVER_SCHEMA = StructType([*LINEAGE_SCHEMA, *schemas.SILVER])
_PUBLISHED_MARKER_PREFIX = "_published_"


class Refreshed(NamedTuple):
    """Summary of a run. A team's first squad also counts as replaced."""

    gold_table: str
    n_new_files: int = 0
    n_unusable_files: int = 0
    n_replaced_squads: int = 0


def refresh(
    spark: SparkSession,
    landing_path: str,
    layers: Layers,
    database: str,
    *,
    names: TableNames = TABLE_NAMES,
    tie_break: Column | None = None,
) -> Refreshed:
    """Ingest the files not yet in Bronze, one document per file, and publish all three layers.

    A file is usable if it yields at least one Silver row and its ingestion metadata has a team ID
    and a valid timestamp. For each team, the usable file with the latest ``ingested_at`` is
    selected, regardless of arrival order. Ties go to the highest ``tie_break``, an expression over
    ``source_file`` that defaults to the file name.

    Nothing is written if there are no new files. Work left by a failed run is completed by the
    next run and included in its counts. Concurrent runs on the same layers are not allowed.
    """
    filesystem.require_disjoint_paths(spark, landing_path, *layers)
    last_load = _append_to_bronze(spark, landing_path, layers.bronze)
    pending_loads = range(
        _get_last_load_number(spark, layers.silver, _PUBLISHED_MARKER_PREFIX) + 1,
        last_load + 1,
    )
    counts = (
        _publish_loads(spark, layers, pending_loads, tie_break) if pending_loads else ()
    )

    bronze_schema = read_table(spark, _folder(layers.bronze, last_load)).schema
    for name, path, schema in zip(names, layers, (bronze_schema, _SILVER_SCHEMA)):
        catalog.register_table(
            spark, database, name, path, _add_load_column(schema), [LOAD_COLUMN]
        )
    result = Refreshed(
        register_gold(spark, layers.gold, database, names.gold, LINEAGE_SCHEMA), *counts
    )
    logger.info(
        "Refreshed %s: %d new files, %d of them unusable, %d squads replaced", *result
    )
    return result


def _append_to_bronze(spark: SparkSession, landing_path: str, bronze_path: str) -> int:
    """Write new files as a load partition and return the last load number. Load 1 may be empty."""
    last_load = _get_last_load_number(spark, bronze_path, f"{LOAD_COLUMN}=")
    if not last_load and filesystem.glob_names(spark, f"{bronze_path}/[^_.]*"):
        raise ValueError(f"{bronze_path} holds a table that is not laid out by load")
    new_files = list_new_files(spark, landing_path, bronze_path)
    if last_load and new_files.isEmpty():
        return last_load
    raw_df = require_no_envelopes(inventory.read_listed_files(new_files, landing_path))
    with filesystem.replacing(
        spark, _folder(bronze_path, last_load + 1)
    ) as staging_path:
        bronze.to_bronze(raw_df, keep_all_text=True).write.save(staging_path)
    return last_load + 1


def _publish_loads(
    spark: SparkSession, layers: Layers, loads: Sequence[int], tie_break: Column | None
) -> tuple[int, int, int]:
    """Process ``loads`` from Bronze to Gold and return total, unusable and superseding file counts."""
    n_files = sum(_append_to_silver(spark, layers, load) for load in loads)
    incoming_df = read_table(
        spark, layers.silver, _add_load_column(_SILVER_SCHEMA)
    ).where(F.col(LOAD_COLUMN) >= loads[0])
    usable_df = incoming_df.drop(LOAD_COLUMN).dropna(subset=LINEAGE_SCHEMA.names)
    usable_files = materialize_with_size(
        usable_df.select(*LINEAGE_SCHEMA.names).distinct()
    )

    has_gold = filesystem.exists(spark, layers.gold)
    existing_df = (
        gold.read_gold(spark, layers.gold, LINEAGE_SCHEMA)
        if has_gold
        else usable_df.limit(0)
    )
    superseding_files = materialize_with_size(
        _select_superseding_files(
            usable_files.rows,
            existing_df.select(*LINEAGE_SCHEMA.names).distinct(),
            tie_break,
        )
    )
    if superseding_files.n_rows or not has_gold:
        unchanged_df = join_lookup(
            existing_df.select(*_SILVER_SCHEMA.names),
            superseding_files.select("team_id"),
            ["team_id"],
            "anti",
        )
        replacement_df = join_lookup(
            usable_df, superseding_files.select("source_file"), ["source_file"], "semi"
        )
        gold.store_gold(
            unchanged_df.unionByName(replacement_df), layers.gold, LINEAGE_SCHEMA.names
        )
    filesystem.create_marker(
        spark, f"{layers.silver}/{_PUBLISHED_MARKER_PREFIX}{loads[-1]}"
    )
    return n_files, n_files - usable_files.n_rows, superseding_files.n_rows


def _append_to_silver(spark: SparkSession, layers: Layers, load: int) -> int:
    """Flatten one Bronze load into Silver and return its file count."""
    bronze_df = read_table(spark, _folder(layers.bronze, load))
    metadata = F.col("stamp")
    with_lineage_df = bronze_df.withColumns(
        {
            "team_id": metadata["team_id"],
            "ingested_at": dates.parse_iso_timestamp(metadata["ingested_at"]),
        }
    )
    replace_table(
        silver.silver_rows(with_lineage_df, LINEAGE_SCHEMA.names),
        _folder(layers.silver, load),
    )
    return bronze_df.count()


def _select_superseding_files(
    incoming_files: DataFrame, existing_files: DataFrame, tie_break: Column | None
) -> DataFrame:
    """Return incoming files that supersede their team's current file, excluding any already in Gold."""
    files = incoming_files.withColumn("is_held", F.lit(False)).unionByName(
        existing_files.withColumn("is_held", F.lit(True))
    )
    files = files.withColumn("tie_break", F.lit(0) if tie_break is None else tie_break)
    order_columns = ["ingested_at", "tie_break", "source_file", "is_held"]
    return (
        latest_per_key(files, ["team_id"], order_columns)
        .where(~F.col("is_held"))
        .select(*LINEAGE_SCHEMA.names)
    )


def _get_last_load_number(spark: SparkSession, path: str, prefix: str) -> int:
    names = filesystem.glob_names(spark, f"{path}/{prefix}*")
    return max((int(name.removeprefix(prefix)) for name in names), default=0)


def _folder(path: str, load: int) -> str:
    return f"{path}/{LOAD_COLUMN}={load}"


def _add_load_column(schema: StructType) -> StructType:
    return StructType([*schema]).add(LOAD_COLUMN, IntegerType())
