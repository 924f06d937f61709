"""Gold layer: all Silver rows with score, rates, rank and market tier, partitioned by position group."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from squadlake import schemas
from squadlake.functions import dates, documents, metrics
from squadlake.operators import members
from squadlake.operators.lookup import join_lookup
from squadlake.operators.ranking import with_dense_rank, with_group_rank
from squadlake.plans import reports
from squadlake.sources.tables import (
    WriteResult,
    enforce_constraint,
    read_table,
    replace_table,
)
from squadlake.workspace import pin

logger = logging.getLogger(__name__)

GROUP_KEY = "position_group_key"
_SAFE_PARTITION_PATTERN = r"\A[A-Za-z0-9][\x20-\x7E]{0,63}\z"
_SUMMARY_SUBPATH = "_reports/groups"


def with_metrics(silver: DataFrame) -> DataFrame:
    """Add the row-level Gold metrics."""
    return silver.withColumns(
        {
            "performance_score": metrics.performance_score(),
            "goals_per_game": metrics.per_game("goals"),
            "assists_per_game": metrics.per_game("assists"),
            "market_tier": metrics.market_tier(),
        }
    )


def with_rank(scored_df: DataFrame) -> DataFrame:
    """Add a global dense rank by performance score."""
    return with_dense_rank(scored_df, "performance_score", "performance_rank")


def with_squad_rank(scored_df: DataFrame, squad: Sequence[str]) -> DataFrame:
    """Add a dense rank by performance score, partitioned by the ``squad`` columns."""
    return with_group_rank(scored_df, "performance_score", "squad_rank", squad)


def to_gold(silver: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    return with_rank(with_metrics(silver)).select(*carry, *schemas.GOLD.names)


def group_partition_key(group: Column) -> Column:
    """Return the partition value: the group name, or its hash if too long or unsafe for a path."""
    return F.when(group.rlike(_SAFE_PARTITION_PATTERN), group).otherwise(
        F.sha2(group, 256)
    )


def stored_schema(extra_fields: Sequence[StructField] = ()) -> StructType:
    return StructType(
        [*extra_fields, *schemas.GOLD, StructField(GROUP_KEY, StringType())]
    )


def write_partitioned_by_group(rows: DataFrame, path: str) -> WriteResult:
    """Overwrite a table, partitioned by position group. Empty group names are treated as null.

    Each task writes its own file per group. Repartitioning by group first would shuffle all the
    data into a handful of tasks.
    """
    group = F.nullif("position_group", F.lit(""))
    keyed_df = rows.withColumns(
        {"position_group": group, GROUP_KEY: group_partition_key(group)}
    )
    result = replace_table(keyed_df, path, [GROUP_KEY])
    return result._replace(rows=result.rows.drop(GROUP_KEY))


def store_gold(
    silver: DataFrame,
    path: str,
    carry: Sequence[str] = (),
    constraint: Column | None = None,
) -> WriteResult:
    """Overwrite the entire Gold table."""
    return write_partitioned_by_group(
        enforce_constraint(to_gold(silver, carry), constraint), path
    )


def build_gold(
    spark: SparkSession,
    silver_path: str,
    path: str,
    carry: Sequence[str] = (),
    constraint: Column | None = None,
) -> WriteResult:
    """Build Gold from the Silver table, write a per-group summary and log the top ten players."""
    result = store_gold(read_table(spark, silver_path), path, carry, constraint)
    summary = replace_table(
        reports.summarise(result.rows, "position_group"), f"{path}/{_SUMMARY_SUBPATH}"
    )
    summary_preview = reports.render(summary.rows.orderBy("position_group"))
    logger.info("Gold holds %d players", result.n_written)
    logger.info(
        "Top performers:\n%s", reports.render(reports.top_performers(result.rows))
    )
    logger.info(
        "%d position groups, all in %s/%s:\n%s",
        summary.n_written,
        path,
        _SUMMARY_SUBPATH,
        summary_preview,
    )
    return result


def read_gold(
    spark: SparkSession, path: str, extra_fields: Sequence[StructField] = ()
) -> DataFrame:
    return read_table(spark, path, stored_schema(extra_fields)).drop(GROUP_KEY)


def read_summary(spark: SparkSession, path: str) -> DataFrame:
    """Read the position group summary that `build_gold` wrote with the table."""
    return read_table(spark, f"{path}/{_SUMMARY_SUBPATH}")


def read_group(spark: SparkSession, path: str, position_group: str) -> DataFrame:
    """Read one position group from the Gold table, scanning only its partition."""
    partition_filter = F.col(GROUP_KEY) == group_partition_key(F.lit(position_group))
    partition_df = (
        read_table(spark, path, stored_schema()).where(partition_filter).drop(GROUP_KEY)
    )
    return partition_df.where(F.col("position_group") == position_group)


def build_latest_squads(docs_df: DataFrame) -> DataFrame:
    """Build Gold rows for multiple teams from each team's latest valid nested document.

    A document is valid if its ingestion metadata has a team ID and a parseable timestamp, and its
    first group is non-null. The output includes team_id, doc_id and the rank within each team.
    """
    metadata = F.col(documents.INGESTION_METADATA_KEY)
    timestamped_df = docs_df.withColumns(
        {
            "team_id": metadata["team_id"],
            "ingested_at": dates.parse_iso_timestamp(metadata["ingested_at"]),
        }
    )
    valid_df = timestamped_df.dropna(subset=["team_id", "ingested_at"]).where(
        F.get(documents.SQUAD_PATH, 0).isNotNull()
    )
    latest_ids_df = valid_df.groupBy("team_id").agg(
        F.max(F.struct("ingested_at", "doc_id")).alias("doc")
    )
    latest_docs_df = join_lookup(
        timestamped_df, latest_ids_df.select("doc.doc_id"), ["doc_id"], "semi"
    )
    scored_df = with_metrics(
        pin(members.extract_valid_members(latest_docs_df, "team_id", "doc_id"))
    )
    return with_squad_rank(with_rank(scored_df), ["team_id"]).select(
        "team_id", "doc_id", *schemas.PLAYER.names, *schemas.METRICS.names, "squad_rank"
    )
