"""Silver layer: one flattened, typed row per squad member that passes the quality filter."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from squadlake import schemas
from squadlake.operators import members
from squadlake.sources.tables import (
    WriteResult,
    enforce_constraint,
    read_table,
    replace_table,
)

logger = logging.getLogger(__name__)

INDEX_COLUMNS = ("group_index", "member_index")


def silver_rows(
    bronze: DataFrame,
    carry: Sequence[str] = (),
    places: bool = False,
    fields: members.Fields = (),
) -> DataFrame:
    """Return the valid members, all with the same ``processed_at`` timestamp.

    ``carry`` lists Bronze columns to pass through to each member row, such as the team ID.
    ``places`` adds the group and member indexes, and ``fields`` adds extra member fields.
    """
    return members.extract_valid_members(bronze, *carry, fields=fields).select(
        *carry,
        *(field.name for field in fields),
        *(INDEX_COLUMNS if places else ()),
        *schemas.PLAYER.names,
        F.current_timestamp().alias("processed_at"),
    )


def get_quarantined_rows(bronze: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Return the members rejected from Silver, with the reason and their raw values in ``member``."""
    validated = members.extract_typed_members(bronze, *carry).withColumn(
        "reason", members.rejection_reason()
    )
    return validated.where(F.isnotnull("reason")).select(
        *carry,
        *INDEX_COLUMNS,
        "player_id",
        "name",
        "reason",
        "position_group",
        "member",
    )


def build_silver(
    spark: SparkSession,
    bronze_path: str,
    path: str,
    carry: Sequence[str] = (),
    fields: members.Fields = (),
    constraint: Column | None = None,
) -> WriteResult:
    """Overwrite the Silver table with the valid members from the Bronze table."""
    silver_df = silver_rows(read_table(spark, bronze_path), carry, fields=fields)
    write_result = replace_table(enforce_constraint(silver_df, constraint), path)
    logger.info("Silver holds %d players", write_result.n_written)
    return write_result


def build_quarantine(
    spark: SparkSession, bronze_path: str, path: str, carry: Sequence[str] = ()
) -> WriteResult:
    """Overwrite the quarantine table with the members that `build_silver` rejects."""
    write_result = replace_table(
        get_quarantined_rows(read_table(spark, bronze_path), carry), path
    )
    logger.info("The quarantine holds %d members", write_result.n_written)
    return write_result
