"""End-to-end medallion pipeline: landing zone, Bronze, Silver, Gold and catalog registration."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from squadlake import schemas
from squadlake.operators.members import Fields
from squadlake.plans import bronze, gold, ingestion, reports, silver
from squadlake.sources import catalog, filesystem
from squadlake.sources.service import Service
from squadlake.sources.tables import read_table

logger = logging.getLogger(__name__)


class Layers(NamedTuple):
    """Storage paths of the Bronze, Silver and Gold tables."""

    bronze: str
    silver: str
    gold: str

    @classmethod
    def under(cls, root: str) -> Layers:
        return cls(f"{root}/bronze", f"{root}/silver", f"{root}/gold")


class TableNames(NamedTuple):
    """Catalog names of the Bronze, Silver and Gold tables."""

    bronze: str
    silver: str
    gold: str

    def within(self, database: str) -> TableNames:
        """Return the fully qualified table names, quoted for SQL."""
        return TableNames._make(
            catalog.qualified_table_name(database, name) for name in self
        )


TABLE_NAMES = TableNames("bronze_squads", "silver_players", "gold_performance")


def run(
    spark: SparkSession,
    landing: str,
    layers: Layers,
    database: str,
    *,
    names: TableNames = TABLE_NAMES,
    layout: str | None = None,
    carry: Sequence[str] = (),
    fields: Fields = (),
    constraints: Mapping[str, Column] | None = None,
    run_id: str | None = None,
    before_layer: Callable[[str], None] = lambda layer: None,
) -> DataFrame:
    """Rebuild each layer from its stored upstream layer, register all three and return Gold.

    ``carry`` lists Bronze columns to pass through to Silver and Gold, such as an envelope's team_id.
    ``fields`` lists additional fields to extract from each member. ``constraints`` maps layer names
    to a condition that every row must satisfy on write.
    ``before_layer`` is called with each layer's name before it is overwritten. It can validate
    upstream layers and raise, e.g. to keep the existing Gold table if Silver shrinks unexpectedly.

    A failure aborts the run. Completed layers stay written and the rest are unchanged, both in
    storage and in any existing catalog tables. Retrying with the same ``run_id`` skips the layers
    that the failed attempt completed.
    """
    constraints = constraints or {}
    if unknown_layers := constraints.keys() - Layers._fields:
        raise ValueError(f"Constraints for unknown layers: {sorted(unknown_layers)}")
    extra_columns = [*carry, *(field.name for field in fields)]
    steps = {
        "bronze": partial(bronze.load_bronze, spark, landing, layers.bronze, layout),
        "silver": partial(
            silver.build_silver, spark, layers.bronze, layers.silver, carry, fields
        ),
        "gold": partial(
            gold.build_gold, spark, layers.silver, layers.gold, extra_columns
        ),
    }

    def register_layers(*layer_names: str) -> None:
        bronze_schema = read_table(spark, layers.bronze).schema
        register(
            spark,
            layers,
            database,
            bronze_schema,
            names,
            carry,
            fields,
            only=layer_names,
        )

    filesystem.require_disjoint_paths(spark, landing, *layers)
    tables = names.within(database)
    marker = run_id and f"_finished_{quote(run_id, safe='')}"
    can_skip = bool(marker)
    layers_to_register = list(Layers._fields)
    for layer, path, table in zip(Layers._fields, layers, tables):
        can_skip = can_skip and filesystem.exists(spark, f"{path}/{marker}")
        if can_skip:
            logger.info("Run %s has built %s already", run_id, path)
            continue
        before_layer(layer)
        try:
            steps[layer](constraint=constraints.get(layer))
        except Exception:
            logger.error(
                "The run stops: building the %s table at %s failed", layer, path
            )
            raise
        if spark.catalog.tableExists(table):
            register_layers(layer)
            layers_to_register.remove(layer)
        if marker:
            filesystem.create_marker(spark, f"{path}/{marker}", overwrite=True)
    register_layers(*layers_to_register)
    return spark.table(tables.gold).select(*extra_columns, *schemas.GOLD.names)


def fetch_and_rank(
    teams: DataFrame, service: Service, landing: str, layers: Layers, database: str
) -> DataFrame:
    """Fetch every team, build all layers from the landing zone and return the leaderboard."""
    spark = teams.sparkSession
    ingestion.fetch_and_land(teams, service, landing)
    run(spark, landing, layers, database, layout="envelopes", carry=["team_id"])
    table = catalog.qualified_table_name(database, TABLE_NAMES.gold)
    leaderboard_df = reports.sql_leaderboard(
        spark, table, identity=["player_id", "team_id"]
    )
    return leaderboard_df.select(
        "place", "team_id", "player_id", *reports.LEADERBOARD_COLUMNS
    )


def register(
    spark: SparkSession,
    layers: Layers,
    database: str,
    bronze_schema: StructType,
    names: TableNames = TABLE_NAMES,
    carry: Sequence[str] = (),
    fields: Fields = (),
    only: Sequence[str] = Layers._fields,
) -> TableNames:
    """Register the layers in ``only`` (all by default) in the catalog without moving any data.

    Returns the fully qualified names of all three tables.
    """
    extra_fields = [
        *(bronze_schema[name] for name in carry),
        *(field.column for field in fields),
    ]
    if "bronze" in only:
        catalog.register_table(
            spark, database, names.bronze, layers.bronze, bronze_schema
        )
    if "silver" in only:
        silver_schema = StructType([*extra_fields, *schemas.SILVER])
        catalog.register_table(
            spark, database, names.silver, layers.silver, silver_schema
        )
    if "gold" in only:
        register_gold(spark, layers.gold, database, names.gold, extra_fields)
    return names.within(database)


def register_gold(
    spark: SparkSession,
    path: str,
    database: str,
    name: str = TABLE_NAMES.gold,
    extra_fields: Sequence[StructField] = (),
) -> str:
    """Register the Gold table, or refresh it after a rebuild, and return its fully qualified name."""
    schema = gold.stored_schema(extra_fields)
    return catalog.register_table(spark, database, name, path, schema, [gold.GROUP_KEY])


def count_registered_rows(
    spark: SparkSession, database: str, names: TableNames = TABLE_NAMES
) -> DataFrame:
    """Count the rows in each registered table, with Gold broken down by position group."""
    return spark.sql(
        """
        SELECT 'gold' AS layer, position_group, count(*) AS n_rows
        FROM IDENTIFIER(:gold) GROUP BY position_group
        UNION ALL SELECT 'silver', NULL, count(*) FROM IDENTIFIER(:silver)
        UNION ALL SELECT 'bronze', NULL, count(*) FROM IDENTIFIER(:bronze)
        """,
        {
            layer: catalog.qualified_table_name(database, name)
            for layer, name in names._asdict().items()
        },
    )
