"""Batch jobs and reports that run on the tables in a data directory.

Each query writes its output to a new scratch path in the shared directory.
"""

from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squadlake import schemas
from squadlake.functions import documents
from squadlake.operators import calls, members
from squadlake.operators.parsing import repartition_for_parsing
from squadlake.operators.snapshots import SNAPSHOT_KEYS
from squadlake.plans import bronze, gold, ingestion, medallion, reports, silver
from squadlake.sources import catalog, datasets
from squadlake.sources.tables import replace_table
from squadlake.workspace import new_scratch_path, pin


def classify_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each logged API call as a success or by failure type."""
    call_log = repartition_for_parsing(datasets.api_responses(spark, data_dir))
    return calls.get_call_outcomes(
        call_log, documents.status(F.col("document")).alias("api_status")
    )


def stamp_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive each successful payload with its ingestion metadata (timestamp, source and team)."""
    call_log = datasets.api_responses(spark, data_dir)
    return ingestion.archive_payloads(call_log, new_scratch_path(spark, "landing"))


def land_changed_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write payloads that differ from the team's previous payload to the landing zone."""
    call_log = repartition_for_parsing(datasets.api_responses(spark, data_dir))
    return ingestion.land_changes(call_log, new_scratch_path(spark, "landing"))


def validate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the structure of each successful payload in the call log and count its members."""
    payloads = calls.filter_successful_rows(
        repartition_for_parsing(datasets.api_responses(spark, data_dir))
    )
    return ingestion.build_shape_report(
        payloads.select("request_id", "team_id", "document")
    ).distinct()


def parse_payload_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse logged payloads into typed member rows, without applying quality filters."""
    payloads = calls.get_successful_calls(datasets.api_responses(spark, data_dir))
    typed_members = members.extract_typed_members(payloads, "request_id").where(
        F.isnotnull("member")
    )
    return typed_members.select(
        "request_id", *silver.INDEX_COLUMNS, *members.PLAYER_SOURCES
    )


def bronze_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate re-uploaded documents, write them to Bronze and list the stored documents."""
    deduplicated = bronze.deduplicate(datasets.squad_documents(spark, data_dir))
    bronze_df = replace_table(deduplicated, new_scratch_path(spark, "bronze")).rows
    return bronze_df.select(
        "doc_id", "loaded_at", f"{documents.INGESTION_METADATA_KEY}.team_id", "n_copies"
    )


def explode_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per group in each Bronze document, with its member count before cleaning."""
    groups = members.explode_groups(datasets.squad_documents(spark, data_dir), "doc_id")
    return groups.withColumn("n_members", F.zeroifnull(F.array_size("members"))).drop(
        "members"
    )


def member_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the members in each Bronze document before cleaning."""
    docs = datasets.squad_documents(spark, data_dir)
    return docs.select(
        "doc_id", documents.total_members(members.squad_of(docs)).alias("n_members")
    )


def project_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flattened, typed Bronze members that feed the Silver quality filter."""
    typed_members = members.extract_typed_members(
        datasets.squad_documents(spark, data_dir), "doc_id"
    )
    return typed_members.select(
        "doc_id", *silver.INDEX_COLUMNS, *members.PLAYER_SOURCES
    )


def silver_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Silver from the Bronze documents."""
    bronze_path = datasets.path(data_dir, "squad_documents")
    return silver.build_silver(
        spark, bronze_path, new_scratch_path(spark, "silver")
    ).rows


def silver_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the Silver and quarantine tables and return the quarantined members."""
    bronze_path = datasets.path(data_dir, "squad_documents")
    output_dir = new_scratch_path(spark, "silver")
    silver.build_silver(spark, bronze_path, f"{output_dir}/kept")
    quarantine = silver.build_quarantine(
        spark, bronze_path, f"{output_dir}/quarantine", ["doc_id"]
    )
    return quarantine.rows.drop("position_group", "member")


def silver_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a five-row preview of Silver."""
    return reports.preview(datasets.player_snapshots(spark, data_dir))


def gold_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Gold from all Silver rows."""
    silver_path = datasets.path(data_dir, "player_snapshots")
    return gold.build_gold(spark, silver_path, new_scratch_path(spark, "gold")).rows


def gold_group_read(
    spark: SparkSession, data_dir: str, position_group: str = "Attack"
) -> DataFrame:
    """Write Gold and read back one position group with its global ranks."""
    path = new_scratch_path(spark, "gold")
    gold.store_gold(datasets.player_snapshots(spark, data_dir), path)
    return gold.read_group(spark, path, position_group).select(
        "player_id",
        "name",
        "position_group",
        "performance_score",
        "performance_rank",
        "market_tier",
        "processed_at",
    )


def gold_full_refresh(
    spark: SparkSession,
    data_dir: str,
    season_cutoff: datetime = datetime(2024, 7, 1, tzinfo=UTC),
) -> DataFrame:
    """Publish Gold for one season, overwrite it with the next, and summarise the table after each run."""
    snapshots = datasets.player_snapshots(spark, data_dir)
    path = new_scratch_path(spark, "gold")
    database = catalog.create_scratch_database(spark, "seasons")
    is_before_cutoff = F.col("processed_at") < season_cutoff
    run_summaries = []
    for run_number, season_filter in enumerate(
        [is_before_cutoff, ~is_before_cutoff], start=1
    ):
        gold.store_gold(snapshots.where(season_filter), path)
        gold_df = spark.table(medallion.register_gold(spark, path, database))
        summary = gold_df.groupBy(
            F.lit(run_number).alias("run_number"), "position_group"
        ).agg(
            F.count("*").alias("n_rows"),
            F.min("performance_rank").alias("best_rank"),
            F.min("processed_at").alias("first_processed_at"),
        )
        run_summaries.append(pin(summary))
    return reduce(DataFrame.unionByName, run_summaries)


def latest_squads_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write Gold from each team's latest document, with squad and global ranks."""
    squads = gold.build_latest_squads(datasets.squad_documents(spark, data_dir))
    gold_df = gold.write_partitioned_by_group(
        squads, new_scratch_path(spark, "gold")
    ).rows
    ranking_columns = ("performance_score", "performance_rank", "squad_rank")
    return gold_df.select("team_id", "doc_id", "player_id", "name", *ranking_columns)


def squad_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each Silver row within its snapshot."""
    scored = gold.with_metrics(datasets.player_snapshots(spark, data_dir))
    projected = scored.select(
        "row_id", *SNAPSHOT_KEYS, "player_id", "performance_score"
    )
    return gold.with_squad_rank(projected, SNAPSHOT_KEYS)


def top_performers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten Silver rows by performance score."""
    scored = gold.with_metrics(datasets.player_snapshots(spark, data_dir))
    return reports.top_performers(scored, tie_break=["player_id", "row_id"])


def position_group_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate row count, goals, assists and mean market value per position group."""
    return reports.group_summary(datasets.player_snapshots(spark, data_dir))


def sql_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and register Gold, then query the top 15 rows by rank with SQL."""
    path = new_scratch_path(spark, "gold")
    gold.store_gold(datasets.player_snapshots(spark, data_dir), path)
    table = medallion.register_gold(
        spark, path, catalog.create_scratch_database(spark, "leaderboard")
    )
    return reports.sql_leaderboard(spark, table).drop("player_id")


def ranked_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all Gold rows in rank order, with a row number."""
    # Duplicate rows differ only in their file row index. Adding it to the sort key avoids skew
    # by letting a large set of duplicates spread across many tasks.
    snapshots = datasets.player_snapshots(spark, data_dir).select(
        "*", "_metadata.row_index"
    )
    return reports.export_listing(
        gold.with_rank(gold.with_metrics(snapshots)),
        new_scratch_path(spark, "listing"),
        columns=[
            "row_id",
            "player_id",
            "name",
            "performance_score",
            "performance_rank",
        ],
        tie_break=["player_id", "row_id", "row_index"],
    ).rows


def catalog_register(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Build and register the three layers, then count their rows with SQL.

    Registering again with different paths demonstrates that existing tables keep their location.
    """
    database = database or catalog.create_scratch_database(spark, "layers")
    layer_paths = medallion.Layers.under(new_scratch_path(spark, "layers"))
    raw_path = datasets.path(data_dir, "squad_documents")
    medallion.run(spark, raw_path, layer_paths, database, layout="table")
    alternate_paths = medallion.Layers.under(new_scratch_path(spark, "layers"))
    medallion.register(spark, alternate_paths, database, schemas.SQUAD_DOCUMENTS)
    return medallion.count_registered_rows(spark, database)
