"""Data quality reports that run on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from squadlake import schemas
from squadlake.operators.parsing import repartition_for_parsing
from squadlake.quality import audits, losses, profiles, structure
from squadlake.sources import datasets


def infer_document_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every JSON path in the landed files with its observed types and their frequencies."""
    return structure.profile_json_paths(
        repartition_for_parsing(datasets.landed_files(spark, data_dir))
    )


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report API response keys that Silver ignores and when they were first and last seen."""
    return structure.find_unknown_keys(
        repartition_for_parsing(datasets.api_responses(spark, data_dir))
    )


def layer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile document, group, member and cleaned row counts per team."""
    return losses.reconcile_layer_counts(datasets.squad_documents(spark, data_dir))


def validate_all_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invalid groups in the landed files, checking every group rather than only the first."""
    return losses.find_invalid_groups(
        repartition_for_parsing(datasets.landed_files(spark, data_dir))
    )


def cast_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that casting silently converts, truncates or sets to null."""
    return losses.count_cast_outcomes(
        repartition_for_parsing(datasets.landed_files(spark, data_dir))
    )


def duplicate_player_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find player IDs duplicated within a run, distinguishing exact duplicates from conflicts."""
    return audits.find_duplicate_ids(datasets.player_snapshots(spark, data_dir))


def suspect_values_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List rows that pass the Silver quality filter but distort Gold metrics."""
    return audits.find_suspect_values(datasets.player_snapshots(spark, data_dir))


def position_group_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find players whose position group is not the most common one for their position."""
    return audits.find_group_mismatches(datasets.player_snapshots(spark, data_dir))


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible sample for manual review, stratified by position group and market tier."""
    return audits.stratified_sample(datasets.player_snapshots(spark, data_dir))


def silver_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each Silver player column: null count, distinct count, min, max and mean."""
    snapshots = datasets.player_snapshots(spark, data_dir)
    return profiles.profile_columns(snapshots.select(*schemas.PLAYER.names))


def approx_distinct_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct player count per month and position group."""
    return profiles.estimate_distinct_players(
        datasets.player_snapshots(spark, data_dir)
    )


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate market value quantiles per position group, for setting tier thresholds."""
    return profiles.estimate_value_quantiles(datasets.player_snapshots(spark, data_dir))
