"""Entry points that run the monitoring reports against the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from squadlake.monitoring import arrivals, health
from squadlake.operators.parsing import repartition_for_parsing
from squadlake.sources.datasets import api_responses, player_snapshots, teams


def fetch_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily API calls, successes, rejected requests, timeouts and latency."""
    return health.compute_daily_health(_read_call_log(spark, data_dir))


def fetch_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each team's fetch outages and their recovery times."""
    return health.find_outages(_read_call_log(spark, data_dir))


def stale_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the teams with stale or missing data, which should be fetched next."""
    return health.find_stale_teams(
        _read_call_log(spark, data_dir), teams(spark, data_dir)
    )


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly Silver load delays, used to size the backfill window."""
    return arrivals.get_monthly_load_delays(player_snapshots(spark, data_dir))


def snapshot_reloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the snapshots that were reloaded or split across multiple loads."""
    return arrivals.find_reloaded_snapshots(player_snapshots(spark, data_dir))


def _read_call_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_for_parsing(api_responses(spark, data_dir))
