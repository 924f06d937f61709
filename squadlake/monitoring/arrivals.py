"""Monitor late-arriving rows and reloaded snapshots in the Silver history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squadlake.functions import dates
from squadlake.operators import quantiles
from squadlake.operators.snapshots import SNAPSHOT_KEYS

_MICROSECONDS_PER_HOUR = 3_600_000_000


def get_monthly_load_delays(
    snapshots: DataFrame, late_after_hours: int = 24
) -> DataFrame:
    """Summarise load delays per month, rounded up to whole hours, including redelivered rows.

    The percentiles are exact and indicate the lookback window a backfill needs.
    """
    delay_micros = F.unix_micros("loaded_at") - F.unix_micros("processed_at")
    delays = snapshots.select(
        dates.utc_month("processed_at").alias("month_start"),
        F.ceil(delay_micros / _MICROSECONDS_PER_HOUR).alias("hours"),
    )
    is_late = F.col("hours") > late_after_hours
    return (
        quantiles.cumulative_counts(delays, ["month_start"], "hours")
        .rows.groupBy("month_start")
        .agg(
            F.sum("n").alias("n_rows"),
            F.sum(F.when(is_late, F.col("n")).otherwise(0)).alias("n_late"),
            *(
                quantiles.percentile("hours", p).alias(f"p{p}_hours")
                for p in (50, 95, 99)
            ),
            F.max("hours").alias("max_hours"),
        )
    )


def find_reloaded_snapshots(snapshots: DataFrame) -> DataFrame:
    """Find snapshots that were ingested in more than one load.

    ``n_reloaded`` counts players with multiple rows in the snapshot, within or across loads. Gold
    ranks these players more than once. A count of 0 means the snapshot was only split across loads.
    """
    player_loads = snapshots.groupBy(*SNAPSHOT_KEYS, "player_id").agg(
        F.min("loaded_at").alias("first"),
        F.max("loaded_at").alias("last"),
        F.count("*").alias("n"),
    )
    snapshot_loads = player_loads.groupBy(*SNAPSHOT_KEYS).agg(
        F.min("first").alias("first_loaded_at"),
        F.max("last").alias("last_loaded_at"),
        F.count("*").alias("n_players"),
        F.count_if(F.col("n") > 1).alias("n_reloaded"),
    )
    return snapshot_loads.where(F.col("first_loaded_at") < F.col("last_loaded_at"))
