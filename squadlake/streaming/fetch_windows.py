"""Streaming hourly metrics for the call log.

Late and duplicate calls must be handled however late they arrive, so no watermark could evict
streaming state. Calls are stored in a date-partitioned table instead, and each micro-batch
recomputes only the hourly windows it affects.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from squadlake.functions import dates
from squadlake.incremental.merging import replace_keys
from squadlake.operators import calls
from squadlake.operators.lookup import join_lookup
from squadlake.sources.keyed import KeyedTable
from squadlake.sources.tables import append_to_table
from squadlake.streaming.runner import Schedule
from squadlake.workspace import materialize_with_size, pin


def maintain_windows(
    call_log: DataFrame,
    calls_path: str,
    table: KeyedTable,
    schedule: Schedule,
    daily: bool = False,
) -> StreamingQuery:
    """Recompute and upsert the hourly windows affected by each micro-batch.

    Calls are stored at ``calls_path``, partitioned by month, or by day if ``daily``.
    """
    period = (dates.utc_date if daily else dates.utc_month)("window_start")

    def process_batch(batch_df: DataFrame) -> None:
        new_calls = pin(
            _project_calls(batch_df).distinct().withColumn("period", period)
        )
        all_calls = append_to_table(
            new_calls.hint("rebalance", "period"), calls_path, ["period"]
        ).rows
        affected_windows = materialize_with_size(
            new_calls.select("window_start").distinct()
        )
        affected_periods = affected_windows.rows.agg(F.collect_set(period)).first()[0]
        affected_calls = join_lookup(
            all_calls.where(F.col("period").isin(affected_periods)),
            affected_windows,
            ["window_start"],
            "semi",
        )
        replace_keys(table, affected_windows, _aggregate_by_hour(affected_calls))

    return schedule.for_each_batch(call_log, process_batch)


def compute_hourly_metrics(call_log: DataFrame) -> DataFrame:
    """Compute hourly call counts, failure counts and maximum latency from a stored call log."""
    return _aggregate_by_hour(_project_calls(call_log))


def _project_calls(call_log: DataFrame) -> DataFrame:
    return call_log.select(
        "request_id",
        F.window("requested_at", "1 hour")["start"].alias("window_start"),
        "elapsed_ms",
        calls.classify_request_failure().alias("failure"),
    )


def _aggregate_by_hour(projected_calls: DataFrame) -> DataFrame:
    failure = F.col("failure")
    is_transport_error = failure.isin("timeout", "connection_error")
    calls_by_hour = projected_calls.distinct().groupBy("window_start")
    return calls_by_hour.agg(
        F.count("*").alias("n_calls"),
        F.count_if(is_transport_error).alias("n_transport_errors"),
        F.count_if(~is_transport_error).alias("n_http_errors"),
        F.count_if(failure == "forbidden").alias("n_forbidden"),
        F.max("elapsed_ms").alias("max_elapsed_ms"),
    )
