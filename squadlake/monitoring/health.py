"""Daily ingestion metrics, outage detection and team freshness checks."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squadlake.functions import dates
from squadlake.operators import quantiles
from squadlake.operators.calls import OK, get_call_outcomes
from squadlake.operators.lookup import join_lookup
from squadlake.operators.timeline import Timeline, running_sum
from squadlake.workspace import materialize_with_size, pin


def compute_daily_health(call_log: DataFrame) -> DataFrame:
    """Compute daily call counts (total, successful, forbidden, timed out) and exact p95 latency."""
    calls = pin(
        get_call_outcomes(
            call_log, dates.utc_date("requested_at").alias("call_date"), "elapsed_ms"
        )
    )
    outcome = F.col("outcome")
    counts = calls.groupBy("call_date").agg(
        F.count("*").alias("n_calls"),
        F.count_distinct("team_id").alias("n_teams"),
        *(
            F.count_if(outcome == status).alias(f"n_{status}")
            for status in (OK, "forbidden", "timeout")
        ),
    )
    latency = (
        quantiles.cumulative_counts(calls, ["call_date"], "elapsed_ms")
        .rows.groupBy("call_date")
        .agg(quantiles.percentile("elapsed_ms", 95).alias("p95_elapsed_ms"))
    )
    success_rate = F.col("n_ok") / F.col("n_calls")
    return counts.withColumn("ok_share", success_rate).join(latency, "call_date")


def find_outages(call_log: DataFrame) -> DataFrame:
    """Find each team's streaks of consecutive failed calls, with the recovery time if any."""
    calls = materialize_with_size(get_call_outcomes(call_log, "requested_at"))
    order_cols = ["requested_at", "request_id"]
    is_ok = F.col("outcome") == OK
    requested_at = F.col("requested_at")
    timeline = Timeline.of(calls, ["team_id"], order_cols).with_columns(
        successes=running_sum(is_ok.cast("int"))
    )
    # Gaps and islands: a failure streak and its recovery call have the same prior success count.
    streaks = timeline.rows.groupBy(
        "team_id", F.col("successes") - is_ok.cast("int")
    ).agg(
        F.min(F.struct(*order_cols)).alias("first"),
        F.max(F.when(~is_ok, requested_at)).alias("last_failed_at"),
        F.count_if(~is_ok).alias("n_failed"),
        F.max(F.when(is_ok, requested_at)).alias("recovered_at"),
    )
    return streaks.where(F.col("n_failed") > 0).select(
        F.col("first.request_id").alias("first_request_id"),
        "team_id",
        F.col("first.requested_at").alias("started_at"),
        "last_failed_at",
        "n_failed",
        "recovered_at",
    )


def find_stale_teams(
    call_log: DataFrame, teams: DataFrame, max_age: timedelta = timedelta(days=180)
) -> DataFrame:
    """Return the ``teams`` with no successful call within ``max_age`` of the latest logged call."""
    calls = pin(get_call_outcomes(call_log, "requested_at"))
    is_ok = F.col("outcome") == OK
    requested_at = F.col("requested_at")
    last_success = (
        calls.where(is_ok)
        .groupBy("team_id")
        .agg(F.max(requested_at).alias("last_ok_at"))
    )
    is_after_last_success = F.coalesce(requested_at > F.col("last_ok_at"), F.lit(True))
    call_stats = (
        join_lookup(calls, last_success, ["team_id"])
        .groupBy("team_id", "last_ok_at")
        .agg(
            F.max(requested_at).alias("last_call_at"),
            F.count_if(is_after_last_success).alias("n_failed_since"),
        )
    )
    age_micros = calls.agg(F.max(F.unix_micros(requested_at))).scalar() - F.unix_micros(
        "last_ok_at"
    )
    team_stats = teams.select("team_id", "team_name").join(
        call_stats, "team_id", "left"
    )
    is_stale = F.isnull("last_ok_at") | (
        age_micros > max_age // timedelta(microseconds=1)
    )
    return team_stats.where(is_stale).fillna({"n_failed_since": 0})
