"""Ingestion: fetch each team's squad, add metadata, write it to the landing zone and validate it."""

import logging
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from squadlake import workspace
from squadlake.functions import documents
from squadlake.operators import calls
from squadlake.operators.lookup import join_lookup
from squadlake.operators.parsing import with_document
from squadlake.operators.timeline import Timeline
from squadlake.plans import failures
from squadlake.sources import filesystem, tables
from squadlake.sources.landing import land, read_envelopes, read_landing
from squadlake.sources.service import Service, fetch

logger = logging.getLogger(__name__)

MODES = ("api", "test")
_OUTCOMES = (calls.OK, *failures.LIKELY_CAUSES)
_SHAPE_COLUMNS = ("is_valid", "reason", "n_groups", "n_first_members", "n_members")


class FetchError(RuntimeError):
    """Raised when any request fails in strict mode."""


def ingest(
    spark: SparkSession,
    mode: str,
    landing: str,
    *,
    teams: DataFrame | None = None,
    service: Service | None = None,
    call_log: str | None = None,
    strict: bool = False,
    layout: str | None = None,
) -> DataFrame:
    """Run ingestion and return a report. Invalid document structure only logs a warning.

    Mode ``api`` calls ``service`` for each row of ``teams``, logs the calls under ``call_log`` and
    overwrites the landing zone with the successful payloads. If there are none, existing data is
    kept. The report has one row per team with its outcome and, if its payload was written, the
    `build_shape_report` columns. With ``strict``, any failed request raises `FetchError` and
    nothing is written to the landing zone.

    Mode ``test`` is read-only and makes no API calls. It returns `build_shape_report` for the
    documents already in the landing zone. ``layout`` is only required for the ``lines`` layout.
    """
    if mode not in MODES:
        raise ValueError(f"Unknown mode {mode!r}; expected one of {', '.join(MODES)}")
    if mode == "test":
        return _log_report(
            build_shape_report(_parse_content(read_landing(spark, landing, layout)))
        )
    if teams is None or service is None:
        raise ValueError("Mode 'api' needs the teams and a service with an access key")

    calls_df, is_landed = fetch_and_land(teams, service, landing, call_log, strict)
    empty_df = calls_df.limit(0).withColumnRenamed("body", "content")
    landed_df = read_envelopes(spark, landing) if is_landed else empty_df
    validation_df = build_shape_report(
        _parse_content(landed_df.select("request_id", "content"))
    )
    report_df = calls_df.join(validation_df, "request_id", "left")
    return _log_report(report_df.select("team_id", "outcome", *_SHAPE_COLUMNS))


def fetch_and_land(
    teams: DataFrame,
    service: Service,
    landing: str,
    call_log: str | None = None,
    strict: bool = False,
) -> tuple[DataFrame, bool]:
    """Fetch and write payloads like `ingest` in ``api`` mode, without building the report.

    Returns the API calls and whether the landing zone was written.
    """
    spark = teams.sparkSession
    call_log = call_log or workspace.new_scratch_path(spark, "calls")
    filesystem.require_disjoint_paths(spark, landing, call_log)
    calls_df, n_succeeded, failure_counts = _fetch_and_log_calls(
        teams, service, call_log
    )
    if strict and failure_counts:
        raise FetchError(f"Requests failed: {failure_counts}")
    if not n_succeeded and filesystem.exists(spark, landing):
        logger.warning("No request succeeded; %s is left as it was", landing)
        return calls_df, False
    land(calls_df.where(F.col("outcome") == calls.OK), landing)
    return calls_df, True


def resume(
    teams: DataFrame, service: Service, landing: str, call_log: str
) -> DataFrame:
    """Fetch only teams missing from the landing zone, append their payloads and return the calls."""
    spark = teams.sparkSession
    if filesystem.exists(spark, landing):
        teams = teams.join(read_envelopes(spark, landing), "team_id", "anti")
    calls_df, n_succeeded, _ = _fetch_and_log_calls(teams, service, call_log)
    if n_succeeded:
        land(calls_df.where(F.col("outcome") == calls.OK), landing, append=True)
    return calls_df


def get_ingestion_progress(
    spark: SparkSession, landing: str, call_log: str
) -> DataFrame:
    """Return each requested team's request count and the request ID of its landed payload."""
    call_log_df = tables.read_table(spark, call_log)
    landed_df = (
        read_envelopes(spark, landing)
        if filesystem.exists(spark, landing)
        else call_log_df.limit(0)
    )
    request_counts_df = call_log_df.groupBy("team_id").agg(
        F.count("*").cast("int").alias("n_requests")
    )
    landed_df = landed_df.select(
        "team_id", F.col("request_id").alias("landed_request_id")
    )
    return request_counts_df.join(landed_df, "team_id", "left")


def build_shape_report(docs_df: DataFrame) -> DataFrame:
    """Replace ``document`` with a validity flag, validation error, and group and member counts."""
    document = F.col("document")
    validated_df = docs_df.withColumn(
        "reason", documents.get_validation_error(document)
    )
    is_valid = F.isnull("reason")
    return validated_df.select(
        *(name for name in docs_df.columns if name != "document"),
        is_valid.alias("is_valid"),
        "reason",
        F.when(is_valid, documents.group_count(document)).alias("n_groups"),
        F.when(is_valid, documents.first_group_size(document)).alias("n_first_members"),
        documents.member_count(document).alias("n_members"),
    )


def archive_payloads(call_log_df: DataFrame, landing: str) -> DataFrame:
    """Overwrite the landing zone with all successful payloads from the call log.

    Returns each written document with its ingestion metadata.
    """
    land(_with_was_stamped(calls.get_successful_calls(call_log_df)), landing)
    landed_df = with_document(
        read_envelopes(call_log_df.sparkSession, landing), "content"
    )
    return landed_df.withColumn(
        "stamp", documents.extract_ingestion_metadata(F.col("document"))
    ).select("request_id", "was_stamped", "stamp.*", F.col("content").alias("document"))


def land_changes(call_log_df: DataFrame, landing: str) -> DataFrame:
    """Write a payload to the landing zone only if its text differs from the team's previous one.

    Returns those calls, each with the number of subsequent calls whose payload was unchanged.
    Payloads are compared by SHA-256 so that only the digests need to be sorted.
    """
    order_by = ["requested_at", "request_id"]
    digest = F.unhex(F.sha2("body", 256)).alias("digest")
    digests = workspace.materialize_with_size(
        calls.filter_successful_rows(call_log_df)
        .select("team_id", *order_by, digest)
        .distinct()
    )
    runs_df = Timeline.of(digests, ["team_id"], order_by).runs("digest")
    n_unchanged = (F.col("run_length") - 1).alias("n_unchanged")
    changes = workspace.materialize_with_size(
        runs_df.select("request_id", "team_id", "requested_at", n_unchanged)
    )
    changed_calls_df = calls.get_successful_calls(
        join_lookup(call_log_df, changes, ["request_id"], "semi")
    )
    land(_with_was_stamped(changed_calls_df), landing)
    return changes.rows


def _fetch_and_log_calls(
    teams: DataFrame, service: Service, call_log: str
) -> tuple[DataFrame, int, dict[str, int]]:
    """Fetch each team and write the calls to the log before use, so that each runs only once.

    Returns the calls, the success count and a count for each failure type that occurred.
    """
    observation = Observation()
    calls_df = _with_was_stamped(calls.with_outcome(fetch(teams, service))).observe(
        observation,
        *(F.count_if(F.col("outcome") == name).alias(name) for name in _OUTCOMES),
    )
    result = tables.append_to_table(calls_df, f"{call_log}/run={uuid.uuid4()}")
    failure_counts = {
        outcome: count for outcome, count in observation.get.items() if count
    }
    n_succeeded = failure_counts.pop(calls.OK, 0)
    logger.info("%d of %d requests succeeded", n_succeeded, result.n_written)
    failures.log_failures(failure_counts, service)
    return result.rows, n_succeeded, failure_counts


def _with_was_stamped(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.withColumn(
        "was_stamped", documents.has_ingestion_metadata(F.col("document"))
    ).drop("document")


def _parse_content(raw_df: DataFrame) -> DataFrame:
    return with_document(raw_df, "content").drop("content")


def _log_report(report_df: DataFrame) -> DataFrame:
    observation = Observation()
    report_df = workspace.pin(
        report_df.observe(
            observation,
            F.count("is_valid").alias("documents"),
            F.count_if(~F.col("is_valid")).alias("invalid"),
            F.zeroifnull(F.sum("n_members")).alias("members"),
        )
    )
    logger.info(
        "Checked %(documents)d documents with %(members)d members", observation.get
    )
    if observation.get["invalid"]:
        logger.warning(
            "%(invalid)d of %(documents)d documents lack the expected shape",
            observation.get,
        )
    return report_df
