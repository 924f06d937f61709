"""Classify API call outcomes and deduplicate redelivered rows in the call log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squadlake.functions import variants
from squadlake.operators.parsing import parse_json_objects, with_document

OK = "ok"


def classify_request_failure() -> Column:
    """Return the transport or HTTP failure type, or null if the request succeeded."""
    error = F.col("error")
    status = F.col("status_code")
    return (
        F.when(error == "timeout", "timeout")
        .when(error.isNotNull() | status.isNull(), "connection_error")
        .when(status == 403, "forbidden")
        .when(status == 404, "not_found")
        .when(status >= 400, "http_error")
    )


def with_outcome(calls: DataFrame) -> DataFrame:
    """Add ``outcome`` and, for successful HTTP responses, the parsed ``document``."""
    parsed = with_document(calls, F.when(_is_http_success(), F.col("body")))
    body_outcome = F.when(variants.is_object(F.col("document")), OK).otherwise(
        "bad_body"
    )
    return parsed.withColumn(
        "outcome", F.coalesce(classify_request_failure(), body_outcome)
    )


def get_call_outcomes(call_log: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per call with request_id, team_id, outcome and ``columns``.

    Deduplication runs after parsing to avoid shuffling the response bodies.
    """
    return (
        with_outcome(call_log)
        .select("request_id", "team_id", "outcome", *columns)
        .distinct()
    )


def filter_successful_rows(call_log: DataFrame) -> DataFrame:
    """Return successful rows, including duplicates, with the parsed payload as ``document``."""
    return parse_json_objects(call_log.where(_is_http_success()), "body")


def get_successful_calls(call_log: DataFrame) -> DataFrame:
    """Return one row per successful call, with the parsed payload as ``document``."""
    return parse_json_objects(
        call_log.where(_is_http_success()).dropDuplicates(["request_id"]), "body"
    )


def _is_http_success() -> Column:
    return F.isnull("error") & (F.col("status_code") < 400)
