"""Reports why API requests failed, with one warning per failure type."""

import logging
from collections.abc import Mapping
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squadlake.operators import calls
from squadlake.sources.service import TEAM_PARAMETER, Service

logger = logging.getLogger(__name__)

# Maps every failure outcome to its likely cause, or None if the cause cannot be inferred.
LIKELY_CAUSES = {
    "forbidden": "key_or_quota",
    "not_found": "address_or_parameter",
    "http_error": None,
    "timeout": "no_answer_in_time",
    "connection_error": "network",
    "bad_body": None,
}
_WARNING_TEMPLATE = "%d requests ended in %s: %s"


def log_failures(failure_counts: Mapping[str, int], service: Service) -> None:
    """Log one warning for each outcome in ``failure_counts``."""
    messages = _build_failure_messages(service)
    for outcome, count in failure_counts.items():
        logger.warning(_WARNING_TEMPLATE, count, outcome, messages[outcome])


def build_failure_report(calls_df: DataFrame, service: Service) -> DataFrame:
    """Return one row per failure outcome in an ingestion run, including the logged warning."""
    failed_df = calls_df.where(F.col("outcome") != calls.OK)
    summary_df = failed_df.groupBy("outcome").agg(
        F.count("*").alias("n_teams"), F.min("team_id").alias("first_team_id")
    )
    message = F.format_string(
        _WARNING_TEMPLATE,
        "n_teams",
        "outcome",
        _lookup_by_outcome(_build_failure_messages(service)),
    )
    return summary_df.select(
        "outcome",
        _lookup_by_outcome(LIKELY_CAUSES).alias("likely_cause"),
        "n_teams",
        "first_team_id",
        message.alias("message"),
    )


def _build_failure_messages(service: Service) -> dict[str, str]:
    redacted_url = _redact_url(service)
    return {
        "forbidden": "the access key is wrong or its quota is used up",
        "not_found": f"the address {redacted_url} or its parameter {TEAM_PARAMETER} is wrong",
        "http_error": "the service answered with an error status",
        "timeout": f"the service did not answer within {service.timeout_seconds:g} seconds",
        "connection_error": "the service could not be reached over the network",
        "bad_body": "the answer was not a JSON object, or too long to parse",
    }


def _redact_url(service: Service) -> str:
    """Return the service URL without the parts that may contain credentials."""
    parts = urlsplit(service.url)
    path = "/".join(
        "***" if segment == service.access_key else segment
        for segment in parts.path.split("/")
    )
    return f"{parts.scheme}://{parts.netloc.rpartition('@')[2]}{path}"


def _lookup_by_outcome(mapping: Mapping[str, str | None]) -> Column:
    entries = (F.lit(part) for entry in mapping.items() for part in entry)
    return F.create_map(*entries)[F.col("outcome")]
