"""Extracts the main text of web pages using per-host voting on the content's DOM path.

Scoring a single page is unreliable: a short article can score below a long, unlabelled comment
thread. A host generates its pages from only a few templates, though. Each page therefore votes for
the path of its top-scoring container, Spark aggregates the votes per host, and a second pass
extracts the text at the selected paths. Only votes are shuffled, pre-aggregated within each task.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from squadlake.llm.frames import map_texts, encode_utf8
from squadlake.llm.page_outline import PageOutline
from squadlake.operators.columns import unique_column_name
from squadlake.operators.lookup import join_lookup
from squadlake.workspace import pin_as_table

_HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)"
)


def with_main_text(
    pages: DataFrame, min_votes: int = 2, min_share: float = 0.1
) -> DataFrame:
    """Adds ``text`` to pages (url, html): the article's blocks in page order, joined by spaces.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and comments are removed,
    character references are decoded, and whitespace is collapsed. A page with no host, or with none
    of its host's paths from `select_content_paths`, falls back to its own top-scoring container.
    The text is empty if the html is null or contains no prose.
    """
    host_col = unique_column_name("host", pages)
    paths_col = unique_column_name("paths", pages)
    content_paths = select_content_paths(pages, min_votes, min_share).toDF(
        host_col, paths_col
    )

    @F.arrow_udf(StringType())
    def extract_texts(htmls: pa.Array, path_lists: pa.Array) -> pa.Array:
        pairs = zip(htmls, path_lists)
        return pa.array(
            [_extract_text(page.as_py(), paths.as_py() or []) for page, paths in pairs],
            pa.string(),
        )

    with_paths = join_lookup(
        pages.withColumn(host_col, _extract_host()), content_paths, [host_col]
    )
    text = extract_texts.asNondeterministic()(encode_utf8("html"), F.col(paths_col))
    return with_paths.withColumn("text", text).drop(host_col, paths_col)


def select_content_paths(
    pages: DataFrame, min_votes: int = 2, min_share: float = 0.1
) -> DataFrame:
    """Returns each host's ``paths`` with at least ``min_votes`` and ``min_share`` of its votes.

    Paths are sorted by descending vote count, then by path. Pages with the same host and html are
    deduplicated to a single vote.
    """
    with_host = pages.select(_extract_host().alias("host"), "html").where(
        F.col("host").isNotNull()
    )
    path = map_texts(_find_best_paths, "html", pa.string())
    page_votes = with_host.select(
        "host", path.alias("path"), F.xxhash64("html").alias("page")
    )
    distinct_votes = page_votes.where(F.col("path").isNotNull()).distinct()
    counts = pin_as_table(
        distinct_votes.groupBy("host", "path").agg(F.count("*").alias("votes"))
    )
    host_totals = counts.groupBy("host").agg(F.sum("votes").alias("turnout"))
    candidates = join_lookup(
        counts.where(F.col("votes") >= min_votes), host_totals, ["host"]
    )
    selected = candidates.where(F.col("votes") >= min_share * F.col("turnout"))
    ranking = F.sort_array(
        F.collect_list(F.struct((-F.col("votes")).alias("rank"), "path"))
    )
    return selected.groupBy("host").agg(ranking["path"].alias("paths"))


def _extract_host() -> Column:
    return F.nullif(F.lower(F.regexp_extract("url", _HOST_PATTERN, 1)), F.lit(""))


def _find_best_paths(htmls: pa.Array) -> pa.Array:
    containers = (
        PageOutline(page.decode(errors="replace")).best() for page in htmls.to_pylist()
    )
    return pa.array(
        [container and container.path for container in containers], pa.string()
    )


def _extract_text(page: bytes, paths: list[str]) -> str:
    outline = PageOutline(page.decode(errors="replace"))
    matches = [containers for path in paths if (containers := outline.at(path))]
    if not matches and (best_container := outline.best()):
        matches = [[best_container]]
    return next(filter(None, map(outline.text, matches)), "")
