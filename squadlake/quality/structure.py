"""Schema discovery and drift detection for JSON documents."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from squadlake import schemas
from squadlake.functions import documents, variants
from squadlake.operators import calls
from squadlake.operators.parsing import parse_json_objects
from squadlake.workspace import pin

_LEVELS_PER_PASS = 10
_KEYS_ONLY_TYPE = "map<string, struct<>>"


def profile_json_paths(files: DataFrame) -> DataFrame:
    """Count values and files for each path and type found in the files' JSON objects.

    Each pass expands ten levels of nesting without a shuffle. Deeper documents need more passes.
    """
    pending_nodes = parse_json_objects(files, "content").select(
        "file_id",
        F.lit(None).cast("string").alias("path"),
        F.lit("object").alias("json_type"),
        F.col("document").alias("container"),
    )
    pass_results = []
    while True:
        nodes = pending_nodes.withColumn("is_new", F.lit(False))
        for _ in range(_LEVELS_PER_PASS):
            nodes = _expand_containers(nodes)
        pending_observation = Observation()
        path_counts = nodes.where("is_new").groupBy("file_id", "path", "json_type")
        path_counts = path_counts.agg(
            F.count("*").alias("n"), F.count("container").alias("n_unopened")
        )
        pass_results.append(
            pin(
                path_counts.observe(pending_observation, F.sum("n_unopened").alias("n"))
            )
        )
        if not pending_observation.get["n"]:
            break
        pending_nodes = pin(nodes.where(F.isnotnull("container")))
    return (
        reduce(DataFrame.union, pass_results)
        .groupBy("path", "json_type")
        .agg(F.sum("n").alias("n_values"), F.count_distinct("file_id").alias("n_files"))
    )


def find_unknown_keys(call_log: DataFrame) -> DataFrame:
    """Find keys in successful responses that Silver ignores, with first and last seen timestamps."""
    document = F.col("document")
    members = documents.extract_squad(
        document, f"array<struct<members: array<{_KEYS_ONLY_TYPE}>>>"
    )
    stats = documents.extract_squad(
        document, f"array<struct<members: array<struct<stats: {_KEYS_ONLY_TYPE}>>>>"
    )
    levels = {
        "top": (F.array(document.try_cast(_KEYS_ONLY_TYPE)), schemas.DOCUMENT),
        "group": (
            documents.extract_squad(document, f"array<{_KEYS_ONLY_TYPE}>"),
            schemas.GROUP,
        ),
        "member": (_concat_arrays(members["members"]), schemas.MEMBER),
        "stats": (_concat_arrays(stats["members"])["stats"], schemas.STATS),
    }
    unknown_keys_by_level = (
        F.struct(
            F.lit(level).alias("level"),
            F.array_except(
                _concat_arrays(F.transform(objects, F.map_keys)),
                F.lit(expected_schema.names),
            ).alias("keys"),
        )
        for level, (objects, expected_schema) in levels.items()
    )
    call_columns = ("request_id", "team_id", "requested_at")
    drift_df = calls.filter_successful_rows(call_log).select(
        *call_columns, F.inline(F.array(*unknown_keys_by_level))
    )
    return (
        drift_df.select(*call_columns, "level", F.explode("keys").alias("key_name"))
        .groupBy("level", "key_name")
        .agg(
            F.count_distinct("request_id").alias("n_calls"),
            F.count_distinct("team_id").alias("n_teams"),
            F.min("requested_at").alias("first_seen"),
            F.max("requested_at").alias("last_seen"),
        )
    )


def _expand_containers(nodes: DataFrame) -> DataFrame:
    """Add a row for each child of an unexpanded object or array, keeping all input rows."""
    is_object = F.col("json_type") == "object"
    parent = F.col("container")
    keys = F.map_keys(parent.try_cast(_KEYS_ONLY_TYPE))
    fields = parent.try_cast("map<string, variant>")
    children = F.when(is_object, F.map_values(fields)).otherwise(
        parent.try_cast("array<variant>")
    )
    # Index 0 is a placeholder for the parent row, so each child's index matches its key's 1-based index.
    padded_children = F.array_prepend(children, F.lit(None).cast("variant"))
    exploded = nodes.withColumns({"keys": keys, "rows": padded_children}).select(
        "*", F.posexplode_outer("rows").alias("place", "child")
    )
    child = F.col("child")
    child_path = F.when(
        is_object, F.concat_ws(".", "path", F.try_element_at("keys", "place"))
    )
    typed_nodes = exploded.select(
        "file_id",
        F.when(child.isNull(), F.col("path"))
        .otherwise(F.coalesce(child_path, F.concat("path", F.lit("[]"))))
        .alias("path"),
        F.coalesce(variants.json_type(child), "json_type").alias("json_type"),
        "child",
        (F.col("is_new") | child.isNotNull()).alias("is_new"),
    )
    container = F.when(F.col("json_type").isin("object", "array"), child)
    return typed_nodes.withColumn("container", container).drop("child")


def _concat_arrays(arrays: Column) -> Column:
    return F.flatten(F.array_compact(arrays))
