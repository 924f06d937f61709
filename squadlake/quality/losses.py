"""Reports on data loss between source documents and Silver."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from squadlake import schemas
from squadlake.functions import documents, variants
from squadlake.operators import members
from squadlake.operators.parsing import parse_json_objects


def reconcile_layer_counts(docs: DataFrame) -> DataFrame:
    """Count documents, groups and members per team, including members kept and dropped by Silver."""
    with_team = docs.withColumn(
        "team_id", F.col(documents.INGESTION_METADATA_KEY)["team_id"]
    )
    # Keeping empty arrays gives each document and group at least one row, so one scan counts all levels.
    member_rows = members.extract_typed_members(with_team, "team_id", keep_empty=True)
    is_first_in_group = F.zeroifnull("member_index") == 0
    counts = member_rows.groupBy("team_id").agg(
        F.count_if(is_first_in_group & (F.zeroifnull("group_index") == 0)).alias(
            "n_documents"
        ),
        F.count_if(is_first_in_group & F.isnotnull("group_index")).alias("n_groups"),
        F.count("member_index").alias("n_members"),
        F.count_if(members.rejection_reason().isNull()).alias("n_kept"),
    )
    return counts.withColumn("n_dropped", F.col("n_members") - F.col("n_kept"))


def find_invalid_groups(files: DataFrame) -> DataFrame:
    """Return each invalid group and whether its file passes validation of the first group."""
    document = F.col("document")
    raw_members = F.col("group.members")
    squads = parse_json_objects(files, "content").select(
        "file_id",
        documents.is_valid(document).alias("file_passes"),
        documents.extract_squad(document, "array<struct<members: variant>>").alias(
            "squad"
        ),
    )
    groups = squads.select("*", F.posexplode("squad").alias("group_index", "group"))
    member_array = raw_members.try_cast("array<struct<>>")
    problem = (
        F.when(F.isnull("group"), "not_object")
        .when(raw_members.isNull(), "members_absent")
        .when(F.is_variant_null(raw_members), "members_null")
        .when(member_array.isNull(), "members_not_array")
        .when(F.array_size(member_array) == 0, "members_empty")
        .when(F.exists(member_array, F.isnull), "member_not_object")
    )
    validated = groups.select(
        "file_id", "group_index", problem.alias("problem"), "file_passes"
    )
    return validated.where(F.isnotnull("problem"))


def count_cast_outcomes(files: DataFrame) -> DataFrame:
    """Count cast outcomes per numeric field, such as converted, truncated or unparseable values."""
    member_rows = members.explode_members(parse_json_objects(files, "content")).where(
        F.isnotnull("member")
    )
    numeric_fields = [
        F.struct(
            F.lit(path.rpartition(".")[2]).alias("field"),
            F.lit(schemas.PLAYER[name].dataType.simpleString()).alias("target"),
            F.col(path).alias("value"),
        )
        for name, path in members.PLAYER_SOURCES.items()
        if isinstance(schemas.PLAYER[name].dataType, NumericType)
    ]
    outcome = _cast_outcome(F.col("value"), F.col("target")).alias("outcome")
    unpivoted = member_rows.select(F.inline(F.array(*numeric_fields)))
    return unpivoted.groupBy("field", outcome).agg(F.count("*").alias("n_values"))


def _cast_outcome(value: Column, target_type: Column) -> Column:
    is_integer = target_type != "double"
    is_in_range = F.when(
        target_type == "int", variants.lenient_integer(value, "int").isNotNull()
    ).otherwise(variants.lenient_integer(value).isNotNull())
    return (
        F.when(value.isNull(), "absent")
        .when(F.is_variant_null(value), "null")
        .when(variants.lenient_double(value).isNull(), "unreadable")
        .when(is_integer & ~is_in_range, "out_of_range")
        .when(is_integer & variants.has_fraction(value), "truncated")
        .when(variants.is_string(value), "from_text")
        .otherwise("clean")
    )
