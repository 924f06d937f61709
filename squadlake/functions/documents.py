"""Column expressions for extracting fields from squad documents and validating their structure.

Documents are passed as variant columns, which are null if the source text was not valid JSON.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from squadlake.functions import dates, variants

INGESTION_METADATA_KEY = "_ingestion_metadata"
SQUAD_PATH = "response.list.squad"
# Matches the JSON escape of one complete non-ASCII character: a surrogate pair or a single code unit.
_NON_ASCII_ESCAPE_PATTERN = r"\\u(?i:d[89ab]\p{XDigit}{2}\\ud[c-f]\p{XDigit}{2}|(?!00[0-7]|d[89a-f]|fff[ef])\p{XDigit}{4})"


def extract_squad(document: Column, data_type: str) -> Column:
    """Extract the squad as ``data_type``. Only the parts that cannot be cast become null."""
    return F.try_variant_get(document, f"$.{SQUAD_PATH}", data_type)


def group_count(document: Column) -> Column:
    """Return the number of groups in the squad, or null if the squad is not an array."""
    return F.array_size(extract_squad(document, "array<struct<>>"))


def member_count(document: Column) -> Column:
    """Return the total length of all ``members`` arrays, regardless of element type."""
    return total_members(
        extract_squad(document, "array<struct<members: array<struct<>>>>")
    )


def total_members(squad: Column) -> Column:
    """Count members like `member_count`, for a squad already parsed into an array of structs."""
    sizes = F.transform(
        squad, lambda group: F.zeroifnull(F.array_size(group["members"]))
    )
    return F.zeroifnull(F.aggregate(sizes, F.lit(0), lambda total, size: total + size))


def first_group_size(document: Column) -> Column:
    return F.zeroifnull(variants.array_length(_get_first_group_members(document)))


def get_validation_error(document: Column) -> Column:
    """Return the error code from a basic structural check, or null if the document is valid.

    Only the first group is validated. Its ``members`` field is optional, but must be an array
    if present.
    """
    first_group = F.try_variant_get(document, f"$.{SQUAD_PATH}[0]", "struct<>")
    members = _get_first_group_members(document)
    empty_squad_error = F.when(
        extract_squad(document, "variant").isNull(), "missing_path"
    ).otherwise("no_groups")
    return (
        F.when(document.isNull(), "malformed_json")
        .when(F.zeroifnull(group_count(document)) == 0, empty_squad_error)
        .when(first_group.isNull(), "bad_first_group")
        .when(
            members.isNotNull() & variants.array_length(members).isNull(), "bad_members"
        )
    )


def is_valid(document: Column) -> Column:
    return get_validation_error(document).isNull()


def status(document: Column) -> Column:
    """Return the status reported by the source API. It is informational only."""
    return variants.strict_string(variants.get_path(document, "$.status"))


def has_ingestion_metadata(document: Column) -> Column:
    return variants.get_path(document, f"$.{INGESTION_METADATA_KEY}").isNotNull()


def extract_ingestion_metadata(document: Column) -> Column:
    """Extract the ingestion metadata as a struct. Missing or wrongly typed fields are null."""

    def get_field(name: str) -> Column:
        return variants.get_path(document, f"$.{INGESTION_METADATA_KEY}.{name}")

    return F.struct(
        variants.strict_string(get_field("ingested_at")).alias("ingested_at"),
        variants.strict_string(get_field("source")).alias("source"),
        variants.strict_integer(get_field("team_id")).alias("team_id"),
    )


def build_ingestion_metadata(
    fetched_at: Column, source: Column, team_id: Column
) -> Column:
    return F.struct(
        dates.format_iso_timestamp(fetched_at).alias("ingested_at"),
        source.alias("source"),
        team_id.alias("team_id"),
    )


def add_ingestion_metadata(
    text: Column, has_metadata: Column, metadata: Column
) -> Column:
    """Return the JSON object ``text`` on one line, adding ``metadata`` unless ``has_metadata``.

    Non-ASCII characters are unescaped. The rest of the text is preserved verbatim.
    """
    line = to_single_line(
        F.when(text.contains("\\u"), _unescape_non_ascii(text)).otherwise(text)
    )
    after_brace = F.ltrim(line, F.lit("{ \t"))
    has_keys = text.contains('"')
    separator = F.when(has_keys, ",").otherwise("")
    line_with_metadata = F.concat(
        F.lit(f'{{"{INGESTION_METADATA_KEY}":'),
        F.to_json(metadata),
        separator,
        after_brace,
    )
    return F.when(has_metadata, line).otherwise(line_with_metadata)


def to_single_line(text: Column) -> Column:
    """Replace line breaks with tabs, which JSON allows in exactly the same positions."""
    return F.replace(
        F.replace(text, F.lit("\r"), F.lit("\t")), F.lit("\n"), F.lit("\t")
    )


def _unescape_non_ascii(text: Column) -> Column:
    def unescape_token(token: Column) -> Column:
        character = F.decode(F.unhex(F.replace(token, F.lit("\\u"))), "UTF-16BE")
        return F.when(
            token.rlike(rf"\A{_NON_ASCII_ESCAPE_PATTERN}"), character
        ).otherwise(token)

    tokens = F.regexp_extract_all(
        text, F.lit(rf"[^\\]+|{_NON_ASCII_ESCAPE_PATTERN}|\\."), 0
    )
    return F.array_join(F.transform(tokens, unescape_token), "")


def _get_first_group_members(document: Column) -> Column:
    return variants.get_path(document, f"$.{SQUAD_PATH}[0].members")
