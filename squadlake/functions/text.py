"""Name normalisation, so that spelling variants compare equal."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def normalise_name(name: Column | str) -> Column:
    """Strip accents, convert to lower case, and collapse and trim spaces."""
    name = F.col(name) if isinstance(name, str) else name
    # ASCII names have nothing to decompose, so they are not sent to the Python UDF.
    non_ascii_name = F.when(F.octet_length(name) > F.length(name), name)
    decomposed = F.coalesce(
        F.arrow_udf(_decompose_unicode, StringType())(non_ascii_name), name
    )
    unaccented = F.lower(F.regexp_replace(decomposed, r"\p{M}", ""))
    return F.trim(F.regexp_replace(unaccented, " +", " "))


def _decompose_unicode(names: pa.Array) -> pa.Array:
    """Apply Unicode canonical decomposition (NFD), which has no built-in Spark function."""
    return pc.utf8_normalize(names, form="NFD")
