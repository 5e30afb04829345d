"""Text cleaning expressions."""

from __future__ import annotations

import sys

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Every character that Python's str.isspace() accepts (tab, newline, no-break
# space, the Unicode space separators, ...), built by rule so that trimming
# matches Python's str.strip() exactly.
UNICODE_WHITESPACE = "".join(chr(c) for c in range(sys.maxunicode + 1) if chr(c).isspace())


def strip_whitespace(col: Column | str) -> Column:
    """Remove leading and trailing Unicode white space."""
    col = F.col(col) if isinstance(col, str) else col
    return F.btrim(col, F.lit(UNICODE_WHITESPACE))


def blank_to_null(col: Column | str) -> Column:
    """Strip white space and turn the empty result into NULL."""
    return F.nullif(strip_whitespace(col), F.lit(""))


def clean_string_columns(df: DataFrame, exclude: tuple[str, ...] = ()) -> DataFrame:
    """Apply ``blank_to_null`` to every string column except ``exclude``."""
    return df.select(
        *[
            blank_to_null(f.name).alias(f.name)
            if isinstance(f.dataType, StringType) and f.name not in exclude
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def capitalize(col: Column) -> Column:
    """First character upper case, the rest lower case (Python's str.capitalize)."""
    return F.concat(F.upper(col.substr(1, 1)), F.lower(col.substr(F.lit(2), F.length(col))))
