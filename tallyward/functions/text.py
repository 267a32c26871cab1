"""Parsing and normalization of manually entered or exported text."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings that represent null in CSV files (case-sensitive).
NULL_TOKENS = ("", "NA", "N/A", "NULL", "null", "NaN", "nan", "None")

# Strings that represent true in stored tables. The last is Spark's own representation.
TRUE_TOKENS = ("1", "Yes", "True", "true")

# The code points with the Unicode White_Space property, as inclusive ranges.
_WHITE_SPACE_RANGES = [
    (0x09, 0x0D),
    (0x20, 0x20),
    (0x85, 0x85),
    (0xA0, 0xA0),
    (0x1680, 0x1680),
    (0x2000, 0x200A),
    (0x2028, 0x2029),
    (0x202F, 0x202F),
    (0x205F, 0x205F),
    (0x3000, 0x3000),
]
WHITE_SPACE = "".join(
    chr(c) for low, high in _WHITE_SPACE_RANGES for c in range(low, high + 1)
)


def column_named(name: str) -> Column:
    """Reference a column by its exact name, quoting it so that dots and backticks are literal."""
    return F.col("`" + name.replace("`", "``") + "`")


def replace_null_tokens(columns: Mapping[str, Column]) -> dict[str, Column]:
    """Replace ``NULL_TOKENS`` values with null in each of the given string columns."""
    null_tokens = F.lit(list(NULL_TOKENS))
    return {
        name: F.when(~F.array_contains(null_tokens, column), column)
        for name, column in columns.items()
    }


def strip_to_null(text: Column) -> Column:
    """Trim leading and trailing whitespace, returning null if the result is empty."""
    whitespace = F.lit(WHITE_SPACE)
    # Trimming by a set of characters is slow, and few values need it.
    is_padded = whitespace.contains(text.substr(1, 1)) | whitespace.contains(
        text.substr(-1, 1)
    )
    return F.when(is_padded, F.nullif(F.btrim(text, whitespace), F.lit(""))).otherwise(
        text
    )


def to_flag(value: Column) -> Column:
    """Convert to boolean: true if the string form is in ``TRUE_TOKENS``. Null stays null."""
    return value.cast("string").isin(*TRUE_TOKENS)


def flag_label(flag: Column, if_true: str = "Yes", if_false: str = "No") -> Column:
    """Map a boolean to a text label. Null stays null."""
    return F.when(flag, if_true).when(~flag, if_false)
