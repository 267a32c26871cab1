"""Validate and parse uploaded appointment CSV lines.

Spark's built-in CSV functions silently repair stray quotes. Malformed uploads must instead be
rejected with an actionable reason, so each line is validated with regexes before casting.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from tallyward import schemas
from tallyward.functions import measures as M
from tallyward.functions.text import replace_null_tokens
from tallyward.operators.cleaning import defect_conditions
from tallyward.operators.joins import skew_safe_join
from tallyward.sources.storage import materialize

HEADER = ",".join(schemas.RAW_COLUMNS)
LINE_KEY = ("file_name", "line_no")
QUARANTINE_COLUMNS = (*LINE_KEY, "reason", "line_text")

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_VALID_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_TYPE_PATTERNS = {
    schemas.INT: r"\A-?\d{1,9}(?:\.0)?\z",
    schemas.DOUBLE: r"\A-?\d{1,9}(?:\.\d++)?\z",
    schemas.BOOLEAN: r"(?i)\A(?:true|yes|1|false|no|0)\z",
}


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def _split_fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields, or return null if its quoting is malformed."""
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",", -1)).when(
        line.rlike(_VALID_LINE_PATTERN), F.transform(quoted_fields, _unquote)
    )


def _cast_field(field: StructField) -> Column:
    raw_value = F.col(field.name)
    normalized_value = (
        F.substring_index(raw_value, ".", 1)
        if field.dataType == schemas.INT
        else raw_value
    )
    return normalized_value.try_cast(field.dataType).alias(field.name)


def _select_with_barrier(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select columns behind an optimization barrier that prevents collapsing projections.

    Without it, Spark would duplicate the parsing expressions in downstream filters and generate
    a method too large for the JVM to compile.
    """
    return df.select(F.inline(F.array(F.struct(*columns))))


def _is_data_line() -> Column:
    return F.col("line_no") > 1


def _has_valid_header() -> Column:
    return F.count_if((F.col("line_no") == 1) & (F.col("line_text") == HEADER)) > 0


def _parse(lines_df: DataFrame) -> DataFrame:
    line = F.col("line_text")
    fields = F.col("_fields")
    field_count = F.col("_width")
    split_df = _select_with_barrier(
        lines_df, *lines_df.columns, _split_fields(line).alias("_fields")
    )

    raw_values = {
        name: F.get(fields, index) for index, name in enumerate(schemas.RAW_COLUMNS)
    }
    field_columns = M.alias_columns(
        _width=F.array_size(fields), **replace_null_tokens(raw_values)
    )
    fields_df = _select_with_barrier(split_df, *lines_df.columns, *field_columns)

    reason = (
        F.when(line.isNull(), "missing_text")
        .when(field_count.isNull(), "broken_quotes")
        .when(field_count != len(raw_values), "wrong_field_count")
    )
    for field in schemas.CLINIC_RAW:
        if field.dataType in _TYPE_PATTERNS:
            is_valid = F.col(field.name).rlike(_TYPE_PATTERNS[field.dataType])
            reason = reason.when(~is_valid, f"bad_{field.name}")
    typed_columns = [
        _cast_field(f) if f.dataType in _TYPE_PATTERNS else f.name
        for f in schemas.CLINIC_RAW
    ]
    return _select_with_barrier(
        fields_df, *lines_df.columns, *typed_columns, reason.alias("reason")
    )


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Skip each file's header line, then add the 16 typed columns and a rejection ``reason``.

    The reason is null for valid lines. Parsing is stateless, so it supports streaming DataFrames.
    """
    return _parse(lines_df.filter(_is_data_line()))


def validate_uploads(lines_df: DataFrame) -> DataFrame:
    """Apply :func:`parse_lines` and also reject all lines of files without a valid header."""
    header_checks_df = lines_df.groupBy("file_name").agg(
        _has_valid_header().alias("header_ok")
    )
    invalid_files_df = materialize(header_checks_df.filter(~F.col("header_ok")))
    parsed_df = parse_lines(
        skew_safe_join(lines_df, invalid_files_df, "file_name", "left")
    )
    reason = F.when(~F.col("header_ok"), "bad_header").otherwise(F.col("reason"))
    return parsed_df.withColumn("reason", reason).drop("header_ok")


def summarize_file_quality(lines_df: DataFrame) -> DataFrame:
    """Return header validity, line counts and defect counts among accepted lines for each file.

    To avoid a join, lines are counted as if the header were valid, then zeroed if it is not.
    """
    is_valid_line = _is_data_line() & F.col("reason").isNull()
    flagged_df = _parse(lines_df).withColumn("is_good", is_valid_line)

    def count_accepted(condition: Column) -> Column:
        return F.when(
            _has_valid_header(), F.count_if(F.col("is_good") & condition)
        ).otherwise(0)

    data_lines = F.count_if(_is_data_line())
    accepted_lines = count_accepted(F.lit(True))
    return flagged_df.groupBy("file_name").agg(
        *M.alias_columns(
            header_ok=_has_valid_header(),
            data_lines=data_lines,
            accepted_lines=accepted_lines,
            rejected_lines=data_lines - accepted_lines,
            **{
                name: count_accepted(condition)
                for name, condition in defect_conditions().items()
            },
        )
    )
