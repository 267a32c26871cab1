"""Read and write UTF-8 CSV with a header row and doubled-quote escaping, as Excel and BI tools use."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DecimalType,
    FractionalType,
    IntegralType,
    StructField,
    StructType,
)

from tallyward import schemas
from tallyward.functions.text import column_named, replace_null_tokens
from tallyward.sources import storage
from tallyward.sources.tables import (
    create_overwrite_writer,
    require_columns,
    require_complete,
)

# Multiline CSV files are not splittable, so cap the file size to bound each read task.
ROWS_PER_FILE = 500_000

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    # The default is NUL, which makes the parser drop NUL characters next to a quote. Use U+FFFF
    # instead because it is a reserved Unicode noncharacter.
    "charToEscapeQuoteEscaping": chr(0xFFFF),
}

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d?-\d\d?"
_TYPE_PATTERNS = {
    schemas.BOOLEAN: r"(?i:true|false|yes|no|1|0)",
    schemas.DATE: _DATE_PATTERN,
    schemas.TIMESTAMP: _DATE_PATTERN
    + r"[T ]\d\d:\d\d(:\d\d(\.\d{1,6})?)?(Z|[+-]\d\d:\d\d)?",
}


def write_csv(frame: DataFrame, path: str) -> DataFrame:
    """Overwrite the CSV dataset at ``path`` and return the rows read back. Whitespace is preserved."""
    writer = create_overwrite_writer(frame, path).options(
        **_CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE
    )
    writer.csv(path, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    return read_export(frame.sparkSession, path, frame.schema)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    header_aliases: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read CSV from an external system with an explicit schema, matching columns by name.

    A missing file or column raises immediately. A value that is invalid for its type fails the
    action that reads it, with the column name and value in the error message.
    """
    storage.require_input(spark, path, "CSV input")
    headers = _create_reader(spark).csv(path).columns
    aliases = header_aliases or {}
    header_by_column = {aliases.get(header, header): header for header in headers}
    require_columns(header_by_column, schema.names, f"CSV input {path}")

    raw_df = _create_reader(spark).csv(
        path, schemas.schema(**dict.fromkeys(headers, schemas.STRING))
    )
    source_columns = {
        name: column_named(header_by_column[name]) for name in schema.names
    }
    normalized_df = raw_df.withColumns(replace_null_tokens(source_columns))
    return normalized_df.select(
        [_cast_field(field).alias(field.name) for field in schema]
    )


def read_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a dataset written by :func:`write_csv`. Only empty strings are treated as null."""
    require_complete(spark, path)
    df = _create_reader(spark).schema(schema).csv(path)
    string_columns = [
        field.name for field in schema if field.dataType == schemas.STRING
    ]
    return df.withColumns(
        {name: F.nullif(column_named(name), F.lit("")) for name in string_columns}
    )


def _create_reader(spark: SparkSession):
    return spark.read.options(
        **_CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )


def _get_type_pattern(dtype: DataType) -> str:
    """Return the regex for valid values of a type.

    Spark's cast alone would silently round, trim or fill in missing parts of a value.
    """
    if isinstance(dtype, IntegralType):
        # Tools that store nullable integer columns as floats write values such as "34.0".
        return r"[+-]?\d+(\.0+)?"
    if isinstance(dtype, DecimalType):
        return rf"[+-]?(?=\.?\d)\d*(\.\d{{0,{dtype.scale}}}0*)?"
    if isinstance(dtype, FractionalType):
        return r"[+-]?((\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|Infinity)"
    return _TYPE_PATTERNS[dtype]


def _cast_field(field: StructField) -> Column:
    raw_value = column_named(field.name)
    if field.dataType == schemas.STRING:
        return raw_value
    is_integral = isinstance(field.dataType, IntegralType)
    cast_value = (
        F.substring_index(raw_value, ".", 1) if is_integral else raw_value
    ).try_cast(field.dataType)
    valid_value = F.when(
        raw_value.rlike(rf"\A(?:{_get_type_pattern(field.dataType)})\z"), cast_value
    )
    error_prefix = (
        f"Column {field.name} must be {field.dataType.simpleString()} but holds: "
    )
    error_expr = F.raise_error(F.concat(F.lit(error_prefix), raw_value))
    return F.when(raw_value.isNotNull(), F.coalesce(valid_value, error_expr))
