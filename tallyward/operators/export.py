"""Format tables for export to business intelligence (BI) tools."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructField, StructType

from tallyward import schemas
from tallyward.errors import SchemaError
from tallyward.functions.text import column_named, flag_label, strip_to_null

_TEXT_CONVERTERS = {
    schemas.DATE: lambda date: date.cast("string"),
    schemas.BOOLEAN: flag_label,
    schemas.STRING: strip_to_null,
}


def _sanitize_column_name(name: str) -> str:
    return re.sub(r"[^A-Za-z0-9_]", "_", name)


def export_schema(schema: StructType) -> StructType:
    """Return the output schema of :func:`bi_flat_export` for the given input schema."""
    return schemas.schema(
        **{
            _sanitize_column_name(field.name): (
                schemas.STRING if field.dataType in _TEXT_CONVERTERS else field.dataType
            )
            for field in schema
        }
    )


def bi_flat_export(df: DataFrame) -> DataFrame:
    """Sanitize column names, format dates as ISO strings and booleans as Yes/No, and trim strings.

    Nulls and numeric values are unchanged.
    """
    if len({_sanitize_column_name(name).lower() for name in df.columns}) < len(
        df.columns
    ):
        raise SchemaError(f"Column names would collide in the export: {df.columns}")

    def format_column(field: StructField) -> Column:
        column = column_named(field.name)
        converter = _TEXT_CONVERTERS.get(field.dataType)
        return (converter(column) if converter else column).alias(
            _sanitize_column_name(field.name)
        )

    return df.select([format_column(field) for field in df.schema])
