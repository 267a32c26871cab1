"""Column profiles and control totals for validating loaded and written data."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType

from tallyward import schemas
from tallyward.functions import measures as M
from tallyward.functions.text import column_named
from tallyward.operators.cleaning import nan_to_null
from tallyward.operators.totals import union_all

Statistics = Callable[[Column, DataType], dict[str, Column]]


def describe_columns(
    tables: Mapping[str, DataFrame], table_name_col: str, stats_fn: Statistics
) -> DataFrame:
    """Return one row of statistics per table and column, aggregating each table only once.

    The table name is stored in ``table_name_col``. Empty tables still yield one row per column.
    """

    def describe_table(name: str, df: DataFrame) -> DataFrame:
        column_stats = [
            F.struct(
                *M.alias_columns(**stats_fn(column_named(field.name), field.dataType))
            )
            for field in df.schema
        ]
        return (
            df.agg(*M.alias_columns(row_count=M.rows(), cells=F.array(*column_stats)))
            .select("row_count", F.posexplode("cells").alias("position", "cell"))
            .select(
                F.lit(name).alias(table_name_col),
                F.get(F.lit(df.columns), "position").alias("column_name"),
                (F.col("position") + 1).alias("ordinal"),
                "row_count",
                "cell.*",
            )
        )

    return union_all(describe_table(name, df) for name, df in tables.items())


def table_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each column's position, data type, row count and null count. NaN counts as null."""

    def build_stats(column: Column, dtype: DataType) -> dict[str, Column]:
        return {
            "data_type": F.lit(dtype.simpleString()),
            "null_count": F.count_if(column.isNull()),
        }

    tables_without_nan = {name: nan_to_null(df) for name, df in tables.items()}
    return describe_columns(tables_without_nan, "table_name", build_stats).select(
        "table_name", "column_name", "ordinal", "data_type", "row_count", "null_count"
    )


def profile_loaded_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each loaded column's null count, exact distinct count and total string length."""

    def build_stats(column: Column, dtype: DataType) -> dict[str, Column]:
        total_chars = (
            M.sum_or_zero(F.length(column)) if dtype == schemas.STRING else F.lit(None)
        )
        return {
            "null_count": F.count_if(column.isNull()),
            "distinct_count": F.count_distinct(column),
            "total_chars": total_chars.cast("long"),
        }

    return describe_columns(tables, "table_name", build_stats).drop("ordinal")


def compute_control_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute each column's row count, non-null count and numeric sum for report reconciliation."""

    def build_stats(column: Column, dtype: DataType) -> dict[str, Column]:
        total = F.sum(column) if isinstance(dtype, NumericType) else F.lit(None)
        return {"filled_count": F.count(column), "total": total.cast("double")}

    return describe_columns(tables, "report_table", build_stats).drop("ordinal")


def compute_export_totals(exports: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact control totals, including string lengths to detect corruption in transit."""

    def build_stats(column: Column, dtype: DataType) -> dict[str, Column]:
        if dtype == schemas.STRING:
            total = F.sum(F.length(column))
        else:
            total = F.sum(column) if isinstance(dtype, NumericType) else F.lit(None)
        return {"filled_count": F.count(column), "total": total.cast("decimal(30,2)")}

    return describe_columns(exports, "export_name", build_stats).drop("ordinal")
