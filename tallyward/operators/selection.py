"""Dashboard filters: list the available options and apply a user's selection."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.operators.totals import add_row_numbers

ALL_YEARS = "Both"
ALL_CITIES = "All Cities"


@dataclass(frozen=True)
class Selection:
    """Selected filter values. A list that is empty or contains its select-all value is ignored."""

    years: Sequence[int | str] = ()
    cities: Sequence[str] = ()
    departments: Sequence[str] = ()


def apply_filters(data: DataFrame, selection: Selection) -> DataFrame:
    """Filter the cleaned data by the selected years, cities and departments.

    On the stored table, the year filter enables partition pruning and the other two predicates
    are pushed down to the Parquet scan.
    """
    if selection.years and ALL_YEARS not in selection.years:
        data = data.filter(F.col("year").isin([int(year) for year in selection.years]))
    if selection.cities and ALL_CITIES not in selection.cities:
        data = data.filter(F.col("city").isin(*selection.cities))
    if selection.departments:
        data = data.filter(F.col("department").isin(*selection.departments))
    return data


def filter_options(data: DataFrame) -> DataFrame:
    """List the distinct years, cities and departments, each numbered in ascending order."""
    dimensions = ["year", "city", "department"]
    combinations = data.select(dimensions).distinct()
    padded_df = combinations.withColumn(
        "year", F.lpad(F.col("year").cast("string"), 4, "0")
    )
    options = padded_df.unpivot([], dimensions, "dimension", "text").dropna().distinct()
    text = F.col("text")
    option_value = F.when(
        F.col("dimension") == "year", F.ltrim(text, F.lit("0"))
    ).otherwise(text)
    return add_row_numbers(options, "dimension", "text", "sort_order").select(
        "dimension", option_value.alias("option_value"), "sort_order"
    )
