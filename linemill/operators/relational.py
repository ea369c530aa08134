"""Selection, projection, flattening and union operators. None of them requires a shuffle."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linemill.functions.dates import DateOrder, parse_date, weekday_label
from linemill.functions.strings import split_tokens


def select_project(
    df: DataFrame, predicate: Column | str, cols: Sequence[str]
) -> DataFrame:
    """Filter rows by ``predicate`` and select ``cols``, keeping duplicates."""
    return df.filter(predicate).select(*cols)


def explode_list(df: DataFrame, col: str, sep: str, item: str = "item") -> DataFrame:
    """Explode a delimited list into one row per non-empty item, with a 1-based ``item_no``.

    The item column replaces the list column. Duplicates are kept and whitespace is not trimmed.
    """
    other_cols = [name for name in df.columns if name != col]
    items_df = df.select(
        *other_cols, F.posexplode(split_tokens(F.col(col), sep)).alias("item_no", item)
    )
    return items_df.withColumn("item_no", F.col("item_no") + 1)


def with_weekday(df: DataFrame, date_col: str, order: DateOrder = "mdy") -> DataFrame:
    """Add a ``weekday`` column from a date string. It is empty if the date cannot be parsed."""
    return df.withColumn("weekday", weekday_label(parse_date(F.col(date_col), order)))


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    if not dfs:
        raise ValueError("union_all needs at least one DataFrame")
    return reduce(lambda acc, df: acc.unionByName(df), dfs)
