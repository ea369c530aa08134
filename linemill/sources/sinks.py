"""Text and Parquet sinks. Sort order is preserved when the files are read in name order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemill.functions.rows import position_in_partition
from linemill.functions.strings import BYTE_ORDER_MARK, render


def write_key_values(
    df: DataFrame, path: str, key_template: str, value_template: str
) -> None:
    """Write ``key<TAB>value`` lines, overwriting any existing output at ``path``.

    Both templates reference columns by name, for example ``"{row_id},{col_id}"``.
    """
    df.select(render(f"{key_template}\t{value_template}")).write.mode("overwrite").text(
        path
    )


def write_formatted(df: DataFrame, path: str, template: str) -> None:
    """Write one line per row using a template such as ``"{word} {n}"``; fail if ``path`` exists."""
    df.select(render(template)).write.mode("errorifexists").text(path)


def export_lines(lines: DataFrame, path: str) -> None:
    """Write the non-null lines to a new text directory so that they round-trip unchanged."""
    line = F.col("line")
    # Readers strip one byte order mark (BOM) per file, so prepend another if the data starts with one.
    needs_extra_bom = (position_in_partition() == 0) & line.startswith(BYTE_ORDER_MARK)
    text = F.when(needs_extra_bom, F.concat(F.lit(BYTE_ORDER_MARK), line)).otherwise(
        line
    )
    lines.filter(line.isNotNull()).select(text).write.text(path)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write Parquet, overwriting any existing output at ``path``, and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
