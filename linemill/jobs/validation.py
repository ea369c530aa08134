"""Validate input files before running a job on them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemill.sources.layouts import RecordLayout
from linemill.sources.records import classify_lines


def build_validation_report(lines: DataFrame, layout: RecordLayout) -> DataFrame:
    """Count each file's valid, short (dropped) and bad (fatal in strict mode) lines."""
    status = F.col("status")
    return (
        classify_lines(lines, layout)
        .groupBy("file_name")
        .agg(
            F.count("*").alias("n_lines"),
            *(
                F.count_if(status == kind).alias(f"n_{kind}")
                for kind in ("valid", "short", "bad")
            ),
            F.min(F.when(status == "bad", F.col("line_id"))).alias("first_bad_line_id"),
        )
    )
