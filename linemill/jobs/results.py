"""Helpers for writing job results as text, either overwriting or creating the output directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from linemill.operators.ordering import Order, sort_by_key
from linemill.plans.lineage import checkpoint
from linemill.plans.sizing import get_num_partitions
from linemill.sources.filesystem import require_absent, require_no_overlap
from linemill.sources.sinks import write_formatted, write_key_values
from linemill.sources.text import Source, get_source_paths


def overwrite_result(
    result: DataFrame,
    output: str,
    sources: Sequence[Source],
    key: str,
    value: str,
    order: Order,
) -> DataFrame:
    """Overwrite the output with sorted ``key<TAB>value`` lines and return the result.

    The result is materialized first, so a failure on bad input leaves the previous output intact.
    """
    validate_output_path(result.sparkSession, output, *sources)
    result = checkpoint(result)
    # If Spark has coalesced the result into one partition, it can be sorted without a shuffle.
    is_multi_partition = get_num_partitions(result) > 1
    sorted_df = (
        sort_by_key(result, order)
        if is_multi_partition
        else result.sortWithinPartitions(*order)
    )
    write_key_values(sorted_df, output, key, value)
    return result


def write_new_result(result: DataFrame, output: str, template: str) -> DataFrame:
    """Write templated lines to a directory that must not already exist and return the result."""
    require_absent(result.sparkSession, output)
    result = checkpoint(result)
    write_formatted(result, output, template)
    return result


def validate_output_path(spark: SparkSession, output: str, *sources: Source) -> None:
    """Raise an error if the output directory is, or contains, one of the job's inputs."""
    require_no_overlap(spark, output, get_source_paths(*sources))
