"""Jobs exposed as ``(spark, tables) -> DataFrame`` queries over a directory of Parquet tables.

Anything a query writes goes to a new directory under ``spark.checkpoint.dir``. Queries with exact
results have a ``..._SQL`` constant with equivalent DuckDB SQL, used as an independent test oracle.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from linemill.queries import (
    corpus,
    files,
    matrices,
    movies,
    points,
    products,
    staff,
    trips,
    videos,
)
from linemill.sources.filesystem import require_absent

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return the public functions of this package's query modules, keyed by name."""
    return {
        name: member
        for module in (
            files,
            movies,
            trips,
            videos,
            staff,
            products,
            corpus,
            matrices,
            points,
        )
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def run_query(spark: SparkSession, name: str, tables: str, output: str) -> None:
    """Run the named query on a directory of Parquet tables and write to a new Parquet directory."""
    queries = all_queries()
    if name not in queries:
        raise ValueError(
            f"unknown query {name!r}; choose from {', '.join(sorted(queries))}"
        )
    require_absent(spark, output)
    queries[name](spark, tables).write.parquet(output)
