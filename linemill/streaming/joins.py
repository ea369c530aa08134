"""Stream-static joins.

Each micro-batch is written to its own folder, named by batch id. A batch retried after a restart
writes the same rows to the same folder, so no row is lost or duplicated.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemill.operators.joins import (
    fill_lookup_defaults,
    join_left,
    prepare_lookup_table,
)
from linemill.plans.sizing import fits_broadcast
from linemill.streaming.outputs import StreamJob, read_appended, write_batch


def lookup_stream(
    facts: DataFrame,
    dim: DataFrame,
    on: str,
    order_by: str,
    default: str | None,
    folder: str,
) -> StreamJob:
    """Enrich each fact with the latest row for its key in the static table ``dim``, and append it.

    ``dim`` is deduplicated and sized once. If it is too large to broadcast, each batch is salted.
    """
    lookup_df = prepare_lookup_table(dim, on, order_by)
    can_broadcast = fits_broadcast(lookup_df)

    def join_batch(batch: DataFrame, batch_id: int) -> None:
        if can_broadcast:
            joined = batch.join(F.broadcast(lookup_df), on, "left")
        else:
            joined = join_left(batch, lookup_df, on)
        write_batch(fill_lookup_defaults(joined, batch, default), folder, batch_id)

    schema = fill_lookup_defaults(
        facts.join(lookup_df, on, "left"), facts, default
    ).schema
    read_result = partial(read_appended, facts.sparkSession, folder, schema)
    return StreamJob(facts.writeStream.foreachBatch(join_batch), folder, read_result)
