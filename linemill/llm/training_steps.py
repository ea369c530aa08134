"""Per-rank training batches built from tiered sequences, in step order.

Steps are planned on sequence metadata alone. Token ids are joined in last and grouped by step and
rank, so a group never holds more than one rank's batch.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linemill.llm.scratch import ScratchStorage
from linemill.llm.subwords import TOKEN_ID_DTYPE
from linemill.llm.tiered_packing import balance_steps
from linemill.operators.ordering import with_row_number

STEP_KEYS = ["capacity", "step"]


@dataclass(frozen=True)
class TrainingConfig:
    """Batch size, step order and padding settings for distributed training.

    Each of the ``n_ranks`` ranks gets ``rank_tokens`` per step, or one sequence if that is longer.
    The first ``warm_up_steps`` use the shortest context sizes. After that, all sizes are
    interleaved in a random order determined by ``seed``. Sequences are padded with ``pad_id``.
    """

    n_ranks: int
    rank_tokens: int
    warm_up_steps: int = 0
    pad_id: int = 0
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(self.n_ranks, self.rank_tokens) < 1
            or min(self.warm_up_steps, self.pad_id) < 0
        ):
            raise ValueError(
                "need a rank, a token for it, and no negative warm_up_steps or pad_id"
            )


def write_batches(
    sequences: DataFrame, output_dir: str, config: TrainingConfig
) -> DataFrame:
    """Batch the output of ``pack_tiers``, write it to a new Parquet directory, and read it back.

    There is one row per zero-based step ``position`` and ``rank``, and files are range-partitioned
    in that order. ``input_ids`` holds the batch's sequences, each padded to ``capacity`` ids.
    ``cu_seqlens`` gives the attention boundaries in their concatenation, with padding as its own
    segment. ``n_tokens`` holds each sequence's unpadded length. Multiplying a rank's summed loss by
    ``loss_scale`` weights all tokens in the step equally when averaging across ranks.

    Every sequence appears in exactly one batch. In the last step of a context size, a rank may have
    no row. The input is evaluated once, other columns are ignored, and empty input gives an empty
    table.
    """
    spark = sequences.sparkSession
    with ScratchStorage(spark) as scratch:
        columns = ["sequence_id", "capacity", "n_tokens", "pieces", "input_ids"]
        sequences = scratch.save(sequences.select(columns))
        schedule_df = balance_steps(sequences, config.n_ranks, config.rank_tokens)
        schedule_df = scratch.save(
            schedule_df.select("sequence_id", "n_tokens", "rank", *STEP_KEYS)
        )
        assignments_df = schedule_df.join(
            _order_steps(schedule_df, config, scratch), STEP_KEYS
        )
        assignments_df = assignments_df.select(
            "sequence_id", "position", "rank", "loss_scale"
        )
        assigned_df = sequences.join(assignments_df, "sequence_id").repartitionByRange(
            "position", "rank"
        )
        batches_df = _collect_batches(assigned_df, config.pad_id).sortWithinPartitions(
            "position", "rank"
        )
        batches_df.write.parquet(output_dir)
    return spark.read.schema(batches_df.schema).parquet(output_dir)


def _order_steps(
    schedule_df: DataFrame, config: TrainingConfig, scratch: ScratchStorage
) -> DataFrame:
    """Compute the ``position`` and ``loss_scale`` of each step."""
    loss_scale = (config.n_ranks / F.sum("n_tokens")).alias("loss_scale")
    steps_df = scratch.save(schedule_df.groupBy(STEP_KEYS).agg(loss_scale))
    random_order = [F.xxhash64(*STEP_KEYS, F.lit(config.seed)), *STEP_KEYS]
    by_size_df = scratch.save(
        with_row_number(steps_df, ["capacity", *random_order], [], "by_size")
    )
    warm_up_order = F.least("by_size", F.lit(config.warm_up_steps + 1))
    ordered_df = with_row_number(
        by_size_df, [warm_up_order, *random_order], [], "position"
    )
    return ordered_df.select(
        *STEP_KEYS, (F.col("position") - 1).alias("position"), "loss_scale"
    )


def _collect_batches(assigned_df: DataFrame, pad_id: int) -> DataFrame:
    capacity = F.col("capacity").cast("bigint")
    pad_bytes = np.array(pad_id, TOKEN_ID_DTYPE).tobytes()

    def segment_starts(row: Column, index: Column) -> Column:
        starts = F.array_append(row["offsets"], row["n_tokens"].cast("bigint"))
        return F.transform(starts, lambda start: index * capacity + start)

    padded_ids = F.rpad(
        "input_ids", (capacity * TOKEN_ID_DTYPE.itemsize).cast("int"), F.lit(pad_bytes)
    )
    offsets = F.col("pieces.offset").alias("offsets")
    row = F.struct("sequence_id", "n_tokens", offsets, padded_ids.alias("input_ids"))
    by_rank = assigned_df.groupBy("position", "rank", "capacity", "loss_scale")
    starts = F.flatten(F.transform("rows", segment_starts))
    return by_rank.agg(F.sort_array(F.collect_list(row)).alias("rows")).select(
        *("position", "rank", "capacity", "loss_scale"),
        F.col("rows.sequence_id").alias("sequence_ids"),
        "rows.n_tokens",
        F.array_distinct(F.array_append(starts, F.size("rows") * capacity)).alias(
            "cu_seqlens"
        ),
        "rows.input_ids",
    )
