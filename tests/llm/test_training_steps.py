"""Test written training batches against their source sequences."""

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from linemill.llm.subwords import load_tokenizer
from linemill.llm.tiered_packing import pack_tiers
from linemill.llm.tiers import TierConfig
from linemill.llm.training_steps import TrainingConfig, write_batches
from linemill.plans.lineage import checkpoint
from tests.llm.support import (
    corpus,
    random_sentence,
    vocabulary,
    with_conflicting_columns,
)

TRAINING = TrainingConfig(n_ranks=3, rank_tokens=64, warm_up_steps=4, pad_id=70_001)


@pytest.fixture(scope="module")
def sequences(spark):
    rng, words = random.Random(0), vocabulary(0, 200)
    texts = [
        random_sentence(rng, words, 1 + int(rng.expovariate(0.4))) for _ in range(1500)
    ]
    documents = corpus(spark, [*texts, None, "", " a" * 500]).coalesce(2)
    return checkpoint(
        pack_tiers(documents, load_tokenizer(), 0, TierConfig((8, 16, 32), min_cut=4))
    )


@pytest.fixture(scope="module")
def batches(sequences, tmp_path_factory):
    input_df = with_conflicting_columns(sequences, "position", "rank", "step", "rows")
    batches_df = write_batches(
        input_df, f"{tmp_path_factory.mktemp('steps')}/batches", TRAINING
    )
    return sorted(batches_df.collect())


def test_batches_contain_each_sequence_once_with_padding_and_boundaries(
    sequences, batches
):
    remaining = {row.sequence_id: row for row in sequences.collect()}
    assert any(row.n_tokens < row.capacity for row in remaining.values())
    for batch in batches:
        batch_rows, token_ids, boundaries = (
            [remaining.pop(seq_id) for seq_id in batch.sequence_ids],
            [],
            set(),
        )
        for row in batch_rows:
            boundaries |= {len(token_ids) + piece.offset for piece in row.pieces} | {
                len(token_ids) + row.n_tokens
            }
            token_ids += np.frombuffer(row.input_ids, "<u4").tolist()
            token_ids += [TRAINING.pad_id] * (batch.capacity - row.n_tokens)
        assert np.frombuffer(b"".join(batch.input_ids), "<u4").tolist() == token_ids
        assert batch.cu_seqlens == sorted({*boundaries, len(token_ids)})
        assert batch.n_tokens == [row.n_tokens for row in batch_rows]
        assert {row.capacity for row in batch_rows} == {batch.capacity}
        assert len(token_ids) <= TRAINING.rank_tokens
    assert not remaining


def test_steps_warm_up_on_short_sequences_then_shuffle_and_weight_tokens_equally(
    batches,
):
    steps = defaultdict(list)
    for batch in batches:
        steps[batch.position].append(batch)
    assert list(steps) == list(range(len(steps)))
    for step in steps.values():
        assert len({batch.capacity for batch in step}) == 1
        assert [batch.rank for batch in step] == list(range(len(step)))
        total_weight = sum(batch.loss_scale * sum(batch.n_tokens) for batch in step)
        assert total_weight == pytest.approx(TRAINING.n_ranks)
    capacities = [step[0].capacity for step in steps.values()]
    n_warm_up = TRAINING.warm_up_steps
    assert (
        capacities[:n_warm_up] == sorted(capacities)[:n_warm_up]
        and capacities[n_warm_up:] != sorted(capacities)[n_warm_up:]
    )


def test_batches_are_independent_of_partitioning(
    sequences, batches, tmp_path, as_if_large
):
    actual_df = write_batches(sequences.repartition(5), f"{tmp_path}/batches", TRAINING)
    assert sorted(actual_df.collect()) == batches


def test_empty_input_writes_empty_table_and_rerun_does_not_overwrite(
    sequences, tmp_path
):
    assert (
        write_batches(sequences.limit(0), f"{tmp_path}/batches", TRAINING).count() == 0
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_batches(sequences.limit(0), f"{tmp_path}/batches", TRAINING)
