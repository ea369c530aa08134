"""Round-trip audit of formatted conversations, to verify that nothing was lost or injected."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linemill.llm.batches import SLICE_ROWS
from linemill.llm.chat import ChatTemplate

AUDIT_SCHEMA = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
    "formatted_chars bigint, n_tokens bigint, loss_tokens bigint"
)
PART_SCHEMA = f"{AUDIT_SCHEMA}, part bigint, turns binary, loss binary"
SUM_COLUMNS = ("n_turns", "loss_chars", "formatted_chars", "n_tokens", "loss_tokens")
DIGEST_FIELDS = ("turns", "loss")


def audit_conversations(
    formatted_df: DataFrame, template: ChatTemplate, encoding: tiktoken.Encoding
) -> DataFrame:
    """Return one ``AUDIT_SCHEMA`` row per conversation in the ``format_conversations`` output.

    ``turns_sha256`` hashes the newline-terminated role and text of each turn parsed from the
    formatted text. ``loss_chars`` and ``loss_sha256`` are the length and hash of the decoded,
    unescaped tokens selected by the loss mask. Text is shuffled only for multi-part conversations,
    and is hashed incrementally.
    """
    encoding_bc = formatted_df.sparkSession.sparkContext.broadcast(encoding)
    part_schema, schema = (
        to_arrow_schema(StructType.fromDDL(ddl)) for ddl in (PART_SCHEMA, AUDIT_SCHEMA)
    )

    def audit_parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = (
                _audit_row(row, template, encoding_bc.value)
                for row in batch.to_struct_array()
            )
            yield pa.RecordBatch.from_pylist(list(rows), part_schema)

    def merge_parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        audits = (
            _merge_part_audits(parts)
            for _, parts in groupby(rows, lambda row: row["conv_id"])
        )
        while chunk := list(islice(audits, SLICE_ROWS)):
            yield pa.RecordBatch.from_pylist(chunk, schema)

    parts = formatted_df.mapInArrow(audit_parts, PART_SCHEMA)
    sorted_parts = parts.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return sorted_parts.mapInArrow(merge_parts, AUDIT_SCHEMA)


def _audit_row(
    row: pa.StructScalar, template: ChatTemplate, encoding: tiktoken.Encoding
) -> dict:
    text = row["text"].as_py()
    ids = row["input_ids"].values
    turns = template.parse(text)
    loss_ids = ids.filter(row["loss_mask"].values).to_numpy().tolist()
    loss_text = template.unescape(encoding.decode(loss_ids))
    part = {
        "conv_id": row["conv_id"].as_py(),
        "part": row["part"].as_py(),
        "n_turns": len(turns),
        "turns": "".join(f"{role}\n{content}\n" for role, content in turns).encode(),
        "loss_chars": len(loss_text),
        "loss": loss_text.encode(),
        "formatted_chars": len(text),
        "n_tokens": len(ids),
        "loss_tokens": len(loss_ids),
    }
    return _merge_part_audits([part]) if part["part"] is None else part


def _merge_part_audits(parts: Iterable[dict]) -> dict:
    """Merge a conversation's ordered part audits. An already merged audit is returned unchanged."""
    totals, digests = dict.fromkeys(SUM_COLUMNS, 0), {
        name: hashlib.sha256() for name in DIGEST_FIELDS
    }
    for part in parts:
        if part.get("turns_sha256"):
            return part
        totals = {name: totals[name] + part[name] for name in SUM_COLUMNS} | {
            "conv_id": part["conv_id"]
        }
        for name, digest in digests.items():
            digest.update(part[name])
    return totals | {
        f"{name}_sha256": digest.hexdigest() for name, digest in digests.items()
    }
