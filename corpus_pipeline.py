"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the directory containing the label and benchmark tables. Every stage except the last
preserves the columns of ``docs``, including any extra ones. Empty input produces empty output.

    spark-submit corpus_pipeline.py TABLES OUTPUT
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.llm.columns import temp_column_name
from linemill.llm.decontamination import drop_contaminated
from linemill.llm.minhash import MinHashConfig, drop_near_duplicates
from linemill.llm.packing import pack_variable_length
from linemill.llm.pii import fit_pii_model, redact_pii
from linemill.llm.pii_examples import generate_synthetic_examples
from linemill.llm.quality import filter_by_quality
from linemill.llm.queries import QUALITY_THRESHOLD, SEQUENCE_COSTS, train_quality_model
from linemill.llm.scratch import ScratchStorage
from linemill.llm.tokens import load_encoding
from linemill.plans.lineage import new_scratch_path
from linemill.session import build_session
from linemill.sources.filesystem import require_absent
from linemill.sources.tables import load_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality model, including those with null or blank text.

    Each row is scored on its own full text, so duplicate rows are either all kept or all dropped.
    """
    return filter_by_quality(
        docs, train_quality_model(spark, sf_dir), QUALITY_THRESHOLD
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents sharing 80% of their five-word shingles, keeping the smallest id.

    One row is kept per duplicate id. Rows with no words or a null id are also kept.
    """
    return drop_near_duplicates(docs, MinHashConfig(shingle_words=5, threshold=0.8))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that share a word 10-gram with a benchmark item or contain a shorter item in full.

    Rows with null or empty text are kept. Duplicate rows are either all kept or all dropped.
    """
    return drop_contaminated(docs, load_table(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with its entity type and adjust ``n_chars`` by the change in text length.

    No rows are dropped. Rows without PII, including those with null text, are unchanged.
    """
    model = fit_pii_model(generate_synthetic_examples(spark))
    if "n_chars" not in docs.columns:
        return redact_pii(docs, model)
    old_length_col = temp_column_name()
    redacted = redact_pii(docs.withColumn(old_length_col, F.length("text")), model)
    length_delta = F.coalesce(F.length("text") - F.col(old_length_col), F.lit(0))
    return redacted.withColumn("n_chars", F.col("n_chars") + length_delta).drop(
        old_length_col
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's tokens into variable-length sequences, treating null text as empty.

    Duplicate rows and rows with a null id are all packed. Long texts are split, not truncated.
    """
    return pack_variable_length(docs, load_encoding(), SEQUENCE_COSTS)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing the result between stages.

    Only the final result is retained, in ``output`` or by default in a new directory under the
    shared scratch directory.
    """
    output = output or new_scratch_path(spark, "sequences")
    require_absent(spark, output)
    docs = load_table(spark, sf_dir, "documents")
    *cleaning_stages, packing_stage = (stage for _, stage in STAGES)
    with ScratchStorage(spark) as scratch:
        for stage in cleaning_stages:
            docs = scratch.save(stage(spark, docs, sf_dir))
        sequences = packing_stage(spark, docs, sf_dir)
        sequences.write.parquet(output)
    return spark.read.schema(sequences.schema).parquet(output)


def main() -> None:
    """Run the pipeline on a directory of tables and write the sequences to a new directory."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("tables")
    parser.add_argument("output")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.tables, args.output)


if __name__ == "__main__":
    main()
