"""Column expressions shared by the operators. All of them run in the JVM."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCAN_BLOCK_SIZE = 256
UTF32_BYTES = 4
UTF32_BOM = b"\x00\x00\xfe\xff"


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls as empty strings and invalid UTF-8 as U+FFFD.

    Referencing the column twice stops Spark from inlining its definition. Spark cannot plan a
    Python UDF whose argument contains deeply nested lambdas, as redacted text does.
    """
    text = F.col("text").cast("string")
    return F.when(text.isNull(), "").otherwise(F.make_valid_utf8(text))


def temp_column_name() -> str:
    """Generate a temporary column name that does not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each struct field as a top-level column, replacing any column of the same name."""
    temp_col = temp_column_name()
    df = df.withColumn(temp_col, struct)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: F.col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def draw(*keys: Column | str) -> Column:
    """Hash the keys to a pseudorandom number in [0, 1) that is stable across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / float(1 << 53)


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    Spark re-evaluates an expression inside a lambda for every array element.
    """
    return F.transform(F.array(value), body)[0]


def exclusive_scan(values: Column, op: Callable[[Column, Column], Column]) -> Column:
    """Compute the exclusive prefix scan of an integer array with associative ``op``, from 0.

    Appending to an array copies it, so long arrays are scanned in blocks.
    """
    zero = F.lit(0)

    def scan(items: Column, initial: Column) -> Column:
        def append_prefix(acc: Column, item: Column) -> Column:
            return F.array_append(acc, op(F.element_at(acc, -1), item))

        return F.slice(
            F.aggregate(items, F.array(initial), append_prefix), 1, F.size(items)
        )

    def split_into_blocks(items: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(items), F.lit(1)), F.lit(SCAN_BLOCK_SIZE)
        )
        return F.transform(starts, lambda start: F.slice(items, start, SCAN_BLOCK_SIZE))

    def scan_blocks(blocks: Column) -> Column:
        totals = F.transform(blocks, lambda block: F.aggregate(block, zero, op))
        return F.flatten(F.zip_with(blocks, scan(totals, zero), scan))

    return bind_once(bind_once(values, split_into_blocks), scan_blocks)


def exclusive_running_max(values: Column) -> Column:
    """Return the maximum of the preceding integers at each array position, starting from 0."""
    return exclusive_scan(values, lambda acc, value: F.greatest(acc, value))


def replace_spans(spans: Column, replacement: Callable[[Column], Column]) -> Column:
    """Replace each span in the ``text`` column with ``replacement(span)``.

    Spans are structs of ``start`` and ``end`` code point offsets, sorted by start. They may
    overlap; a span fully covered by earlier ones is skipped. Text without spans is unchanged.
    """

    # Indexing by code point is O(n) in UTF-8 but O(1) in UTF-32.
    def rebuild_text(inputs: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            encoded = F.substring(
                inputs["wide"], start * UTF32_BYTES + 1, (end - start) * UTF32_BYTES
            )
            return F.decode(F.concat(F.lit(UTF32_BOM), encoded), "UTF-32")

        def build_segment(span: Column, prev_end: Column) -> Column:
            return F.when(
                span["end"] > prev_end,
                F.concat(slice_text(prev_end, span["start"]), replacement(span)),
            )

        n_chars = (F.length(inputs["wide"]) / UTF32_BYTES).cast("int")
        suffix = slice_text(F.array_max(spans["end"]), n_chars)
        return F.concat(
            F.array_join(F.zip_with(spans, inputs["done"], build_segment), ""), suffix
        )

    inputs = F.struct(
        F.encode(sanitized_text(), "UTF-32").alias("wide"),
        exclusive_running_max(spans["end"]).alias("done"),
    )
    return F.when(F.size(spans) > 0, bind_once(inputs, rebuild_text)).otherwise(
        F.col("text")
    )
