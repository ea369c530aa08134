"""Parse lines of text into typed records according to a ``RecordLayout``.

A line is *short* if it is null or splits into too few parts, *bad* if a numeric field fails to
parse, and *valid* otherwise. The functions accept any batch or streaming DataFrame with a ``line``
column, preserve its other columns and require no shuffle.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.functions.numbers import parse_decimal, parse_integer
from linemill.functions.strings import (
    split_fields,
    split_tokens,
    split_words,
    trim_padding,
)
from linemill.sources.layouts import Field, RecordLayout
from linemill.sources.text import Source, read_lines

_NUMBER_PARSERS = {"integer": parse_integer, "decimal": parse_decimal}


def read_records(
    spark: SparkSession,
    source: Source,
    layout: RecordLayout,
    strict: bool = True,
    files: Column | None = None,
) -> DataFrame:
    """Load delimited text as a typed table, failing on a bad line unless ``strict`` is false.

    ``source`` and ``files`` are passed to ``read_lines``.
    """
    return parse_records(read_lines(spark, source, files), layout, strict)


def parse_records(
    lines: DataFrame, layout: RecordLayout, strict: bool = False
) -> DataFrame:
    """Return one row per valid line, replacing ``line`` with the layout's fields.

    Short lines are always dropped. Bad lines fail the job if ``strict`` and are dropped otherwise.
    """
    passthrough_cols = [name for name in lines.columns if name != "line"]
    valid_df = _parse_once(lines, layout, strict).filter(_status(layout) == "valid")
    return valid_df.select(*passthrough_cols, *_field_columns(layout))


def classify_lines(lines: DataFrame, layout: RecordLayout) -> DataFrame:
    """Add a ``status`` column to every line: ``valid``, ``short`` or ``bad``."""
    parsed_df = _parse_once(lines, layout, strict=False)
    return parsed_df.select(*lines.columns, _status(layout).alias("status"))


def drop_short_records(lines: DataFrame, layout: RecordLayout) -> DataFrame:
    """Drop lines with too few parts for the layout, leaving the rest unchanged."""
    return lines.filter(F.size(_pieces(layout)) >= layout.min_pieces)


def _parse_once(lines: DataFrame, layout: RecordLayout, strict: bool) -> DataFrame:
    """Add ``_pieces`` and the layout's numeric fields, evaluating each only once per line.

    Spark pushes a filter through a projection by inlining the projected expressions, so every
    predicate on a field would split the line again. Predicates on a generator's output are not
    pushed down, hence the single-row ``inline``. Predicates on other columns still reach the scan.
    """
    return (
        lines.withColumn("_pieces", _pieces(layout))
        .withColumn("_record", _build_parsed_struct(layout, strict))
        .select(*lines.columns, F.inline(F.array("_record")))
    )


@cache
def _pieces(layout: RecordLayout) -> Column:
    if layout.cut == "words":
        return split_words(F.col("line"))
    split_fn = {"tokens": split_tokens, "fields": split_fields}[layout.cut]
    return split_fn(F.col("line"), layout.delimiter)


@cache
def _build_parsed_struct(layout: RecordLayout, strict: bool) -> Column:
    numeric_cols = []
    for field in _number_fields(layout):
        parsed = _NUMBER_PARSERS[field.kind](
            _extract_raw_field(layout, field), padded=layout.trims(field)
        )
        if strict:
            error_message = F.concat(
                F.lit(f"bad {field.name} in {layout.name} line: "), "line"
            )
            parsed = F.coalesce(
                parsed,
                F.when(~_has_too_few_fields(layout), F.raise_error(error_message)),
            )
        numeric_cols.append(parsed.alias(field.name))
    return F.struct("_pieces", *numeric_cols)


@cache
def _status(layout: RecordLayout) -> Column:
    status = F.when(_has_too_few_fields(layout), "short")
    for field in _number_fields(layout):
        status = status.when(F.isnull(field.name), "bad")
    return status.otherwise("valid")


@cache
def _field_columns(layout: RecordLayout) -> tuple[Column, ...]:
    return tuple(
        (
            _extract_text_field(layout, field).alias(field.name)
            if field.kind == "text"
            else F.col(field.name)
        )
        for field in layout.fields
    )


def _number_fields(layout: RecordLayout) -> list[Field]:
    return [field for field in layout.fields if field.kind != "text"]


def _has_too_few_fields(layout: RecordLayout) -> Column:
    return F.isnull("_pieces") | (F.size("_pieces") < layout.min_pieces)


def _extract_raw_field(layout: RecordLayout, field: Field) -> Column:
    if field.through is None:
        return F.try_element_at("_pieces", F.lit(field.position))
    length = F.greatest(
        F.size("_pieces") + (field.through + 2 - field.position), F.lit(0)
    )
    return F.array_join(F.slice("_pieces", field.position, length), layout.delimiter)


def _extract_text_field(layout: RecordLayout, field: Field) -> Column:
    text = _extract_raw_field(layout, field)
    if layout.trims(field):
        text = trim_padding(text)
    if field.min_pieces:
        text = F.when(F.size("_pieces") >= field.min_pieces, text).otherwise("")
    return text
