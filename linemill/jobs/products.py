"""Jobs for products (``id|price|code``) and their code lookup table (``code|description``)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.functions.numbers import parse_integer
from linemill.jobs.results import validate_output_path, overwrite_result
from linemill.operators.incremental import make_upsert_table
from linemill.operators.joins import (
    join_full,
    latest_per_key,
    lookup_join_broadcast,
    lookup_join_shuffle,
)
from linemill.operators.ordering import with_row_number
from linemill.plans.lineage import checkpoint
from linemill.sources.filesystem import require_absent
from linemill.sources.layouts import CODES, CODES_POSITIONAL, PRODUCTS, PRODUCTS_NUMERIC
from linemill.sources.records import read_records
from linemill.sources.sinks import write_formatted, write_table
from linemill.sources.text import Source
from linemill.streaming.inbox import stream_inbox
from linemill.streaming.joins import lookup_stream
from linemill.streaming.outputs import StreamChain, StreamJob
from linemill.streaming.pairs import join_streams

# In a mixed directory, files with this substring in their name contain products; the rest, codes.
PRODUCT_FILE_MARKER = "relation_a"

# Output directory suffix for each join type.
JOIN_SUFFIXES = {
    "inner": "_join",
    "left": "_leftOuterJoin",
    "right": "_rightOuterJoin",
    "full": "_fullOuterJoin",
}
JOIN_OUTPUT_TEMPLATE = "{code}|{product_id}|{price}|{description}"

_PRODUCT_COLUMNS = ["product_id", "price", "code"]


def run_lookup_join_large(
    spark: SparkSession, source: Source, output: str
) -> DataFrame:
    """Join the products and codes in a mixed directory, sorted by code, overwriting the output."""
    products = read_products(spark, source).select(_PRODUCT_COLUMNS)
    enriched = lookup_join_shuffle(
        products, read_codes(spark, source), "code", "line_id"
    )
    key = "{product_id}"
    value = "{price} {description}"
    return overwrite_result(
        enriched, output, [source], key, value, order=["code"]
    ).drop("code")


def run_lookup_join_small(
    spark: SparkSession, products: Source, dictionary: Source, output: str
) -> DataFrame:
    """Broadcast-join products to a small lookup file, sorted by product id, overwriting the output."""
    facts = read_records(spark, products, PRODUCTS).select(_PRODUCT_COLUMNS)
    enriched = lookup_join_broadcast(
        facts, read_code_lookup(spark, dictionary), "code", "line_id"
    )
    key = "{product_id}"
    value = "{price},{description}"
    return overwrite_result(
        enriched.drop("code"),
        output,
        [products, dictionary],
        key,
        value,
        order=["product_id"],
    )


def run_product_code_joins(
    spark: SparkSession,
    products: Source,
    codes: Source,
    prefix: str,
    strict: bool = False,
) -> DataFrame:
    """Write the inner, left, right and full joins to four new directories starting with PREFIX.

    Only the full outer join is computed; the other three results are filtered from it.
    """
    require_absent(spark, *(prefix + suffix for suffix in JOIN_SUFFIXES.values()))
    left = read_records(spark, products, PRODUCTS_NUMERIC, strict).select(
        _PRODUCT_COLUMNS
    )
    right = read_records(spark, codes, CODES_POSITIONAL).select("code", "description")
    joined = checkpoint(join_full(left, right, "code"))
    has_product = F.col("product_id").isNotNull()
    has_code = F.col("description").isNotNull()
    join_filters = {
        "inner": has_product & has_code,
        "left": has_product,
        "right": has_code,
        "full": F.lit(True),
    }
    for how, condition in join_filters.items():
        write_formatted(
            joined.filter(condition), prefix + JOIN_SUFFIXES[how], JOIN_OUTPUT_TEMPLATE
        )
    join_types = F.array(
        *(F.when(condition, how) for how, condition in join_filters.items())
    )
    return joined.select(F.explode(join_types).alias("join_type"), "*").dropna(
        subset="join_type"
    )


def run_sort_products_by_key(
    spark: SparkSession, source: Source, output: str
) -> DataFrame:
    """Write the products in a mixed directory as Parquet, sorted and numbered by code and id."""
    validate_output_path(spark, output, source)
    products = read_products(spark, source).select(
        "line_id", "code", "product_id", "price"
    )
    return write_table(
        with_row_number(products, ["code", "product_id", "line_id"]), output
    )


def run_code_dictionary_upsert(
    spark: SparkSession, source: Source, table: str
) -> DataFrame:
    """Upsert a batch of code records into the stored lookup table."""
    return upsert_codes(read_code_lookup(spark, source), table)


def run_stream_product_lookup(
    spark: SparkSession, inbox: str, dictionary: Source, folder: str
) -> DataFrame:
    """Enrich products added since the last run with descriptions and append them to FOLDER."""
    new_products = read_products(spark, stream_inbox(spark, inbox, folder))
    return stream_enriched_products(
        new_products, read_code_lookup(spark, dictionary), folder
    ).catch_up()


def run_stream_product_code_join(
    spark: SparkSession, inbox: str, folder: str
) -> DataFrame:
    """Incrementally join products and codes as files arrive, appending new matches to FOLDER."""
    lines = stream_inbox(spark, inbox, folder).select("line_id", "file_name", "line")
    job = append_code_matches(
        read_products(spark, lines), read_codes(spark, lines), folder
    )
    return job.catch_up()


def is_product_file() -> Column:
    """Return whether ``file_name`` refers to a product file."""
    return F.col("file_name").contains(PRODUCT_FILE_MARKER)


def read_products(spark: SparkSession, source: Source) -> DataFrame:
    """Read the product records from a mixed directory as untrimmed strings."""
    return read_records(spark, source, PRODUCTS, files=is_product_file())


def read_codes(spark: SparkSession, source: Source) -> DataFrame:
    """Read ``(line_id, code, description)`` from the code files in a mixed directory."""
    return read_records(spark, source, CODES, files=~is_product_file()).drop(
        "file_name"
    )


def read_code_lookup(spark: SparkSession, source: Source) -> DataFrame:
    """Read ``(line_id, code, description)`` from a source containing only code records."""
    return read_records(spark, source, CODES).drop("file_name")


def average_price_by_description(products: DataFrame, codes: DataFrame) -> DataFrame:
    """Compute the product count, integer-priced count and mean price per latest description.

    Products are pre-aggregated by code, so both sides of the join have one row per join key.
    """
    price = parse_integer(F.col("price"), padded=True).cast("decimal(20,0)")
    totals_by_code = products.groupBy("code").agg(
        F.count("*").alias("n_products"),
        F.count(price).alias("n_priced"),
        F.sum(price).alias("total"),
    )
    return (
        totals_by_code.join(latest_per_key(codes, "code", "line_id"), "code", "left")
        .groupBy(F.coalesce("description", F.lit("")).alias("description"))
        .agg(
            F.sum("n_products").alias("n_products"),
            F.sum("n_priced").alias("n_priced"),
            F.try_divide(F.sum("total").cast("double"), F.sum("n_priced")).alias(
                "mean_price"
            ),
        )
    )


def audit_codes(products: DataFrame, codes: DataFrame) -> DataFrame:
    """Report each code's row count on both sides, its join cardinality and a ``status``."""
    combined = products.select("code").unionByName(
        codes.select("code", "description"), allowMissingColumns=True
    )
    is_product = F.isnull("description")
    n_products = F.col("n_products")
    n_code_lines = F.col("n_code_lines")
    status = (
        F.when(n_code_lines == 0, "missing")
        .when(n_products == 0, "unused")
        .when(F.col("n_descriptions") > 1, "conflict")
        .otherwise("ok")
    )
    return (
        combined.groupBy("code", "description")
        .count()
        .groupBy("code")
        .agg(
            F.sum(F.when(is_product, F.col("count")).otherwise(0)).alias("n_products"),
            F.sum(F.when(is_product, 0).otherwise(F.col("count"))).alias(
                "n_code_lines"
            ),
            F.count("description").alias("n_descriptions"),
        )
        .withColumns({"join_rows": n_products * n_code_lines, "status": status})
    )


def upsert_codes(codes: DataFrame, path: str) -> DataFrame:
    """Upsert the latest record per code into the lookup table at ``path`` and report the changes.

    Returns every stored code with its ``old_description`` and the ``outcome`` of this upsert.
    """
    updates = latest_per_key(codes, "code", "line_id").select("code", "description")
    # Line ids are not comparable across batches, so order by upsert number (last write wins).
    table = make_upsert_table(
        path, updates.withColumn("upsert_no", F.lit(0)), "code", "upsert_no"
    )
    before = table.read().select("code", F.col("description").alias("old_description"))
    table.merge(updates.withColumn("upsert_no", F.lit(table.version().number)))
    outcome = (
        F.when(F.isnull("old_description"), "inserted")
        .when(F.col("old_description") != F.col("description"), "updated")
        .otherwise("unchanged")
    )
    after = table.read().drop("upsert_no")
    return after.join(before, "code", "left").withColumn("outcome", outcome)


def upsert_listings(products: DataFrame, path: str) -> DataFrame:
    """Upsert products into the table of latest listings at ``path`` and return the updated table."""
    listings = products.select(*_PRODUCT_COLUMNS, "line_id")
    table = make_upsert_table(path, listings, "product_id", "line_id")
    table.merge(listings)
    return table.read()


def stream_enriched_products(
    products: DataFrame, dictionary: DataFrame, folder: str
) -> StreamJob:
    """Enrich a product stream with descriptions from a static lookup table and append the rows."""
    facts = products.select("line_id", *_PRODUCT_COLUMNS)
    return lookup_stream(facts, dictionary, "code", "line_id", "null", folder)


def append_code_matches(
    products: DataFrame, codes: DataFrame, folder: str
) -> StreamChain:
    """Join the product and code streams and append every match, regardless of arrival order."""
    left = products.select(F.col("line_id").alias("product_line_id"), *_PRODUCT_COLUMNS)
    return join_streams(
        left, codes.withColumnRenamed("line_id", "code_line_id"), "code", folder
    )
