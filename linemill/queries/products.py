"""Queries over ``relation_lines``, which mixes products and codes, and ``dictionary_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.jobs import products
from linemill.jobs.products import is_product_file
from linemill.operators import joins, sketches
from linemill.plans.lineage import new_scratch_path
from linemill.queries import record_sql as sql
from linemill.sources.tables import load_table
from linemill.streaming.inputs import replay_table

_PRODUCTS = sql.valid(sql.PRODUCT_LINES)
_CODES = sql.valid(sql.CODE_LINES)
_LATEST = "SELECT code, max_by(description, line_id) AS description"
_LATEST_CODES = f"({_LATEST} FROM {_CODES} GROUP BY code)"
_DICTIONARY = f"({_LATEST} FROM {sql.valid(sql.DICTIONARY_LINES)} GROUP BY code)"
_JOINED = "code, product_id, price, description"


def _load_lines(spark: SparkSession, tables: str) -> DataFrame:
    return load_table(spark, tables, "relation_lines")


def _load_products(spark: SparkSession, tables: str) -> DataFrame:
    return products.read_products(spark, _load_lines(spark, tables)).drop("file_name")


def _load_codes(spark: SparkSession, tables: str) -> DataFrame:
    return products.read_codes(spark, _load_lines(spark, tables))


def _load_dictionary(spark: SparkSession, tables: str) -> DataFrame:
    return products.read_code_lookup(
        spark, load_table(spark, tables, "dictionary_lines")
    )


def _load_join_inputs(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame]:
    return _load_products(spark, tables).drop("line_id"), _load_codes(
        spark, tables
    ).drop("line_id")


def join_inner(spark: SparkSession, tables: str) -> DataFrame:
    """Inner join products and code records on ``code``."""
    return joins.join_inner(*_load_join_inputs(spark, tables), "code")


JOIN_INNER_SQL = f"SELECT {_JOINED} FROM {_PRODUCTS} JOIN {_CODES} USING (code)"


def join_left(spark: SparkSession, tables: str) -> DataFrame:
    """Left join products and code records, keeping unmatched products."""
    return joins.join_left(*_load_join_inputs(spark, tables), "code")


JOIN_LEFT_SQL = f"SELECT {_JOINED} FROM {_PRODUCTS} LEFT JOIN {_CODES} USING (code)"


def join_right(spark: SparkSession, tables: str) -> DataFrame:
    """Right join products and code records, keeping unmatched code records."""
    return joins.join_right(*_load_join_inputs(spark, tables), "code")


JOIN_RIGHT_SQL = f"SELECT {_JOINED} FROM {_PRODUCTS} RIGHT JOIN {_CODES} USING (code)"


def join_full(spark: SparkSession, tables: str) -> DataFrame:
    """Full outer join products and code records, keeping unmatched rows from both sides."""
    return joins.join_full(*_load_join_inputs(spark, tables), "code")


JOIN_FULL_SQL = f"SELECT {_JOINED} FROM {_PRODUCTS} FULL JOIN {_CODES} USING (code)"


def product_code_joins(spark: SparkSession, tables: str) -> DataFrame:
    """Run all four joins on products with integer IDs and prices, labelled by ``join_type``."""
    lines = _load_lines(spark, tables)
    join_inputs = lines.filter(is_product_file()), lines.filter(~is_product_file())
    return products.run_product_code_joins(
        spark, *join_inputs, new_scratch_path(spark, "products")
    )


_NUMERIC_PRODUCT_LINES = sql.classify_lines_sql(
    sql.PRODUCT_FILES,
    sql.fields("line", "|"),
    3,
    f"{sql.integer('p[1]')} AS product_id, {sql.integer('p[2]')} AS price, p[3] AS code",
    "product_id, price",
)
_POSITIONAL_CODE_LINES = sql.classify_lines_sql(
    sql.CODE_FILES, sql.fields("line", "|"), 2, "p[1] AS code, p[2] AS description"
)
PRODUCT_CODE_JOINS_SQL = f"""
WITH products AS {sql.valid(_NUMERIC_PRODUCT_LINES)}, codes AS {sql.valid(_POSITIONAL_CODE_LINES)}
SELECT 'inner' AS join_type, {_JOINED} FROM products JOIN codes USING (code)
UNION ALL SELECT 'left', {_JOINED} FROM products LEFT JOIN codes USING (code)
UNION ALL SELECT 'right', {_JOINED} FROM products RIGHT JOIN codes USING (code)
UNION ALL SELECT 'full', {_JOINED} FROM products FULL JOIN codes USING (code)"""


def lookup_join_shuffle(spark: SparkSession, tables: str) -> DataFrame:
    """Enrich each product with its code's latest description, or an empty string if unmatched."""
    facts = _load_products(spark, tables)
    dim = _load_codes(spark, tables)
    return joins.lookup_join_shuffle(facts, dim, "code", order_by="line_id")


LOOKUP_JOIN_SHUFFLE_SQL = f"""
SELECT line_id, product_id, price, code, coalesce(description, '') AS description
FROM {_PRODUCTS} LEFT JOIN {_LATEST_CODES} USING (code)"""


def lookup_join_large(spark: SparkSession, tables: str) -> DataFrame:
    """Run the job that enriches products using code records from the same input directory."""
    output_path = new_scratch_path(spark, "products")
    return products.run_lookup_join_large(
        spark, _load_lines(spark, tables), output_path
    )


LOOKUP_JOIN_LARGE_SQL = (
    f"SELECT product_id, price, description FROM ({LOOKUP_JOIN_SHUFFLE_SQL})"
)


def lookup_join_broadcast(spark: SparkSession, tables: str) -> DataFrame:
    """Enrich each product with its dictionary description, or the string ``null`` if unmatched."""
    facts = _load_products(spark, tables)
    dim = _load_dictionary(spark, tables)
    return joins.lookup_join_broadcast(facts, dim, "code", order_by="line_id")


LOOKUP_JOIN_BROADCAST_SQL = f"""
SELECT line_id, product_id, price, code, coalesce(description, 'null') AS description
FROM {_PRODUCTS} LEFT JOIN {_DICTIONARY} USING (code)"""


def lookup_join_small(spark: SparkSession, tables: str) -> DataFrame:
    """Run the job that enriches products using the small code dictionary."""
    lines = _load_lines(spark, tables).filter(is_product_file())
    dictionary = load_table(spark, tables, "dictionary_lines")
    return products.run_lookup_join_small(
        spark, lines, dictionary, new_scratch_path(spark, "products")
    )


LOOKUP_JOIN_SMALL_SQL = (
    f"SELECT product_id, price, description FROM ({LOOKUP_JOIN_BROADCAST_SQL})"
)


def sort_products_by_key(spark: SparkSession, tables: str) -> DataFrame:
    """Sort products globally by code and ID, and store them with sequence numbers."""
    output_path = new_scratch_path(spark, "products")
    return products.run_sort_products_by_key(
        spark, _load_lines(spark, tables), output_path
    )


SORT_PRODUCTS_BY_KEY_SQL = f"""
SELECT line_id, code, product_id, price,
       row_number() OVER (ORDER BY code, product_id, line_id) AS seq
FROM {_PRODUCTS}"""


def mean_price_by_description(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the product count and mean price per description."""
    return products.average_price_by_description(
        _load_products(spark, tables), _load_codes(spark, tables)
    )


MEAN_PRICE_BY_DESCRIPTION_SQL = f"""
SELECT description, count(*) AS n_products, count(amount) AS n_priced, avg(amount) AS mean_price
FROM (SELECT *, {sql.integer(sql.trim_sql("price"))} AS amount FROM ({LOOKUP_JOIN_SHUFFLE_SQL}))
GROUP BY description"""


def join_key_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Report missing, unused and conflicting codes, with the join output row count per code."""
    return products.audit_codes(
        _load_products(spark, tables), _load_codes(spark, tables)
    )


JOIN_KEY_AUDIT_SQL = f"""
SELECT code, coalesce(p.n, 0) AS n_products, coalesce(c.n, 0) AS n_code_lines,
       coalesce(c.texts, 0) AS n_descriptions, n_products * n_code_lines AS join_rows,
       CASE WHEN n_code_lines = 0 THEN 'missing' WHEN n_products = 0 THEN 'unused'
            WHEN n_descriptions > 1 THEN 'conflict' ELSE 'ok' END AS status
FROM (SELECT code, count(*) AS n FROM {_PRODUCTS} GROUP BY code) p
FULL JOIN (SELECT code, count(*) AS n, count(DISTINCT description) AS texts
           FROM {_CODES} GROUP BY code) c USING (code)"""


def approx_join_size(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the row count of the join between products and codes."""
    size_estimate = sketches.estimate_join_size(
        _load_products(spark, tables), _load_codes(spark, tables), "code"
    )
    return size_estimate.toDF("n_products", "n_code_lines", "join_rows")


def code_dictionary_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """Upsert incoming codes into the stored dictionary and return it with each code's outcome."""
    path = new_scratch_path(spark, "dictionary")
    products.upsert_codes(_load_dictionary(spark, tables), path)
    return products.upsert_codes(_load_codes(spark, tables), path)


CODE_DICTIONARY_UPSERT_SQL = f"""
SELECT code, coalesce(delivered.description, stored.description) AS description,
       stored.description AS old_description,
       CASE WHEN stored.description IS NULL THEN 'inserted'
            WHEN stored.description <> delivered.description THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM {_DICTIONARY} stored FULL JOIN {_LATEST_CODES} delivered USING (code)"""


def product_listing_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """Return each product's latest listing after upserting out of order, last file first."""
    path = new_scratch_path(spark, "listings")
    product_lines = _load_lines(spark, tables).filter(is_product_file())
    listings = products.read_products(spark, product_lines)
    in_last_file = (
        F.col("file_name") == product_lines.agg(F.max("file_name")).first()[0]
    )
    products.upsert_listings(listings.filter(in_last_file), path)
    return products.upsert_listings(listings.filter(~in_last_file), path)


PRODUCT_LISTING_UPSERT_SQL = f"""
SELECT product_id, price, code, line_id FROM {_PRODUCTS}
QUALIFY line_id = max(line_id) OVER (PARTITION BY product_id)"""


def stream_product_lookup(spark: SparkSession, tables: str) -> DataFrame:
    """Run the streaming lookup join over all products and return the appended rows."""
    product_stream = products.read_products(
        spark, replay_table(spark, tables, "relation_lines")
    )
    output_path = new_scratch_path(spark, "products")
    job = products.stream_enriched_products(
        product_stream, _load_dictionary(spark, tables), output_path
    )
    return job.catch_up().drop("code")


STREAM_PRODUCT_LOOKUP_SQL = (
    f"SELECT * EXCLUDE (code) FROM ({LOOKUP_JOIN_BROADCAST_SQL})"
)


def stream_product_code_join(spark: SparkSession, tables: str) -> DataFrame:
    """Run the stream-stream join over all products and codes and return the appended matches."""
    lines = replay_table(spark, tables, "relation_lines")
    join_inputs = products.read_products(spark, lines), products.read_codes(
        spark, lines
    )
    matches = products.append_code_matches(
        *join_inputs, new_scratch_path(spark, "matches")
    ).catch_up()
    return matches.select(
        "product_line_id", "code_line_id", "code", "product_id", "price", "description"
    )


STREAM_PRODUCT_CODE_JOIN_SQL = f"""
SELECT products.line_id AS product_line_id, codes.line_id AS code_line_id, {_JOINED}
FROM {_PRODUCTS} products JOIN {_CODES} codes USING (code)"""
