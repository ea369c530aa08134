"""Exact similarity join that completes a Jaccard clustering for sets that hashing left unresolved.

When the elements of every set are sorted by ascending frequency, two similar sets must share an
element in their prefixes (positional prefix filtering; Xiao et al., "Efficient Similarity Joins for
Near Duplicate Detection", 2008). Boilerplate shared by many documents sorts last, so it only
generates candidate pairs for documents that contain little else.
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linemill.llm.columns import draw
from linemill.llm.components import connected_components, with_component
from linemill.llm.scratch import ScratchStorage, join_with_group_sizes
from linemill.operators.joins import join_inner

# Approximate number of pivots per element in the first pass, and its growth factor per pass.
FIRST_PIVOTS = 32
PIVOT_GROWTH = 16


def add_prefix_join_links(
    sets: DataFrame,
    components: DataFrame,
    threshold: Fraction,
    verify_pairs: Callable[[DataFrame], DataFrame],
    scratch: ScratchStorage,
) -> DataFrame:
    """Return ``components`` updated with all links among the ``(node, elements)`` rows of ``sets``.

    ``verify_pairs`` filters ``(node, pivot)`` pairs to those that meet the threshold. Each pass
    samples a few of the sets sharing an element as its pivots, compares them with the sets in other
    components, and then drops them from that element's entries. A dense cluster therefore merges in
    the first pass and needs no further comparisons. Passes continue until every cross-component
    candidate pair has been checked.
    """
    sets = scratch.save(sets)
    if sets.isEmpty():
        return components
    entries = _build_prefix_index(sets, threshold, scratch)
    n_pivots = FIRST_PIVOTS
    while True:
        entries = scratch.save(with_component(entries, components))
        cross_component_elements = scratch.save(_find_cross_component_elements(entries))
        max_outside_largest = cross_component_elements.agg(
            F.max("n_outsiders")
        ).first()[0]
        if max_outside_largest is None:
            return components
        # Every cross-component pair has at least one set outside the largest component.
        is_outside_largest = F.col("component") != F.col("largest_component")
        is_sampled = draw("node") * F.col("n_outsiders") < n_pivots
        is_pivot = (is_outside_largest & is_sampled) | (
            F.col("node") == F.col("smallest_set")
        )
        entries = join_with_group_sizes(entries, cross_component_elements, "element")
        entries = scratch.save(entries.withColumn("is_pivot", is_pivot))
        links = scratch.save(verify_pairs(_generate_pivot_pairs(entries)))
        if not links.isEmpty():
            components = connected_components(components.union(links), scratch)
        if max_outside_largest <= n_pivots:
            return components
        entries = entries.filter(~F.col("is_pivot")).select(
            "element", "node", "size", "reach"
        )
        n_pivots *= PIVOT_GROWTH


def _build_prefix_index(
    sets: DataFrame, threshold: Fraction, scratch: ScratchStorage
) -> DataFrame:
    """Return ``(element, node, size, reach)`` for each prefix element that could produce a match.

    ``reach`` is the size of the largest set that could still meet the threshold if this is the
    rarest element the two sets share.
    """
    elements = sets.select(
        "node",
        F.size("elements").cast("bigint").alias("size"),
        F.explode("elements").alias("element"),
    )
    element_stats = elements.groupBy("element").agg(
        F.count("*").alias("frequency"), F.min("size").alias("least_size")
    )
    element_stats = scratch.save(element_stats.filter(F.col("frequency") > 1))
    frequency_window = Window.partitionBy("node").orderBy(
        F.desc("frequency"), F.desc("element")
    )
    overlap, size = F.col("overlap"), F.col("size")
    numerator = threshold.numerator
    denominator = threshold.denominator
    return (
        join_with_group_sizes(
            elements, element_stats.withColumn("n_rows", F.col("frequency")), "element"
        )
        .withColumn("overlap", F.row_number().over(frequency_window).cast("bigint"))
        .withColumn(
            "reach", F.floor(overlap * (numerator + denominator) / numerator) - size
        )
        .filter(
            (overlap * denominator >= size * numerator)
            & (F.col("reach") >= F.col("least_size"))
        )
        .select("element", "node", "size", "reach")
    )


def _find_cross_component_elements(entries: DataFrame) -> DataFrame:
    """Return the elements shared by sets from more than one component."""
    by_component = entries.groupBy("element", "component").agg(
        F.count("*").alias("n"), F.min(F.struct("size", "node")).alias("smallest")
    )
    by_element = by_component.groupBy("element").agg(
        F.max(F.struct("n", "component"))["component"].alias("largest_component"),
        F.sum("n").alias("n_rows"),
        (F.sum("n") - F.max("n")).alias("n_outsiders"),
        F.min("smallest")["node"].alias("smallest_set"),
    )
    return by_element.filter(F.col("n_outsiders") > 0)


def _generate_pivot_pairs(entries: DataFrame) -> DataFrame:
    pivots = entries.filter("is_pivot").select(
        "element", F.struct("node", "component", "size", "reach").alias("pivot")
    )
    is_candidate = (
        (F.col("component") != F.col("pivot.component"))
        & (F.col("size") <= F.col("pivot.reach"))
        & (F.col("pivot.size") <= F.col("reach"))
    )
    is_canonical_pair = ~F.col("is_pivot") | (F.col("node") > F.col("pivot.node"))
    pairs = join_inner(entries, pivots, "element").filter(
        is_candidate & is_canonical_pair
    )
    return pairs.select("node", F.col("pivot.node").alias("pivot"))
