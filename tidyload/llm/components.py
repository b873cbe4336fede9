"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyload.llm.shared import written


def _to_least_neighbour(pairs: DataFrame) -> DataFrame:
    """Per (a, b): link b to the least of a's neighbours and a itself."""
    least = pairs.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("k"), F.least("a", "m").alias("m"))
    return pairs.join(least, pairs["a"] == least["k"]).select("a", "b", "m")


def connected_components(links: DataFrame) -> DataFrame:
    """``links`` (a, b) to (node, component), where a component is named by its least node.

    Larger neighbours and then smaller neighbours are linked to the least node around them, over
    and over, until every component is a star. The table never grows beyond the given links, and
    each round is written, so neither lineage nor memory grows with a component. Nodes without a
    link to another node are not returned.
    """
    edges = written(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        large = _to_least_neighbour(both).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        near = _to_least_neighbour(large)
        small = near.select(F.col("a"), F.col("m").alias("b")).union(
            near.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        )
        edges = written(small.distinct(), "links")
        total = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(total) == state:
            break
        state = tuple(total)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select(F.col("b"), F.col("b")).distinct()
    )
