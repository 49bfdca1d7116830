"""Connected components of a table of links, by joins and aggregates only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vivero.session import stored


def _to_least(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the least node around it."""
    both = links.select("a", "b").union(links.select("b", "a"))
    least = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
    return (both.join(least, F.col("a") == F.col("node")).where("b > a")
            .select(F.least("least", "a").alias("a"), "b"))


def _among_smaller(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the least of them."""
    least = links.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("least"))
    moved = (links.join(least, F.col("b") == F.col("node")).where("a != least")
             .select(F.col("least").alias("a"), F.col("a").alias("b")))
    return moved.union(least.select("least", "node"))


def components(links: DataFrame) -> DataFrame:
    """Rows (node, root) for every linked node but the roots; root is the least node of its component.

    ``links`` has whole numbers a < b.  Large-star and small-star steps in turn
    (Kiveris et al., 2014) shorten all paths until every node is linked to its
    root alone; the number of turns grows with the logarithm of the longest path.
    """
    links = stored(links.select("a", "b").distinct(), "links")
    state = None
    while True:
        found = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state:
            return links.select(F.col("b").alias("node"), F.col("a").alias("root"))
        state = found
        links = stored(_among_smaller(_to_least(links).distinct()).distinct(), "links")
