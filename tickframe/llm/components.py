"""Connected components of a graph that is held as a table of edges."""

from pyspark.sql import DataFrame, functions as F

from tickframe.llm.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest node, for the nodes of edges ``a``, ``b`` except the smallest ones.

    Large-star and small-star steps alternate until only stars are left: first
    each node ties its larger neighbours to its smallest one, then its smaller
    ones.  No step gathers the neighbours of a node in one place.
    """
    ends = (F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = materialize(edges.where("a != b").select(*ends).distinct(), "edges")
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        edges = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        tied = edges.join(least, "a")
        # Both ends come from one pass over the join; a union of two selections would compute it twice.
        edges = tied.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        edges = materialize(edges.where("a != b").distinct(), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 40))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
