"""Connected components of a graph given as a table of edges."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.operators.skew import join_skewed, with_key_stats
from starsift.sources.scratch import materialize, drop_scratch_tables

# Whatever a hub merges into comes early in the order. While that order lasts, it takes in the rest
# of the hub's neighbours at once; a fresh order would leave half of them each time.
STEPS_PER_ORDER = 4


def connected_components(edges: DataFrame) -> DataFrame:
    """For each ``node`` of a two-column edge table, its ``component`` and that one's ``size``.

    A component is named after its smallest node. The edges of hubs are salted in every join.
    """
    *earlier, roots = compute_contraction_steps(edges)
    for parents in reversed(earlier):
        # Stored step by step, the roots have a known size, and are broadcast while they are few.
        later = roots
        joined = join_skewed(
            parents, later.toDF("parent", "root"), "parent", ["node"], "left"
        )
        roots = materialize(
            joined.selectExpr("node", "coalesce(root, parent) AS parent")
        )
        drop_scratch_tables(later, parents)
    stats = F.min("node").alias("component"), F.count("*").alias("size")
    return with_key_stats(roots, "parent", *stats, spread_by=["node"]).drop("parent")


def compute_contraction_steps(edges: DataFrame) -> list[DataFrame]:
    """For each step, a stored table of every remaining ``node`` and the ``parent`` it merges into.

    The method is randomised contraction (Bögeholz, Brand and Todor, 2020): every node merges into
    the first of itself and its neighbours in a random order, until no edge is left. The graph
    shrinks geometrically, so even a long chain takes a logarithmic number of steps. A star of any
    size takes at most two.
    """
    edges = materialize(edges.toDF("a", "b"))
    steps = []
    while not steps or not edges.isEmpty():
        first = F.least(
            *(_place(end, seed=len(steps) // STEPS_PER_ORDER) for end in ("a", "b"))
        )
        parents = materialize(
            edges.select(
                first.alias("first"), F.explode(F.array("a", "b")).alias("node")
            )
            .groupBy("node")
            .agg(F.expr("min(first).node AS parent"))
        )
        steps.append(parents)
        moved = join_skewed(edges, parents.toDF("a", "parent_a"), "a", ["b"])
        contracted = materialize(
            join_skewed(moved, parents.toDF("b", "parent_b"), "b", ["a"], counted=edges)
            .filter("parent_a != parent_b")
            .selectExpr(
                "least(parent_a, parent_b) AS a", "greatest(parent_a, parent_b) AS b"
            )
            .distinct()
        )
        drop_scratch_tables(edges)
        edges = contracted
    drop_scratch_tables(edges)
    return steps


def _place(node: str, seed: int) -> Column:
    return F.struct(
        F.xxhash64(node, F.lit(seed)).alias("lot"), F.col(node).alias("node")
    )
