"""Connected components of an undirected graph by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoprec.session import materialize


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(node, group_id) where group_id is the smallest node of the component.

    Each round moves every node to the first, in a random order, of itself and
    its neighbours, and keeps only the edges between nodes that are still
    apart.  The graph shrinks by a constant factor a round whatever its shape,
    and finished components drop out, so all rounds together handle a few
    times the rows of the first.  Moves and remaining edges are written as
    tables in the shared checkpoint folder, so the plan of a round stays small
    and a lost executor only costs the current one.
    """
    both = F.explode(F.array(F.struct(F.col(src).alias("a"), F.col(dst).alias("b")),
                             F.struct(F.col(dst).alias("a"), F.col(src).alias("b")))).alias("e")
    apart = edges.filter(F.col(src).isNotNull() & F.col(dst).isNotNull() & (F.col(src) != F.col(dst)))
    left = materialize(apart.select(both).select("e.a", "e.b").distinct(), "graph-edges")
    moves: list[DataFrame] = []
    while not moves or not left.isEmpty():
        # Two rounds share an order: the second finishes stars, whose centre has moved to its first leaf.
        place = lambda node, order=len(moves) // 2: F.xxhash64(node, F.lit(order))
        near = left.groupBy(F.col("a").alias("node")).agg(F.min_by("b", place("b")).alias("near"))
        moved = materialize(near.select("node", F.when(place("near") < place("node"), F.col("near"))
                                        .otherwise(F.col("node")).alias("to")), "graph-moves")
        moves.append(moved)
        left = materialize(left.join(moved.toDF("a", "x"), "a").join(moved.toDF("b", "y"), "b").filter("x != y")
                           .select(F.col("x").alias("a"), F.col("y").alias("b")).distinct(), "graph-edges")
    ends = moves.pop()
    while moves:
        ends = moves.pop().join(ends.toDF("to", "end"), "to", "left").select("node", F.coalesce("end", "to").alias("to"))
    ends = materialize(ends, "graph-ends")
    return ends.join(ends.groupBy("to").agg(F.min("node").alias("group_id")), "to").select("node", "group_id")
