"""PageRank over a weighted directed graph held as an edge DataFrame.

Each iteration is a join of the edge list with the current scores and a
grouped sum, all distributed. Nodes go by numbers meanwhile, so that an
iteration moves little per edge however long their names are. Two scalars per iteration reach the driver: the
score mass on nodes without out-edges (spread evenly) and the L1 change used to
stop. Lineage is cut with reliable checkpoints in the session's checkpoint
folder so a lost executor recomputes at most a few iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earworm.operators.numbering import dense_ids
from earworm.session import checkpoint_root


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-10, max_iter: int = 200) -> DataFrame:
    """Scores (summing to 1) for every node on an edge; ``edges`` has src, dst, weight.

    A node passes its score along out-edges in proportion to weight; nodes
    without out-edges spread theirs evenly over all nodes; teleport is uniform.
    Iterates until the L1 change drops below ``tol``, and raises an error if
    ``max_iter`` steps do not get there. Returns node, score and
    in_weight (total incoming edge weight).
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    edges = edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull()).checkpoint()
    names = dense_ids(edges.select(F.col("src").alias("name")).union(edges.select(F.col("dst").alias("name"))), "name", "node")
    edges = (edges.join(names.select(F.col("name").alias("src"), F.col("node").alias("_src")), "src")
             .join(names.select(F.col("name").alias("dst"), F.col("node").alias("_dst")), "dst")
             .select(F.col("_src").alias("src"), F.col("_dst").alias("dst"), "weight").checkpoint())
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("out_weight"))
    in_w = edges.groupBy("dst").agg(F.sum("weight").alias("in_weight"))
    nodes = (names.join(out_w.withColumnRenamed("src", "node"), "node", "left")
             .join(in_w.withColumnRenamed("dst", "node"), "node", "left")
             .select("name", "node", F.coalesce("out_weight", F.lit(0)).alias("out_weight"),
                     F.coalesce("in_weight", F.lit(0)).cast("bigint").alias("in_weight"))
             .checkpoint())
    stats = nodes.agg(F.count(F.lit(1)), F.count_if(F.col("out_weight") == 0)).first()
    n, n_dangling = stats[0], stats[1]
    if n == 0:
        return nodes.select(F.col("name").alias("node"), F.lit(0.0).alias("score"), "in_weight")
    ranks = nodes.select("node", "out_weight", F.lit(1.0 / n).alias("score")).checkpoint()
    dangling = n_dangling / n
    for _ in range(max_iter):
        base = (1.0 - damping) / n + damping * dangling / n
        flow = (edges.join(ranks.select(F.col("node").alias("src"), F.try_divide("score", "out_weight").alias("share")), "src")
                .groupBy("dst").agg(F.sum(F.col("weight") * F.col("share")).alias("inflow")))
        new = (ranks.join(flow.withColumnRenamed("dst", "node"), "node", "left")
               .select("node", "out_weight", F.col("score").alias("old"),
                       (F.lit(base) + F.lit(damping) * F.coalesce("inflow", F.lit(0.0))).alias("score"))
               .checkpoint())
        summary = new.agg(F.sum(F.abs(F.col("score") - F.col("old"))),
                          F.sum(F.when(F.col("out_weight") == 0, F.col("score")))).first()
        delta, dangling = summary[0], summary[1] or 0.0
        ranks = new.drop("old")
        if delta < tol:
            break
    else:
        raise RuntimeError(f"scores still change by {delta} after {max_iter} steps")
    return ranks.join(nodes.select("name", "node", "in_weight"), "node").select(F.col("name").alias("node"), "score", "in_weight")
