"""Connected components of a link table, by distributed label propagation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balancebook.session import checkpoint_df, release


def connected_groups(links: DataFrame) -> DataFrame:
    """Rows (node, root) for each node of the links (a, b): the smallest node reachable from it.

    Each round takes the smallest label among a node and its neighbours, then the label of that label, so
    distances halve and long chains need few rounds.  Every round is a written table: a lost executor costs
    at most one round.  No links give no rows.
    """
    edges = checkpoint_df(
        links.where("a <> b").select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.col("b").alias("near")),
                                                       F.struct(F.col("b").alias("node"), F.col("a").alias("near")))).alias("e"))
        .select("e.node", "e.near").distinct())
    written = checkpoint_df(edges.groupBy("node").agg(F.least(F.min("near"), F.col("node")).alias("root")))
    while True:
        labels = written.select("node", "root")
        heard = (edges.join(labels.select(F.col("node").alias("near"), F.col("root").alias("heard")), "near")
                 .groupBy("node").agg(F.min("heard").alias("heard")))
        lower = labels.join(heard, "node").select("node", F.col("root").alias("old"), F.least("root", "heard").alias("via"))
        jump = labels.select(F.col("node").alias("via"), F.col("root").alias("further"))
        moved = checkpoint_df(lower.join(jump, "via", "left").select(
            "node", F.least("via", "further").alias("root"), (F.least("via", "further") < F.col("old")).alias("changed")))
        release(written)
        written = moved
        if moved.where("changed").isEmpty():
            release(edges)
            return moved.select("node", "root")
