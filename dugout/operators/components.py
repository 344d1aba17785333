"""Connected components of an undirected graph, by joining each vertex to smaller neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame, group: list[str] | None = None) -> DataFrame:
    """Label each vertex with the smallest vertex id of its component.

    `edges` has columns src, dst (and optional `group` columns, each group
    being a separate graph). Every round first joins all larger neighbours of a
    vertex to the smallest neighbour, then all smaller ones, which keeps the
    components and shortens every path, until each component is a star around
    its smallest vertex. A chain of n vertices takes about log(n) rounds. Each
    round is checkpointed so the lineage stays short.
    Returns (group..., vertex, component).
    """
    group = group or []
    links = edges.select(*group, "src", "dst").where("src is not null and dst is not null").distinct().checkpoint()
    vertices = links.select(*group, F.explode(F.array("src", "dst")).alias("vertex")).distinct()
    links = links.where("src <> dst").select(*group, F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))

    def join_to_smallest(links: DataFrame, larger: bool) -> DataFrame:
        """Replace each link by one to the vertex's smallest neighbour, for its larger or smaller neighbours."""
        around = links if not larger else links.unionByName(links.select(*group, F.col("dst").alias("src"), F.col("src").alias("dst")))
        smallest = around.groupBy(*group, "src").agg(F.min(F.least("src", "dst")).alias("smallest"))
        joined = around.join(smallest, [*group, "src"])
        moved = joined.where("dst > src") if larger else joined.where("dst <> smallest")
        out = moved.select(*group, F.col("dst").alias("src"), F.col("smallest").alias("dst"))
        if not larger:
            out = out.unionByName(smallest.select(*group, "src", F.col("smallest").alias("dst")))
        return out.where("src <> dst").distinct()

    same = [F.count("*").alias("n"), F.sum(F.hash(*group, "src", "dst").cast("long")).alias("h")]
    before = None
    while True:
        links = join_to_smallest(join_to_smallest(links, larger=True), larger=False).checkpoint()
        now = links.agg(*same).first()
        if now == before:
            break
        before = now
    stars = links.select(*group, F.col("src").alias("vertex"), F.col("dst").alias("component"))
    return vertices.join(stars, [*group, "vertex"], "left").withColumn("component", F.coalesce("component", "vertex"))
