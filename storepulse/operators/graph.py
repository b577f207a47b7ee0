"""Connected components of large, sparse graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.session import remove_folder, shared_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node that each node of ``edges`` (a, b) can reach: node, component.

    Alternates two steps until nothing changes: nodes hand their smallest neighbour
    to their larger neighbours, then to their smaller ones. The number of rounds grows
    with the logarithm of the longest path. Hot nodes are summarised before they are
    joined, so no node's neighbours are ever gathered. Nodes without edges are absent.
    """
    links = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    spark, made = edges.sparkSession, []

    def store(table: DataFrame) -> DataFrame:
        """Write a round's links; those of the round before are no longer needed."""
        made.append(shared_dir(spark, "components"))
        table.write.parquet(made[-1])
        if len(made) > 1:
            remove_folder(spark, made.pop(0))
        return spark.read.parquet(made[-1])

    links, before = store(links), None
    while True:
        # Every node with all neighbours: the larger ones get the smallest neighbour.
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b").distinct()
        # Smaller neighbours and the node itself get the smallest one.
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        links = store(small.select(F.col("b").alias("a"), F.col("m").alias("b")).union(small.select("a", F.col("m").alias("b")))
                      .where("a != b").distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct())
        before = now
