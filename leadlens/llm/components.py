"""Connected components of a graph given as a table of edges.

Each round maps every node to its smallest neighbour's smallest neighbour and
rewrites the edges with the mapped ends, so the edge table shrinks until no edge
joins two different nodes. The rounds' maps are then applied one after another. Only aggregates and
joins are used: a node with millions of neighbours is combined inside map tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.session import work_root


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component) for every node of ``edges`` (columns a, b: long); component is the smallest id reached.

    Edges with a null end are ignored; an empty table gives an empty result.
    """
    work_root(edges.sparkSession)
    edges = edges.where("a is not null and b is not null and a <> b").select("a", "b").distinct().checkpoint()
    ids = edges.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    labels = ids.withColumn("component", F.col("id"))  # cut from its lineage each round: plans stay small
    while not edges.isEmpty():
        both = edges.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
                            .alias("e")).select("e.a", "e.b")
        parents = (both.groupBy(F.col("a").alias("node")).agg(F.least(F.col("node"), F.min("b")).alias("parent")))
        # Going on to the parent's parent halves the number of rounds.
        above = parents.select(F.col("node").alias("parent"), F.col("parent").alias("top"))
        parents = parents.join(above, "parent").select("node", F.col("top").alias("parent")).checkpoint()
        far = parents.select(F.col("node").alias("b"), F.col("parent").alias("pb"))
        near = parents.select(F.col("node").alias("a"), F.col("parent").alias("pa"))
        edges = (edges.join(near, "a").join(far, "b").where("pa <> pb")
                 .select(F.least("pa", "pb").alias("a"), F.greatest("pa", "pb").alias("b")).distinct().checkpoint())
        labels = (labels.join(parents.withColumnRenamed("node", "component"), "component", "left")
                  .select("id", F.coalesce("parent", "component").alias("component")).checkpoint())
    return labels
