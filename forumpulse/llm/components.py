"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumpulse.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) of every id in ``links`` (a, b); a component is named by its smallest id.

    Each turn hooks every node to its smallest neighbour, follows those hooks to their ends and contracts the
    links, so a star takes two turns and a chain a logarithmic number. Only links move between tasks.
    """
    edges = stored(links.select("a", "b").where("a != b").distinct(), "links")
    labels = edges.select(F.explode(F.array("a", "b")).alias("id")).distinct().withColumn("component", F.col("id"))
    while True:
        ways = edges.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("e"))
        hooks = stored(ways.groupBy(F.col("e.a").alias("node")).agg(F.min("e.b").alias("to")).where(F.col("to") < F.col("node")), "hooks")
        if hooks.isEmpty():
            return labels
        while True:
            onward = hooks.select(F.col("node").alias("to"), F.col("to").alias("further"))
            jumped = stored(hooks.join(onward, "to", "left"), "hooks")
            hooks = jumped.select("node", F.coalesce("further", "to").alias("to"))
            if jumped.where(F.col("further").isNotNull()).isEmpty():
                break
        labels = _renamed(labels, hooks, "component")
        edges = stored(_renamed(_renamed(edges, hooks, "a"), hooks, "b").where("a != b").distinct(), "links")
        labels = stored(labels, "labels")


def _renamed(df: DataFrame, hooks: DataFrame, column: str) -> DataFrame:
    names = hooks.select(F.col("node").alias(column), "to")
    return df.join(names, column, "left").withColumn(column, F.coalesce("to", column)).drop("to")
