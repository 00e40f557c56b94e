"""Connected components of a graph given as links, without gathering a component in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batterbox.llm.tables import stored


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``links`` (a, b) to (node, component), the component being the smallest node of it.

    Every node keeps a parent. In each round a node's parent, and that parent's own parent, move to the
    smallest grandparent seen across the node's links, and every node skips to its grandparent. The number of
    rounds grows with the logarithm of a component's size. Links that name a null end are ignored; no links give
    an empty table.
    """
    # Both directions come from one reading of the links: a second one may name other links for the same components.
    both = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
    links = links.filter("a is not null and b is not null and a <> b").select(F.inline(both)).distinct()
    links = stored(spark, links, "components/links")
    parents = stored(
        spark,
        links.groupBy("a").agg(F.min("b").alias("low")).select(F.col("a").alias("node"), F.least("a", "low").alias("parent")),
        "components/parents",
    )
    while True:
        above = parents.select(F.col("node").alias("parent"), F.col("parent").alias("grand"))
        grand = parents.join(above, "parent").select("node", "parent", "grand")
        seen = (
            links.join(grand.select(F.col("node").alias("b"), "grand"), "b")
            .join(parents.withColumnRenamed("node", "a"), "a")
            .select("a", "parent", "grand")
        )
        better = (
            seen.select(F.col("a").alias("node"), "grand", F.lit(None).cast(parents.schema["parent"].dataType).alias("old"))
            .union(seen.select("parent", "grand", F.lit(None)))
            .union(grand.select("node", "grand", "parent"))
            .groupBy("node")
            .agg(F.min("grand").alias("parent"), F.max("old").alias("old"))
        )
        moved = stored(spark, better, "components/parents")
        parents = moved.select("node", "parent")
        if moved.filter("parent <> old").isEmpty():
            return parents.withColumnRenamed("parent", "component")
