"""Connected components of a graph that is given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludoscope.llm.files import store


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node in ``links`` (columns ``a`` and ``b``).

    In each round every component joins the smallest id within two links, so a
    group around one member takes one round, and links inside a component go.
    Ids should be hashes: then chains of ever smaller neighbours are short and
    the number of rounds grows with the logarithm of the longest path.  Only
    counts reach Spark's driver.
    """
    open_links = store(links.select("a", "b").where("a != b").distinct())
    members = (open_links.select("a").union(open_links.select("b")).distinct()
               .select(F.col("a").alias("node"), F.col("a").alias("component")))
    while open_links.limit(1).count():
        both = open_links.union(open_links.select("b", "a"))
        near = both.groupBy("a").agg(F.min("b").alias("b")).select("a", F.least("a", "b"))
        step = store(both.join(near.toDF("b", "low"), "b").groupBy("a").agg(F.min("low").alias("new"))
                     .withColumnRenamed("a", "old"))
        members = (members.join(step, F.col("component") == F.col("old"), "left")
                   .select("node", F.coalesce("new", "component").alias("component")))
        left, right = step.toDF("a", "new_a"), step.toDF("b", "new_b")
        open_links = store(open_links.join(left, "a").join(right, "b").where("new_a != new_b")
                           .select(F.col("new_a").alias("a"), F.col("new_b").alias("b")).distinct())
    return store(members)
