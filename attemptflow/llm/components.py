"""Connected components of a link table, as Spark joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from attemptflow.llm.staging import staged


def _stars(edges: DataFrame) -> DataFrame:
    """One large-star and one small-star step: links move towards the smallest id around them.

    Every link runs from its larger end ``u`` to its smaller end ``v``, so the
    smallest id around an id is the least ``v`` it links to, or itself.
    """
    low = edges.groupBy(F.col("u").alias("v")).agg(F.min("v").alias("low"))
    large = edges.join(low, "v", "left").select("u", F.coalesce("low", "v").alias("v"))
    low = F.min("v").over(Window.partitionBy("u"))
    ends = F.explode(F.array("u", "v")).alias("u")
    return large.withColumn("low", low).select(ends, F.col("low").alias("v")).where("u > v").distinct()


def _settled(edges: DataFrame) -> bool:
    """Whether every component is a star: ids that link to a smaller one have no other link."""
    ends = edges.select(F.col("u").alias("id"), F.lit(True).alias("leaf")).union(
        edges.select("v", F.lit(False)))
    return not ends.groupBy("id").agg(F.count("*").alias("n"), F.max("leaf").alias("leaf")).agg(
        F.count_if(F.expr("leaf AND n > 1"))).first()[0]


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest id reachable from every id of the links ``u``, ``v`` (long).

    Alternates large-star and small-star steps (Kiveris et al., 2014) until
    every component is a star around its smallest id, which takes a number of
    steps that grows with the logarithm of the longest chain. Links that are
    stars already take none. Links stay in tables; only a count per step
    reaches the driver. Self-links, nulls and repeated links do no harm: a row
    ``u = v`` adds nothing, a null on either side is ignored.
    Returns ``id``, ``root`` for ids that have a link to another id.
    """
    current = staged(edges.where("u != v").select(F.greatest("u", "v").alias("u"),
                                                  F.least("u", "v").alias("v")).distinct(), "links")
    while not _settled(current):
        current = staged(_stars(current), "links")
    roots = current.select(F.col("u").alias("id"), F.col("v").alias("root"))
    return roots.union(current.select(F.col("v").alias("id"), F.col("v").alias("root")).distinct())
