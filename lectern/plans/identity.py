"""Person identity: registrations that belong to one individual.

Two registrations are linked when they share a person id, a tax number (its
digits, ignoring dots and dashes) or an e-mail (under the collation).  Each
shared value links its holders as a star around the smallest person id, never
as all pairs, and the connected components of those links are the clusters.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.functions import digits_only, grouping_keys
from lectern.operators.components import connected_components
from lectern.sources import read_raw


def _star_links(people: DataFrame, value: Column) -> DataFrame:
    """(src, dst) links from every holder of a shared value to the value's smallest holder."""
    holders = (people.select(value.alias("_v"), F.col("person_id"))
               .where(F.col("_v").isNotNull() & F.col("person_id").isNotNull()).distinct())
    centre = holders.groupBy("_v").agg(F.min("person_id").alias("dst"))
    return (holders.join(centre, "_v")
            .where(F.col("person_id") != F.col("dst"))
            .select(F.col("person_id").alias("src"), "dst"))


def person_identity_clusters(people: DataFrame) -> DataFrame:
    """One row per person id: its cluster (smallest person id linked to it) and cluster size."""
    cpf = digits_only("cpf")
    links = reduce(DataFrame.unionByName, [
        _star_links(people, F.when(cpf != "", cpf)),
        _star_links(people, grouping_keys(people, ["email"])["email"]),
    ])
    nodes = people.select(F.col("person_id").alias("node")).where(F.col("node").isNotNull())
    comp = connected_components(nodes, links)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comp.join(sizes, "component").select(F.col("node").alias("person_id"),
                                                 F.col("component").alias("cluster_id"), "cluster_size")


def person_identity_clusters_job(spark: SparkSession, root: str) -> DataFrame:
    return person_identity_clusters(read_raw(spark, root, "people"))
