"""Identity resolution across subjects that share alias terms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regsync.operators.graph import connected_components
from regsync.sources.tables import RegistryTables


def alias_keys(aliases: DataFrame) -> DataFrame:
    """(subjectid, alias_key): the trimmed, upper-cased type and the trimmed term.

    Rows with a NULL or blank term carry no identity and are left out.
    """
    term = F.trim("alias_term1")
    return (aliases.where(term.isNotNull() & (term != ""))
            .select("subjectid", F.concat_ws("\u0001", F.upper(F.trim("alias_type")), term)
                    .alias("alias_key")))


def build_alias_clusters(aliases: DataFrame) -> DataFrame:
    comp = connected_components(alias_keys(aliases), "subjectid", "alias_key")
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (comp.join(sizes, "component").where(F.col("cluster_size") >= 2)
            .select("subjectid", F.col("component").alias("cluster_id"),
                    F.col("cluster_size").cast("long")))


def alias_identity_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Subjects that are probably one person: connected through shared alias terms."""
    return build_alias_clusters(RegistryTables(spark, root).subject_aliases)
