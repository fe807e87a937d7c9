"""Group transitively linked owners using connected components."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakesignal.functions.text import name_key, null_if_missing
from stakesignal.operators.graph import connected_components
from stakesignal.operators.joins import skew_join
from stakesignal.operators.lineage import materialize
from stakesignal.plans.history.versions import History
from stakesignal.rules import UNKNOWN_NAME
from stakesignal.schemas import OWNERS
from stakesignal.sources.tables import read_table


def group_cofilers(owner_rows: DataFrame) -> DataFrame:
    """Label each owner id with the minimum id and the size of its component in the joint-filing graph."""
    filing_owners = owner_rows.select(
        "rptownercik", null_if_missing("accession_number").alias("filing")
    )
    groups = connected_components(
        filing_owners.filter("rptownercik IS NOT NULL"), "rptownercik", ["filing"]
    )
    return groups.toDF("rptownercik", "group_id", "group_size")


def resolve_identities(owners: DataFrame) -> DataFrame:
    """Cluster ids that share a name key and ZIP code into identities, using the most frequent name as canonical."""
    aliases = owners.groupBy("rptownercik", "person_name", "zip5").count()
    aliases = materialize(aliases.withColumn("name_key", name_key("person_name")))
    identities = connected_components(aliases, "rptownercik", ["name_key", "zip5"])
    identities = identities.toDF("rptownercik", "identity_id", "id_count")
    canonical_names = (
        skew_join(
            aliases.filter(F.col("person_name") != UNKNOWN_NAME),
            identities,
            ["rptownercik"],
        )
        .groupBy("identity_id", "person_name")
        .agg(F.expr("-sum(count) AS rarity"))
        .groupBy("identity_id")
        .agg(F.expr("min(struct(rarity, person_name)).person_name AS canonical_name"))
    )
    return skew_join(identities, canonical_names, ["identity_id"], "left").select(
        *identities.columns, "canonical_name"
    )


def cofiler_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the individuals, trusts and funds that are connected by joint filings."""
    return group_cofilers(read_table(spark, data_dir, OWNERS))


def owner_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each owner's ids and name variants into a single identity with a canonical name."""
    return resolve_identities(History(spark, data_dir).owners)
