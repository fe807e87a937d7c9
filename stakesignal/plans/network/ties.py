"""Analyses of the bipartite graph of owners and the companies they report on."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakesignal.functions.text import name_key
from stakesignal.operators.graph import (
    MEMBER,
    bipartite_page_rank,
    find_nearest_sources,
)
from stakesignal.operators.joins import fan_out_join, skew_join
from stakesignal.operators.lineage import materialize
from stakesignal.plans.history.versions import History
from stakesignal.rules import INDIVIDUAL
from stakesignal.schemas import ID_PAIR, PROSPECTS
from stakesignal.sources.tables import read_table

_IS_PERSON_AT_ISSUER = f"owner_type = '{INDIVIDUAL}' AND issuercik IS NOT NULL"


def find_interlocks(owners: DataFrame) -> DataFrame:
    """Return pairs of issuers that share directors, with the Jaccard similarity of their boards.

    The self-join only pairs distinct seats of the same director, and every such pair contributes to the result.
    """
    seats = materialize(
        owners.filter(f"is_director AND {_IS_PERSON_AT_ISSUER}")
        .select(*ID_PAIR)
        .distinct()
    )
    multi_board_directors = seats.groupBy("rptownercik").count().filter("count > 1")
    shared_seats = materialize(
        skew_join(seats, multi_board_directors, ["rptownercik"], "left_semi")
    )
    pairs = (
        fan_out_join(
            shared_seats.toDF("director", "issuer_a"),
            shared_seats.toDF("director", "issuer_b"),
            ["director"],
            "issuer_b",
        )
        .filter("issuer_a < issuer_b")
        .groupBy("issuer_a", "issuer_b")
        .agg(F.expr("count(*) AS shared_directors"))
    )
    board_sizes = seats.groupBy("issuercik").count()
    for issuer_col, size_col in (("issuer_a", "size_a"), ("issuer_b", "size_b")):
        pairs = skew_join(pairs, board_sizes.toDF(issuer_col, size_col), [issuer_col])
    overlap_sql = (
        "shared_directors / (size_a + size_b - shared_directors) AS board_overlap"
    )
    return pairs.selectExpr("issuer_a", "issuer_b", "shared_directors", overlap_sql)


def find_introduction_paths(owners: DataFrame, prospects: DataFrame) -> DataFrame:
    """Return each owner's distance to the nearest contact, treating individuals at the same issuer as connected."""
    edges = materialize(owners.select(*ID_PAIR, "person_name", "owner_type").distinct())
    contact_keys = (
        prospects.filter("is_contact")
        .select(name_key("full_name").alias("name_key"))
        .distinct()
    )
    owner_keys = edges.select("rptownercik", name_key("person_name").alias("name_key"))
    contacts = skew_join(owner_keys, contact_keys, ["name_key"], "left_semi")
    distances = find_nearest_sources(
        edges.filter(_IS_PERSON_AT_ISSUER), contacts, *ID_PAIR
    )
    owner_ids = edges.select("rptownercik").distinct()
    return owner_ids.join(distances, "rptownercik", "left").withColumnRenamed(
        "source", "nearest_contact"
    )


def rank_network(
    owners: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank of every owner and issuer. The ranks sum to 1."""
    ranks = bipartite_page_rank(
        owners.select(*ID_PAIR).dropna().distinct(), iterations, damping
    )
    node_type_sql = f"IF(side = {MEMBER}, 'owner', 'issuer') AS node_type"
    return ranks.selectExpr(
        node_type_sql, "id AS node_id", "degree", "rank AS centrality"
    )


def board_interlocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of companies that share individual directors."""
    return find_interlocks(History(spark, data_dir).owners)


def introduction_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the introductions needed to reach each insider from an existing contact."""
    return find_introduction_paths(
        History(spark, data_dir).owners, read_table(spark, data_dir, PROSPECTS)
    )


def insider_network_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the centrality of each owner and company in the insider network."""
    return rank_network(History(spark, data_dir).owners)
