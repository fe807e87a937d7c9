"""Attribute the trades of trusts, funds and holding companies to their beneficial owners.

A filing that lists an individual as an owner counts toward that individual in full, as in the standard
score. An entity-only filing is split among its entities, and each entity's value at that issuer is
attributed to individuals through *links*. Only the strongest available link type is used:

1. filings at that issuer that the entity filed jointly with individuals;
2. individuals in the same ZIP code whose family name is the first word of the entity's name;
3. individuals with that family name who report on the same issuer.

An entity's value is split evenly across its links, and each link's value across its individuals. This
avoids double counting and never builds entity-individual pairs. Value with no link remains
unattributed.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stakesignal.functions import money
from stakesignal.functions.text import name_words
from stakesignal.operators.joins import skew_join
from stakesignal.operators.lineage import materialize
from stakesignal.plans.history.versions import History
from stakesignal.plans.scoring.scores import score_records
from stakesignal.rules import INDIVIDUAL, PURCHASE, SALE, UNKNOWN_NAME
from stakesignal.schemas import ID_PAIR, SCORE, TIER, TOTAL
from stakesignal.session import run_concurrently

_LINK_KEY = ["strength", "clue", "place"]
_LINK_KEYS_SQL = """
    stack(3,
          3, accession_number, '',
          2, family_name, zip5,
          1, family_name, string(issuercik)) AS (strength, clue, place)
"""


def score_beneficial_owners(trades: DataFrame, owners: DataFrame) -> DataFrame:
    """Score each individual's owner id on direct activity plus activity attributed from linked entities."""
    filing_owners = _build_filing_owners(trades, owners)
    extra_aggs = F.expr("count(*) AS filing_count"), F.expr(
        "max(role_score) AS role_score"
    )
    direct = _allocate_evenly(
        filing_owners.filter("is_person"),
        "1",
        ["rptownercik", "person_name"],
        *extra_aggs,
    )
    attributed = _attribute_values_to_people(filing_owners).selectExpr(
        "rptownercik",
        "value AS more_value",
        "market AS more_market",
        "largest AS other_largest",
    )
    people = (
        direct.join(attributed, "rptownercik", "left")
        .fillna(0.0, ["more_value", "more_market"])
        .selectExpr(
            "rptownercik",
            "person_name",
            "value AS direct_value",
            "more_value AS attributed_value",
            f"value + more_value AS {TOTAL}",
            "market + more_market AS open_market_transaction_value",
            "greatest(largest, other_largest) AS max_transaction_value",
            "filing_count",
            "role_score",
        )
    )
    return score_records(people.withColumn("owner_type", F.lit(INDIVIDUAL))).select(
        *people.columns, SCORE, TIER
    )


def _build_filing_owners(trades: DataFrame, owners: DataFrame) -> DataFrame:
    """Return each filing's owners with their most frequent name and the filing's values and owner count."""
    activity = (
        money.with_amounts(trades, amount="transaction_value")
        .groupBy("accession_number", money.band())
        .agg(
            money.total("amount").alias("value"),
            money.total("amount", f"transaction_type IN {(PURCHASE, SALE)}").alias(
                "market"
            ),
            F.expr("max(transaction_value) AS largest"),
        )
        .transform(money.rounded, ["accession_number"], "value", "market")
    )
    owners = owners.select(
        "accession_number", *ID_PAIR, "person_name", "owner_type", "role_score", "zip5"
    )
    owners, activity = run_concurrently(
        owners.sparkSession,
        partial(materialize, owners),
        partial(materialize, activity),
    )
    canonical_name_sql = f"min(struct(person_name = '{UNKNOWN_NAME}', -count, person_name, owner_type)) AS usual"
    identities = (
        owners.groupBy("rptownercik", "person_name", "owner_type")
        .count()
        .groupBy("rptownercik")
        .agg(F.expr(canonical_name_sql))
        .selectExpr(
            "rptownercik",
            "usual.person_name",
            f"usual.owner_type = '{INDIVIDUAL}' AS is_person",
        )
        .withColumn(
            "family_name",
            F.nullif(F.get(name_words("person_name"), 0), F.lit(UNKNOWN_NAME.lower())),
        )
    )
    filing_owners = materialize(
        skew_join(owners.drop("person_name", "owner_type"), identities, ["rptownercik"])
    )
    filings = filing_owners.groupBy("accession_number").agg(
        F.expr("count(*) AS signer_count"), F.expr("bool_or(is_person) AS has_person")
    )
    filings = filings.join(activity, "accession_number", "left").fillna(
        {"largest": 0.0}
    )
    return materialize(skew_join(filing_owners, filings, ["accession_number"]))


def _attribute_values_to_people(filing_owners: DataFrame) -> DataFrame:
    """Return the ``value``, ``market`` value and ``largest`` trade share attributed to each individual."""
    links = filing_owners.selectExpr(
        *ID_PAIR, "is_person", "signer_count", _LINK_KEYS_SQL
    )
    links = links.filter("signer_count > 1 OR strength < 3").dropna(subset=_LINK_KEY)
    person_links = materialize(
        links.filter("is_person").select("rptownercik", *_LINK_KEY).distinct()
    )
    person_counts = person_links.groupBy(_LINK_KEY).agg(F.expr("count(*) AS people"))
    entity_links = links.filter("NOT is_person").select(*ID_PAIR, *_LINK_KEY).distinct()
    matched_links = materialize(skew_join(entity_links, person_counts, _LINK_KEY))
    strongest_links = (
        matched_links.groupBy(*ID_PAIR, "strength")
        .count()
        .groupBy(*ID_PAIR)
        .agg(
            F.expr("max(strength) AS strength"),
            F.expr("max_by(count, strength) AS clue_count"),
        )
    )

    entity_only = filing_owners.filter("NOT has_person")
    entity_values = _allocate_evenly(entity_only, "signer_count", ID_PAIR).join(
        strongest_links, list(ID_PAIR)
    )
    per_person = _allocate_evenly(
        skew_join(matched_links, entity_values, [*ID_PAIR, "strength"]),
        "clue_count * people",
        _LINK_KEY,
    )
    return _allocate_evenly(
        skew_join(person_links, per_person, _LINK_KEY), "1", ["rptownercik"]
    )


def _allocate_evenly(
    df: DataFrame, divisor_sql: str, group_keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Divide each row's values by ``divisor_sql`` and aggregate the results by ``group_keys``."""
    allocations = money.with_amounts(
        df, value=f"value / ({divisor_sql})", market=f"market / ({divisor_sql})"
    )
    sums = (money.total(name).alias(name) for name in ("value", "market"))
    largest = F.expr(f"max(largest / ({divisor_sql})) AS largest")
    totals = allocations.groupBy(*group_keys, money.band()).agg(
        *sums, largest, *extra_aggs
    )
    return money.rounded(totals, group_keys, "value", "market")


def beneficial_owner_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score individuals, including the activity attributed from their linked trusts and funds."""
    history = History(spark, data_dir)
    return score_beneficial_owners(history.lines, history.owners)
