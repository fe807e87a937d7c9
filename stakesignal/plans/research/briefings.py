"""Prospect briefings: resolve each prospect to one filer and enrich it with filing metrics.

A name is matched only if its closest candidates in the prospect's state all belong to one identity.
An ambiguous entry gets no metrics and is exported for manual review with its candidate identities.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stakesignal.functions.text import upper_code
from stakesignal.operators.joins import (
    fan_out_join,
    lookup_join,
    skew_join,
    sparse_join,
    with_bloom_flag,
)
from stakesignal.operators.lineage import materialize
from stakesignal.operators.ordering import with_group_row_number
from stakesignal.plans.history.versions import History
from stakesignal.plans.network.groups import resolve_identities
from stakesignal.plans.research.matching import MATCH_COLUMNS, close_owners
from stakesignal.plans.scoring.variants import score_id_pairs
from stakesignal.plans.trading.positions import find_selling_spells, value_holdings
from stakesignal.rules import PURCHASE, SALE
from stakesignal.schemas import ID_PAIR, PROSPECTS, SCORE, TIER
from stakesignal.session import run_concurrently
from stakesignal.sources.store import Store, Table
from stakesignal.sources.tables import read_filings, read_table

MATCHED = "matched"
AMBIGUOUS = "ambiguous"
UNMATCHED = "unmatched"

BRIEFING_LISTS = Table("briefing_lists", partition_by="list", file_format="csv")
AMBIGUOUS_ENTRIES = Table("ambiguous_entries", file_format="csv")

_ENTRY_COLUMNS = ("prospect_id", "list_name", "full_name")


def find_nearest_identities(candidates: DataFrame, identities: DataFrame) -> DataFrame:
    """For each prospect name, return the identities with an owner id at the minimum edit distance."""
    candidates = materialize(candidates)
    min_distances = candidates.groupBy(*MATCH_COLUMNS).agg(
        F.min("edit_distance").alias("edit_distance")
    )
    nearest = skew_join(
        skew_join(candidates, min_distances, min_distances.columns),
        identities,
        ["rptownercik"],
    )
    return nearest.select(
        *MATCH_COLUMNS, "edit_distance", "identity_id", "canonical_name"
    ).distinct()


def materialize_relevant_lines(lines: DataFrame, filing_owners: DataFrame) -> DataFrame:
    """Materialize the lines that ``filing_owners`` may have filed, plus any others that may set a price.

    The former are flagged ``is_signed`` and can be read separately. Later owner joins drop Bloom filter false positives.
    """
    flagged = with_bloom_flag(lines, filing_owners, ["accession_number"], "is_signed")
    relevant = flagged.filter(
        F.col("is_signed") | F.col("transaction_type").isin(PURCHASE, SALE)
    )
    return materialize(
        relevant.drop("shares", "share_change", "first_received_at"), "is_signed"
    )


def compute_identity_metrics(
    owner_ids: DataFrame, scores: DataFrame, holdings: DataFrame, sales: DataFrame
) -> DataFrame:
    """Return the best score, holdings and latest large sale for each identity in the materialized ``owner_ids``.

    An identity's ids may report the same holding, so only the latest report at each issuer counts.
    """
    scores, holdings, sales = (
        sparse_join(df, owner_ids, ["rptownercik"]) for df in (scores, holdings, sales)
    )
    best_scores = scores.groupBy("identity_id").agg(
        F.expr(f"min(struct(-{SCORE}, issuercik, {SCORE}, {TIER})) AS best")
    )
    holding_totals = (
        holdings.groupBy("identity_id", "issuercik")
        .agg(
            F.expr(
                "min(struct(-unix_date(last_trade_date), rptownercik, holding_value)) AS latest"
            )
        )
        .groupBy("identity_id")
        .agg(F.expr("sum(latest.holding_value) AS holding_value"))
    )
    latest_sales = sales.groupBy("identity_id").agg(
        F.expr("max(struct(last_sale_date, sale_value)) AS sale")
    )
    result = owner_ids.select("identity_id").distinct()
    for metrics in (best_scores, holding_totals, latest_sales):
        result = result.join(metrics, "identity_id", "left")
    return result.selectExpr(
        "identity_id",
        f"best.{SCORE} AS best_score",
        f"best.{TIER} AS best_tier",
        "best.issuercik AS best_issuercik",
        "holding_value",
        "sale.*",
    )


def rank_list_entries(
    entries: DataFrame, nearest_identities: DataFrame, metrics: DataFrame
) -> DataFrame:
    """Return each entry with its ``match_status``, its metrics if uniquely matched, and its rank within its list."""
    matches = nearest_identities.groupBy(*MATCH_COLUMNS).agg(
        F.expr(f"IF(count(*) = 1, '{MATCHED}', '{AMBIGUOUS}') AS match_status"),
        *(
            F.expr(f"IF(count(*) = 1, min({name}), NULL) AS {name}")
            for name in ("identity_id", "canonical_name")
        ),
    )
    enriched = skew_join(matches, metrics, ["identity_id"], "left")
    briefings = (
        skew_join(entries, enriched, MATCH_COLUMNS, "left")
        .fillna({"match_status": UNMATCHED})
        .drop(*MATCH_COLUMNS)
    )
    ranked = with_group_row_number(
        materialize(briefings),
        ["list_name"],
        [F.desc_nulls_last("best_score"), "prospect_id"],
    )
    identity_columns = "match_status", "identity_id", "canonical_name"
    return ranked.select(
        *_ENTRY_COLUMNS,
        "list_position",
        *identity_columns,
        *metrics.drop("identity_id").columns,
    )


def list_folder_name() -> Column:
    """Build a portable folder name from ``list_name`` that is unique even on case-insensitive file systems."""
    slug = F.regexp_replace(
        F.lower(F.coalesce("list_name", F.lit("unnamed"))), "[^a-z0-9]+", "-"
    )
    digest = F.left(F.sha2("list_name", 256), F.lit(16))
    return F.concat_ws("-", F.left(slug, F.lit(40)), digest).alias(
        BRIEFING_LISTS.partition_by
    )


def prospect_briefings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    prospects_dir: str | None = None,
) -> DataFrame:
    """Resolve each prospect to one filer and return the ranked lists with scores, holdings and sales.

    Lists are read from the ``prospects`` table in ``prospects_dir``, which defaults to ``data_dir``. Each is exported
    to its own CSV folder in rank order, and ambiguous entries go to a separate folder. A run atomically
    replaces all previous exports, so deleted lists are removed from the output.
    """
    history = History(spark, data_dir)
    prospects = read_table(spark, prospects_dir or data_dir, PROSPECTS).withColumn(
        "area", upper_code("home_state")
    )
    history = history.reusing(
        filings=materialize(
            history.filings.select("accession_number", "issuercik", "filed_on")
        )
    )
    owners = materialize(
        history.owners.select(
            "accession_number", *ID_PAIR, "person_name", "owner_state", "zip5"
        )
    )
    (entries, candidates), identities, scores = run_concurrently(
        spark,
        partial(
            close_owners,
            prospects,
            owners.withColumnRenamed("owner_state", "area"),
            carried=_ENTRY_COLUMNS,
        ),
        partial(resolve_identities, owners),
        partial(score_id_pairs, read_filings(spark, data_dir)),
    )
    nearest = materialize(find_nearest_identities(candidates, identities))

    # Scoring needs the full population, but holdings and sales are only computed for the matched owners.
    identity_ids = materialize(nearest.select("identity_id").distinct())
    owner_ids = materialize(
        lookup_join(identities, identity_ids, ["identity_id"]).select(
            "identity_id", "rptownercik"
        )
    )
    filing_owners = materialize(
        sparse_join(owners, owner_ids, ["rptownercik"], "left_semi")
    )
    history = history.reusing(
        lines=materialize_relevant_lines(history.lines, filing_owners)
    )
    owner_lines = history.lines.filter("is_signed")
    holdings, sales = run_concurrently(
        spark,
        partial(value_holdings, history.trades, filing_owners, owner_lines),
        partial(find_selling_spells, owner_lines, filing_owners),
    )
    briefings = materialize(
        rank_list_entries(
            entries,
            nearest,
            compute_identity_metrics(owner_ids, scores, holdings, sales),
        )
    )

    ambiguous = entries.join(
        briefings.filter(F.col("match_status") == AMBIGUOUS), "prospect_id", "left_semi"
    )
    for_review = fan_out_join(nearest, ambiguous, MATCH_COLUMNS, "prospect_id")
    exports = {
        BRIEFING_LISTS: briefings.select(list_folder_name(), "*").orderBy(
            BRIEFING_LISTS.partition_by, "list_position"
        ),
        AMBIGUOUS_ENTRIES: for_review.select(
            *_ENTRY_COLUMNS, *nearest.columns[len(MATCH_COLUMNS) :]
        ).orderBy(*_ENTRY_COLUMNS, "identity_id"),
    }
    store = Store(spark, output_dir)
    run_concurrently(
        spark, *(partial(store.replace, *export) for export in exports.items())
    )
    store.commit()
    return briefings
