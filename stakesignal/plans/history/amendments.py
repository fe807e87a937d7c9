"""Link amendments to the filings they restate.

An amendment identifies its original only by filing date. Its candidates are the earlier filings from
that date with the same issuer and form and at least one owner in common.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakesignal.operators.graph import find_roots
from stakesignal.operators.joins import skew_join
from stakesignal.operators.lineage import materialize
from stakesignal.operators.ordering import (
    with_global_row_number,
    with_running_aggregates,
)
from stakesignal.plans.history.versions import History

FILINGS_PER_BLOCK = 100_000

FILING_COLUMNS = (
    "accession_number",
    "issuercik",
    "document_type",
    "filed_on",
    "original_on",
)

_IS_AMENDMENT = "endswith(document_type, '/A')"


def link_amendments(filings: DataFrame, owners: DataFrame) -> DataFrame:
    """Return each amendment with its ``candidate_count`` and its latest candidate, ``amended_accession``.

    Joining amendments directly to candidates would be quadratic for an owner who files and amends thousands
    of times a day. Instead, filings with the same issuer, form, date and owner set are grouped into a
    *series*. Each amendment is joined to its matching series, and a running count gives the earlier filings in each.

    ``filings`` is materialized first, unless it is already a materialized table of exactly ``FILING_COLUMNS``.
    """
    filings = materialize(
        filings
        if tuple(filings.columns) == FILING_COLUMNS
        else filings.select(*FILING_COLUMNS)
    )
    amendments = materialize(filings.filter(_IS_AMENDMENT))
    keyed_filings = materialize(_build_match_keys(filings, amendments, owners))
    join_keys = ["issuercik", "form", "day", "rptownercik"]
    candidate_series = (
        keyed_filings.selectExpr("*", "filed_on AS day")
        .select(*join_keys, "series")
        .distinct()
    )
    keyed_amendments = keyed_filings.filter(_IS_AMENDMENT).selectExpr(
        "* EXCEPT (series)", "original_on AS day"
    )

    # An amendment's probe row sorts just before its own filing, so only earlier filings in the series count.
    filing_events = keyed_filings.selectExpr(
        "series", "2 * place AS moment", "1L AS earlier", "accession_number AS last"
    )
    probes = skew_join(keyed_amendments, candidate_series, join_keys).selectExpr(
        "series", "2 * place - 1 AS moment", "accession_number"
    )
    timeline = materialize(
        filing_events.unionByName(probes, allowMissingColumns=True).distinct()
    )
    running_counts = with_running_aggregates(
        timeline,
        ["series"],
        "moment",
        2 * FILINGS_PER_BLOCK,
        {"earlier": F.sum, "last": F.max},
    )
    links = running_counts.groupBy("accession_number").agg(
        F.max("last").alias("amended_accession"),
        F.sum("earlier").alias("candidate_count"),
    )
    return (
        amendments.select("accession_number")
        .join(links, "accession_number", "left")
        .fillna({"candidate_count": 0})
    )


def _prepare_dated_filings(filings: DataFrame) -> DataFrame:
    valid_filings = filings.dropna(subset=["issuercik", "document_type", "filed_on"])
    return valid_filings.withColumn(
        "form", F.regexp_replace("document_type", r"/A\z", "")
    )


def _build_match_keys(
    filings: DataFrame, amendments: DataFrame, owners: DataFrame
) -> DataFrame:
    """Return one row per owner of each amendment and candidate, with its row number (``place``) and ``series``."""
    day_keys = ["issuercik", "form", "filed_on"]
    amendment_dates = _prepare_dated_filings(amendments).selectExpr(
        "issuercik", "form", "explode(array(original_on, filed_on)) AS filed_on"
    )
    candidates = skew_join(
        _prepare_dated_filings(filings),
        amendment_dates.distinct(),
        day_keys,
        "left_semi",
    )
    numbered = with_global_row_number(
        candidates, ["filed_on", "accession_number"], "place"
    )
    filing_owners = materialize(
        skew_join(
            owners.select("accession_number", "rptownercik"),
            numbered,
            ["accession_number"],
        )
    )
    # Two independent 64-bit hashes identify an owner set without collecting it into an array.
    owner_hashes = "bit_xor(xxhash64(1, rptownercik)) AS digest, bit_xor(xxhash64(2, rptownercik)) AS check"
    series = filing_owners.groupBy("accession_number", *day_keys).agg(
        F.expr(f"struct({', '.join(day_keys)}, {owner_hashes}) AS series")
    )
    return skew_join(
        filing_owners, series.select("accession_number", "series"), ["accession_number"]
    )


def resolve_amendment_chains(filings: DataFrame, links: DataFrame) -> DataFrame:
    """Return each filing with the root of its amendment chain and whether it is the current version."""
    roots = find_roots(links, "accession_number", "amended_accession")
    filings_with_root = filings.join(roots, "accession_number", "left").selectExpr(
        "accession_number",
        "filed_on",
        "coalesce(root, accession_number) AS root_accession",
        "coalesce(depth, 0) AS depth",
    )
    # An amendment always follows the filing it restates, so a root is current only if it has no amendments.
    chain_stats = (
        filings_with_root.filter("depth > 0")
        .groupBy("root_accession")
        .agg(
            F.expr("count(*) + 1 AS family_size"),
            F.expr(
                "max(struct(filed_on, accession_number)).accession_number AS in_force"
            ),
        )
    )
    return skew_join(
        filings_with_root, chain_stats, ["root_accession"], "left"
    ).selectExpr(
        "accession_number",
        "root_accession",
        "depth",
        "coalesce(family_size, 1) AS family_size",
        "coalesce(in_force = accession_number, true) AS is_current",
    )


def amendment_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each amendment to the filing it most likely restates."""
    history = History(spark, data_dir)
    return link_amendments(history.filings, history.owners)


def amendment_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each amendment chain to its original filing and flag the current version."""
    history = History(spark, data_dir)
    filings = materialize(history.filings.select(*FILING_COLUMNS))
    return resolve_amendment_chains(filings, link_amendments(filings, history.owners))
