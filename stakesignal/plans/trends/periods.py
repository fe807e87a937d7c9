"""Score each period as an independent population, processing all periods in a single pass."""

from collections.abc import Collection
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakesignal.functions import classify, money
from stakesignal.functions.dates import quarter_label, quarter_of_label
from stakesignal.plans.scoring import rollup
from stakesignal.plans.scoring.scores import score_filings, score_records
from stakesignal.schemas import RECORD_KEY, RECORD_NAMES, SCORE, TIER, TOTAL
from stakesignal.sources.quarters import (
    find_changed_quarters,
    compute_quarter_fingerprints,
)
from stakesignal.sources.store import Store, Table
from stakesignal.sources.tables import Filings, list_landed_quarters, read_filings

SCORE_HISTORY = Table("score_history", partition_by="archive_quarter")

_WINDOW_RANGE_COLUMNS = ("first_end", "last_end")


def score_each_quarter(filings: Filings) -> DataFrame:
    """Score each ``archive_quarter`` independently. Rows are never joined or aggregated across quarters."""
    return score_filings(filings, within=["archive_quarter"])


def backfill_scores(
    store: Store,
    filings: Filings,
    rerun: Collection[str] = (),
    quarters_per_commit: int = 8,
) -> None:
    """Score quarters with new or changed input, plus those in ``rerun``. Other partitions are left unchanged."""
    fingerprints = compute_quarter_fingerprints(store, "filings", filings)
    scored_fingerprints = store.progress.get("scored_input", {})
    pending = sorted(
        {*find_changed_quarters(fingerprints, scored_fingerprints), *rerun}
    )
    while pending or SCORE_HISTORY not in store:
        quarters, pending = pending[:quarters_per_commit], pending[quarters_per_commit:]
        store.replace(
            SCORE_HISTORY, score_each_quarter(filings.landed_in(quarters)), quarters
        )
        scored_fingerprints = scored_fingerprints | {
            quarter: fingerprints[quarter]
            for quarter in quarters
            if quarter in fingerprints
        }
        store.commit(scored_input=scored_fingerprints)


def _summarize_window_ranges(length: int, cleaned: Filings) -> Filings:
    """Summarize each filing once per range of trailing windows that contain the same rows of that filing.

    A single-quarter filing has one range; any other filing has one per window. An owner's ``ages``
    is a bitmask of the quarters with rows, indexed backward from the end of the range's first window.
    """

    def with_window_ranges(df: DataFrame) -> DataFrame:
        exploded = df.withColumn(
            "age", F.expr(f"explode(sequence(0, IF(in_one_quarter, 0, {length - 1})))")
        )
        range_bounds = (
            "quarter + age AS first_end",
            f"quarter + IF(in_one_quarter, {length - 1}, age) AS last_end",
        )
        return exploded.selectExpr("* EXCEPT (quarter, in_one_quarter)", *range_bounds)

    issuers, owners, lines = cleaned.map(with_window_ranges)
    issuers, owners, lines = rollup.summarize_filings(
        Filings(issuers.drop("age"), owners, lines.drop("age"))
    )
    owners = owners.groupBy("filing", "person_name", *_WINDOW_RANGE_COLUMNS).agg(
        F.expr("sum(owner_rows) AS owner_rows"),
        F.expr("max(role_score) AS role_score"),
        F.expr("bit_or(shiftleft(1L, age)) AS ages"),
    )
    return Filings(issuers, owners, lines)


def score_trailing_windows(filings: Filings, length: int = 4) -> DataFrame:
    """Score a trailing window of ``length`` quarters for each ``end_quarter`` that has owner rows.

    Links are pre-aggregated by record and window range. Only the aggregates are exploded per window, after the last shuffle.
    """
    has_owner_rows = F.col("end_quarter").isin(list_landed_quarters([filings.owners]))
    with_quarter = filings.map(
        lambda df: df.withColumn("quarter", quarter_of_label("archive_quarter"))
    )
    cleaned = rollup.materialize_filings(
        rollup.clean_filings(with_quarter, ["quarter"])
    )
    filing_quarters = reduce(
        DataFrame.union, (df.select("filing", "quarter") for df in cleaned)
    )
    single_quarter_flags = filing_quarters.groupBy("filing").agg(
        F.expr("min(quarter) = max(quarter) AS in_one_quarter")
    )
    links = rollup.link_tables(
        cleaned,
        _WINDOW_RANGE_COLUMNS,
        partial(_summarize_window_ranges, length),
        single_quarter_flags,
    )
    group_keys = ["end_quarter", *RECORD_NAMES]
    bands = rollup.bands_of(cleaned)
    agg_exprs = "count(nullif(filing, '')) AS filing_count", "bit_or(ages) AS ages"
    records = (
        rollup.aggregate_links(
            links, [*_WINDOW_RANGE_COLUMNS, *RECORD_NAMES, *bands], *agg_exprs
        )
        .repartition(*RECORD_NAMES)
        .withColumn("window_end", F.explode(F.sequence(*_WINDOW_RANGE_COLUMNS)))
        .withColumn("end_quarter", quarter_label("window_end"))
        .filter(has_owner_rows)
        .groupBy(*group_keys, *bands)
        .agg(
            *(money.total(name).alias(name) for name in rollup.SUM_MEASURES),
            *(
                F.sum(name).alias(name)
                for name in ("transaction_count", "filing_count")
            ),
            *(
                F.max(name).alias(name)
                for name in ("max_transaction_value", "role_score")
            ),
            F.expr(
                "bigint(bit_count(bit_or(shiftleft(ages, window_end - first_end)))) AS active_quarters"
            ),
        )
        .transform(
            money.rounded,
            group_keys,
            *rollup.SUM_MEASURES,
            rests=rollup.REMAINDER_COLUMNS,
        )
    )
    scores = score_records(
        records.withColumn("owner_type", classify.owner_type("person_name")),
        ["end_quarter"],
    )
    return scores.select(
        "end_quarter",
        *RECORD_KEY,
        TOTAL,
        "filing_count",
        "active_quarters",
        SCORE,
        TIER,
    )


def quarterly_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rerun: Collection[str] = (),
) -> DataFrame:
    """Backfill and return the score history, scoring each landed quarter as an independent population."""
    store = Store(spark, output_dir)
    backfill_scores(store, read_filings(spark, data_dir), rerun)
    return store.read(SCORE_HISTORY)


def trailing_year_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score a rolling one-year window, so old activity ages out but one inactive quarter does not drop a record."""
    return score_trailing_windows(read_filings(spark, data_dir))
