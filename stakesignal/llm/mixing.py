"""Mix sources to target weights using capped water-filling and seeded sampling.

A source's *size* is its word count, and its *epochs* are the number of passes the mix makes over it.
Sources are never collected to the driver, so there may be any number of them.
"""

from collections.abc import Sequence
from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stakesignal.llm.corpus import WHITE_SPACE, text_or_empty
from stakesignal.operators.joins import lookup_join
from stakesignal.operators.lineage import materialize
from stakesignal.operators.ordering import (
    with_global_row_number,
    with_running_aggregates,
)

BUDGET = 1.5
MAX_EPOCHS = 2
SEED = 0

# Number of states kept at each step of the beam search that closes a source's remaining gap to its target.
BEAM_WIDTH = 32


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle`` round-robin, in code point order with nulls last."""
    sources = with_global_row_number(
        docs.select(_source()).distinct(), [F.asc_nulls_last("source")], "place"
    )
    cycle_index = ((F.col("place") - 1) % len(cycle)).cast("int")
    return sources.select(
        "source",
        F.get(F.lit([float(weight) for weight in cycle]), cycle_index).alias("weight"),
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = BUDGET,
    max_epochs: int = MAX_EPOCHS,
    seed: int = SEED,
) -> DataFrame:
    """Compute how many copies of each document go into the mix.

    Returns one row per document: ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``, ``source``, ``copies``.

    A total of ``budget`` times the corpus word count is allocated by ``weights`` (``source``, ``weight``).
    Each source is capped at ``max_epochs`` times its size, and the excess is redistributed by weight.
    A source at 1.4 epochs contributes every document once, then samples documents in a seeded order while
    they fit. A few are then added or removed to close the gap, so a source always ends within half a
    document of its target, and usually within a word. Texts are counted in full and never truncated.

    A null source is treated as a regular source. Sources with no positive weight or no words get no
    allocation. Null and empty texts have size 0. Rows with the same id and text all count, and are sampled
    together as one document; a null id is treated as a regular id. The result is independent of
    row order and partitioning. Other columns are ignored, and empty input returns no rows.
    """
    doc_sizes = _compute_document_sizes(docs, seed)
    with_quotas = lookup_join(
        doc_sizes,
        _compute_source_quotas(doc_sizes, weights, budget, max_epochs),
        ["origin"],
    )
    copies = _copy_count().alias("copies")
    sampled_words = (_copy_count() * F.col("size")).alias("taken")
    return with_quotas.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "origin.source",
        copies,
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = BUDGET,
    max_epochs: int = MAX_EPOCHS,
    seed: int = SEED,
) -> DataFrame:
    """Build the mix described by ``plan_mix``: one row per copy, numbered from 0 in a new or replaced ``epoch`` column."""
    quotas = _compute_source_quotas(
        _compute_document_sizes(docs, seed), weights, budget, max_epochs
    )
    with_quotas = lookup_join(
        docs.select(
            _source_join_key(), _sampling_key(seed), F.struct("*").alias("doc")
        ),
        quotas,
        ["origin"],
    )
    epoch = F.explode(
        F.slice(F.sequence(F.lit(0), F.lit(max_epochs)), 1, _copy_count())
    ).alias("epoch")
    return with_quotas.select(
        F.col("doc").dropFields("epoch").alias("doc"), epoch
    ).select("doc.*", "epoch")


def allocate_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Add each source's ``target`` word count to a materialized DataFrame of ``source_size`` and ``weight``.

    The water-filling *level* is the number of words per unit of weight. Each iteration clamps the sources
    that reach their cap and raises the level for the rest, until no more sources are clamped.
    """
    cap = F.col("source_size").cast("double") * max_epochs
    level = 0.0
    while True:
        is_capped = F.col("weight") * level >= cap
        remaining_budget = F.sum("source_size") * budget - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        next_level = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, F.col("weight"))))
        ).first()[0]
        if next_level is None or next_level <= level:
            return sources.withColumn("target", F.least(F.col("weight") * level, cap))
        level = next_level


def _compute_document_sizes(docs: DataFrame, seed: int) -> DataFrame:
    word_count = (
        F.regexp_count(text_or_empty(), F.lit(f"[^{WHITE_SPACE}]+"))
        .cast("bigint")
        .alias("size")
    )
    return materialize(
        docs.select("doc_id", _source_join_key(), _sampling_key(seed), word_count)
    )


def _compute_source_quotas(
    doc_sizes: DataFrame, weights: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Compute each source's ``target``, full epoch count (``whole``), and the cutoff and swaps for its partial epoch."""
    source_sizes = doc_sizes.groupBy("origin").agg(F.sum("size").alias("source_size"))
    weights = weights.groupBy(_source_join_key()).agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources = materialize(
        source_sizes.join(weights, "origin", "left").withColumn(
            "weight", F.greatest("weight", F.lit(0.0))
        )
    )
    full_epochs = F.coalesce(
        F.floor(F.try_divide("target", "source_size")), F.lit(0)
    ).cast("int")
    targets = allocate_targets(sources, budget, max_epochs).withColumn(
        "whole", full_epochs
    )

    shortfalls = targets.selectExpr(
        "origin", "target - whole * source_size AS missing"
    ).filter("missing > 0")
    sample_pool = (
        lookup_join(doc_sizes, shortfalls, ["origin"])
        .groupBy("origin", "missing", "draw")
        .agg(F.sum("size").alias("size"))
    )
    # Use about sqrt(n) blocks of sqrt(n) documents so that both levels of the running sum stay small.
    block_width = 2**63 // (isqrt(doc_sizes.count()) + 2)
    running_totals = with_running_aggregates(
        sample_pool.withColumn("reached", F.col("size")),
        ["origin"],
        "draw",
        block_width,
        {"reached": F.sum},
    )
    # For each size, the nearest document on either side of the cutoff is a swap candidate.
    # There are few distinct sizes: n of them require at least n * n / 2 words.
    swap_candidates = running_totals.groupBy(
        "origin", "size", F.expr("reached > missing AS is_left")
    ).agg(
        F.expr("min(IF(reached > missing, draw, -draw)) AS turn"),
        F.expr("max(missing - (reached - size)) AS gap"),
    )
    cutoffs = swap_candidates.groupBy("origin").agg(
        F.expr("min(turn) FILTER (WHERE is_left) AS first_left"),
        F.expr("max(gap) FILTER (WHERE is_left) AS gap"),
        F.expr(
            "sort_array(collect_list(struct(NOT is_left, turn, IF(is_left, size, -size) AS words))) AS spares"
        ),
    )
    return materialize(
        targets.join(
            cutoffs.select("origin", "first_left", _search_sample_swaps()),
            "origin",
            "left",
        )
    )


def _search_sample_swaps() -> Column:
    """Beam search for the documents to add or remove to close the ``gap``, stopping early on an exact fit."""

    def build_state_sql(gap: str, keys: str) -> str:
        return f"named_struct('miss', abs({gap}), 'swaps', size({keys}), 'gap', {gap}, 'draws', {keys})"

    next_state_sql = build_state_sql(
        "own.gap - spare.words", "array_append(own.draws, abs(spare.turn))"
    )
    successors_sql = f"transform(choices, own -> {next_state_sql})"
    return F.expr(f"""aggregate(
            spares,
            array({build_state_sql("gap", "CAST(array() AS array<bigint>)")}),
            (choices, spare) -> IF(choices[0].miss <= 0.5, choices, slice(sort_array(choices || {successors_sql}), 1, {BEAM_WIDTH})),
            choices -> choices[0].draws) AS swapped""")


def _copy_count() -> Column:
    return F.expr(
        "whole + IF((draw < first_left) <> array_contains(swapped, draw), 1, 0)"
    )


def _source() -> Column:
    return F.col("source").cast("string").alias("source")


def _source_join_key() -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return F.struct(_source()).alias("origin")


def _sampling_key(seed: int) -> Column:
    """Return a seeded hash that determines a document's position in the sampling order."""
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), F.col("doc_id"), text_or_empty()), 1
    ).alias("draw")
