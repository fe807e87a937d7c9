"""Compute a record's score, tier and explanation from its percentiles and metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stakesignal.functions.text import sql_literal
from stakesignal.rules import (
    DEFAULT_RULES,
    ENTITY,
    DEFAULT_REASON,
    ScoringRules,
    Weights,
)
from stakesignal.schemas import RECORD_KEY, SCORE


def entity_adjustment(rules: ScoringRules = DEFAULT_RULES) -> Column:
    """Return the score adjustment that keeps entities from displacing individuals at the top of the ranking."""
    return F.expr(f"IF(owner_type = '{ENTITY}', {rules.entity_adjustment}L, 0L)")


def weighted_score(weights: Weights) -> Column:
    """Sum the weighted percentiles and the owner type adjustment, from left to right."""
    terms = " + ".join(
        f"{weight!r}D * {name}" for name, weight in weights._asdict().items()
    )
    return F.expr(f"{terms} + owner_type_adjustment")


def clip_and_round(score: Column | str) -> Column:
    """Clamp to 0..100 and round half to even at one decimal place.

    ``bround`` operates on a double's decimal representation and would differ in the last digit.
    """
    return F.rint(F.least(F.greatest(score, F.lit(0.0)), F.lit(100.0)) * 10) / 10


def capacity_tier(score: str = SCORE, rules: ScoringRules = DEFAULT_RULES) -> Column:
    """Return the label of the highest tier whose threshold the score meets."""
    *upper, lowest = rules.tiers
    when_clauses = " ".join(
        f"WHEN `{score}` >= {tier.min_score!r}D THEN {sql_literal(tier.label)}"
        for tier in upper
    )
    return F.expr(f"CASE {when_clauses} ELSE {sql_literal(lowest.label)} END")


def why_surfaced(rules: ScoringRules = DEFAULT_RULES) -> Column:
    """Build a sentence listing the reasons that apply to a record."""
    phrases = ", ".join(
        f"IF({condition}, {sql_literal(phrase)}, NULL)"
        for condition, phrase in rules.reasons
    )
    reasons_sql = f"coalesce(nullif(concat_ws(', ', {phrases}), ''), {sql_literal(DEFAULT_REASON)})"
    return F.expr(f"'Surfaced because of ' || {reasons_sql} || '.'")


def score_order() -> list[Column]:
    """Return a deterministic sort order: score descending, with the record key as tiebreaker."""
    return [F.desc(SCORE), *map(F.asc, RECORD_KEY)]


def mean_score(score: str = SCORE) -> Column:
    """Return the mean score aggregate, summing integer tenths so the result is independent of row order."""
    return F.expr(f"sum(bigint(rint(`{score}` * 10))) / (10 * count(`{score}`))")
