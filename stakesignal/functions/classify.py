"""Rule-based classification of owners, roles and transactions."""

import re
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F

from stakesignal.functions.text import contains_any, null_if_missing, sql_literal, strip
from stakesignal.rules import (
    DEFAULT_RULES,
    ENTITY,
    INDIVIDUAL,
    OTHER_TYPE,
    TRANSACTION_TYPES,
    VALUE_BUCKETS,
    ScoringRules,
)


def padded_name(name: Column | str) -> Column:
    """Lowercase, trim and space-pad a name for entity fragment matching."""
    space = F.lit(" ")
    return F.concat(space, strip(F.lower(name)), space)


def owner_type(name: Column | str, rules: ScoringRules = DEFAULT_RULES) -> Column:
    """Return ``Entity`` if the name contains any entity fragment, otherwise ``Individual``."""
    if not rules.entity_fragments:
        return F.lit(INDIVIDUAL)
    # Group regex alternatives by first character, so most positions are rejected after a few comparisons.
    alternatives = (
        f"{re.escape(prefix)}(?:{'|'.join(re.escape(fragment[1:]) for fragment in fragments)})"
        for prefix, fragments in groupby(
            sorted(rules.entity_fragments), key=lambda fragment: fragment[:1]
        )
    )
    return F.when(padded_name(name).rlike("|".join(alternatives)), ENTITY).otherwise(
        INDIVIDUAL
    )


def role_text(*fields: str) -> Column:
    """Concatenate the role fields into one lowercase string.

    Missing fields are replaced with a placeholder so that keywords can't match across them.
    """
    placeholder = F.lit("nan")
    return F.lower(
        F.concat_ws(
            " ", *(F.coalesce(null_if_missing(field), placeholder) for field in fields)
        )
    )


def role_flags(column: str, rules: ScoringRules = DEFAULT_RULES) -> dict[str, Column]:
    """Return one boolean column per role, true if ``column`` contains any of the role's keywords."""
    return {role.flag: contains_any(column, role.keywords) for role in rules.roles}


def role_score(rules: ScoringRules = DEFAULT_RULES) -> Column:
    """Sum the points of the roles whose flag columns are true, capped at ``max_role_score``."""
    points_sql = " + ".join(
        f"IF(`{role.flag}`, {role.points}L, 0L)" for role in rules.roles
    )
    return F.expr(f"least({points_sql}, {rules.max_role_score})")


def normalize_code(code: Column | str) -> Column:
    """Trim and uppercase a transaction code."""
    return F.upper(strip(code))


def transaction_type(code: Column | str) -> Column:
    """Map a transaction code to its label, ignoring case and surrounding whitespace."""
    map_entries = ", ".join(
        f"'{key}', {sql_literal(label)}" for key, label in TRANSACTION_TYPES.items()
    )
    return F.coalesce(
        F.try_element_at(F.expr(f"map({map_entries})"), normalize_code(code)),
        F.lit(OTHER_TYPE),
    )


def bucket_condition_sql(*buckets: str) -> str:
    """Return a SQL predicate matching the transactions in any of the given value buckets.

    Unlike labels, buckets require an exact code match: ``s`` is labelled a sale but matches no bucket.
    """
    codes = ", ".join(
        f"'{code}'" for bucket in buckets for code in VALUE_BUCKETS[bucket]
    )
    return f"coalesce(trans_code IN ({codes}), false)"
