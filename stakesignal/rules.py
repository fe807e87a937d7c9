"""Scoring configuration: keyword lists, points, weights, tiers and explanations."""

from dataclasses import dataclass
from typing import NamedTuple

INDIVIDUAL = "Individual"
ENTITY = "Entity"

# Placeholders for a missing name or ticker, so that the record key is never null.
UNKNOWN_NAME = "Nan"
UNKNOWN_TICKER = "NAN"

# Report labels for owners without an address and for a rollup across a dimension.
UNKNOWN_STATE = "Unknown"
ALL = "All"

# Transaction codes of the ownership forms and their labels.
TRANSACTION_TYPES = {
    "P": "Open Market Purchase",
    "S": "Open Market Sale",
    "A": "Grant/Award",
    "M": "Option Exercise",
    "G": "Gift",
    "F": "Tax/Withholding",
    "D": "Disposition to Issuer",
}
OTHER_TYPE = "Other"
PURCHASE, SALE, GRANT, GIFT = (TRANSACTION_TYPES[code] for code in "PSAG")

# Maps each value bucket to its transaction codes, which must match exactly.
VALUE_BUCKETS = {
    "open_market_value": ("P", "S"),
    "grant_award_value": ("A",),
    "option_exercise_value": ("M",),
    "gift_value": ("G",),
}

# Name substrings that identify a trust, fund or company. Spaces are significant: a leading space
# anchors the match to the start of a word, and a trailing space to its end.
ENTITY_FRAGMENTS = (
    " ag",
    " associates",
    " b.v.",
    " bank",
    " bv",
    " capital",
    " co ",
    " co.",
    " company",
    " corp",
    "corp.",
    " corporation",
    " foundation",
    " fund",
    " funds",
    " gmbh",
    " group",
    " holding",
    " holdings",
    " inc",
    "inc.",
    " incorporated",
    " insurance",
    "l.l.c",
    " l.l.p",
    "l.p",
    " l.p.",
    " limited",
    " llc",
    " llc.",
    " llp",
    " lp",
    " ltd",
    "ltd.",
    " management",
    " manager",
    " n.v.",
    " nv",
    " partners",
    " partnership",
    " plc",
    " pte",
    " s.a ",
    " s.a.",
    " trust",
    " ventures",
)


class Role(NamedTuple):
    """A relationship to the issuer. Its points are awarded once if any keyword matches."""

    flag: str
    points: int
    keywords: tuple[str, ...]


# Owner roles and the lowercase substrings used to detect them.
ROLES = (
    Role(
        "is_officer",
        30,
        (
            "ceo",
            "cfo",
            "chair",
            "chief accounting",
            "chief financial",
            "chief legal",
            "chief operating",
            "coo",
            "executive",
            "general counsel",
            "officer",
            "president",
            "principal accounting",
            "principal financial",
        ),
    ),
    Role("is_director", 25, ("director",)),
    Role("is_large_holder", 25, ("10%", "ten percent", "ten-percent", "tenpercent")),
    Role("is_other", 10, ("other",)),
)


class Weights(NamedTuple):
    """The weight of each percentile column in the score. Terms are summed in this order."""

    reported_value_pct: float = 0.35
    open_market_value_pct: float = 0.25
    max_transaction_pct: float = 0.15
    activity_pct: float = 0.10
    role_pct: float = 0.15


class Tier(NamedTuple):
    min_score: float
    label: str


# Tiers from highest to lowest, each with its minimum score.
TIERS = (
    Tier(85, "Tier 1: Very Strong Public Equity Signal"),
    Tier(70, "Tier 2: Strong Public Equity Signal"),
    Tier(50, "Tier 3: Moderate Public Equity Signal"),
    Tier(0, "Tier 4: Limited Public Equity Signal"),
)


class Reason(NamedTuple):
    """An explanation phrase and the SQL predicate that selects the records it applies to."""

    condition: str
    phrase: str


# Explanation phrases, in output order.
REASONS = (
    Reason(
        "owner_type = 'Entity'",
        "reported owner appears to be an entity rather than an individual",
    ),
    Reason(
        "total_reported_transaction_value >= 1000000",
        "high total reported transaction value",
    ),
    Reason(
        "total_reported_transaction_value >= 100000 AND total_reported_transaction_value < 1000000",
        "meaningful reported transaction value",
    ),
    Reason("max_transaction_value >= 500000", "large single reported transaction"),
    Reason(
        "open_market_transaction_value >= 100000",
        "meaningful open-market purchase/sale activity",
    ),
    Reason("role_score >= 30", "officer/director/major-owner relationship"),
    Reason("filing_count >= 3", "multiple SEC filings"),
)
DEFAULT_REASON = "appears in SEC insider data with limited visible transaction signal"


@dataclass(frozen=True)
class ScoringRules:
    """Tunable scoring parameters."""

    entity_fragments: tuple[str, ...] = ENTITY_FRAGMENTS
    roles: tuple[Role, ...] = ROLES
    max_role_score: int = 40
    weights: Weights = Weights()
    entity_adjustment: int = -5
    tiers: tuple[Tier, ...] = TIERS
    reasons: tuple[Reason, ...] = REASONS


DEFAULT_RULES = ScoringRules()
