"""Define a screen, a configuration of the six filters. Screening never recomputes percentiles or scores."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import and_

from pyspark.errors import IllegalArgumentException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stakesignal.rules import INDIVIDUAL
from stakesignal.schemas import SCORE, TIER

DEFAULT_MIN_SCORE = 50


class BadPatternError(ValueError):
    """Raised when a search pattern is not a valid regular expression."""


@dataclass(frozen=True)
class Screen:
    """User-defined filters on the scored table. A record must pass every filter.

    ``owner_types`` defaults to individuals, or to all types if the table has no individuals; ``tiers``
    defaults to all. An empty list matches nothing. Search patterns are Java regular expressions, or
    plain text if ``literal`` is set. They are unanchored and case-insensitive; empty patterns are ignored.
    """

    owner_types: Sequence[str] | None = None
    tiers: Sequence[str] | None = None
    min_score: float = DEFAULT_MIN_SCORE
    search_name: str | None = None
    search_company: str | None = None
    search_ticker: str | None = None
    literal: bool = False

    def condition(self, spark: SparkSession) -> Column:
        """Combine the filters into one predicate. If ``owner_types`` is unset, all types match."""
        allowed_values = {"owner_type": self.owner_types, TIER: self.tiers}
        searches = {
            "person_name": self.search_name,
            "company_name": self.search_company,
            "ticker": self.search_ticker,
        }
        filters = [F.col(SCORE) >= self.min_score]
        filters += [
            F.col(name).isin(list(values))
            for name, values in allowed_values.items()
            if values is not None
        ]
        filters += [
            F.col(name).rlike(self._pattern(spark, text))
            for name, text in searches.items()
            if text
        ]
        return reduce(and_, filters)

    def with_default_types(self, owner_types: Sequence[str] | None) -> "Screen":
        return (
            replace(self, owner_types=owner_types) if self.owner_types is None else self
        )

    def _pattern(self, spark: SparkSession, text: str) -> str:
        """Build a case-insensitive regex, validating it with Java's regex engine before a task can fail on it."""
        java_pattern = getattr(spark._jvm, "java.util.regex.Pattern")
        pattern = java_pattern.quote(text) if self.literal else text
        try:
            java_pattern.compile(pattern)
        except IllegalArgumentException as error:
            raise BadPatternError(
                f"{text!r} is not a valid regular expression"
            ) from error
        return "(?iu)" + pattern


def default_owner_types(scores: DataFrame) -> list[str] | None:
    """Return ``[INDIVIDUAL]`` if the scores contain any individuals, otherwise ``None`` (no filter)."""
    return (
        None
        if scores.filter(F.col("owner_type") == INDIVIDUAL).isEmpty()
        else [INDIVIDUAL]
    )


def apply_screen(scores: DataFrame, screen: Screen = Screen()) -> DataFrame:
    """Return the scored records that match the screen."""
    if screen.owner_types is None:
        screen = screen.with_default_types(default_owner_types(scores))
    return scores.filter(screen.condition(scores.sparkSession))
