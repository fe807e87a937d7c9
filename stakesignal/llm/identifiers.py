"""Detect personal identifiers (PII) and extract the lexical patterns around each mention.

Every expression runs in time linear in the text length. Quantifiers are possessive so that long digit
sequences can't overflow the stack, and matches only start at the beginning of a run of matching characters.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from stakesignal.llm.spans import MATCHES_TYPE, prefix_scan, find_all, let


@dataclass(frozen=True)
class Recognizer:
    """A regex detector for one identifier type, accepting matches of ``pattern`` that pass ``is_valid``.

    The pattern must have no capturing groups. Texts that don't contain the literal ``clue`` are skipped.
    """

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column] = F.isnotnull
    clue: str = ""


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _has_valid_octets(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    def passes_luhn_check(digits: Column) -> Column:
        terms = F.transform(F.split(F.reverse(digits), ""), luhn_term)
        checksum = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term)
        return F.when(F.length(digits).between(13, 19), checksum % 10 == 0).otherwise(
            False
        )

    return let(_digits(value), passes_luhn_check)


def _is_phone_number(value: Column) -> Column:
    return F.length(_digits(value)).between(9, 15)


RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        clue="@",
    ),
    Recognizer("ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _has_valid_octets),
    Recognizer("card", r"[0-9](?:[\x20-]?[0-9]){12,}+", _is_card_number),
    Recognizer("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone_number, clue="+"),
)

# Candidate identifiers: email addresses (including obfuscated ones), numbers with six or more digits, and codes.
_ADDRESS_PATTERN = r"(?<![._%+-])[\w.%+-]++(?:@|\x20?[\[(]at[\])]\x20?)[\w-]++(?:(?:\.|\x20?[\[(]dot[\])]\x20?)[\w-]++)*+"
_NUMBER_PATTERN = r"(?=(?:[\x20()./+-]{0,2}+[0-9]){6})[+(]?[0-9]++(?!\w)(?:[\x20()./-]{1,2}[0-9]++(?!\w))*+"
_CODE_PATTERN = (
    r"(?=[A-Za-z_-]{0,8}+[0-9])(?=[\w:-]{6})[A-Za-z0-9]++(?:[:_-]{1,2}[A-Za-z0-9]++)*+"
)
CANDIDATE_PATTERN = rf"(?<!\w)(?:{_ADDRESS_PATTERN}|{_NUMBER_PATTERN}|{_CODE_PATTERN})"
CANDIDATE_LENGTHS = (6, 100)

# Candidates known not to be PII: dates, year ranges and decimal amounts.
NON_PII_PATTERN = (
    r"^(?:(?:19|20)[0-9]{2}[./-][01]?[0-9][./-][0-3]?[0-9]"
    r"|[0-3]?[0-9][./-][0-3]?[0-9][./-](?:19|20)[0-9]{2}"
    r"|(?:1[0-9]|20)[0-9]{2}-(?:1[0-9]|20)[0-9]{2}"
    r"|[0-9]+\.[0-9]{1,2})$"
)

CONTEXT_CHARS = 48


def find_mentions(
    text: Column, recognizers: Sequence[Recognizer] = RECOGNIZERS
) -> Column:
    """Return the recognized identifiers in the text, plus any candidates that don't overlap them.

    Each mention is a struct of ``kind`` and ``match``. ``kind`` is null for candidates.
    """

    def run_recognizer(recognizer: Recognizer) -> Column:
        matches = find_all(text, recognizer.pattern, context=CONTEXT_CHARS)
        matches = F.when(text.contains(recognizer.clue), matches).otherwise(
            F.array().cast(MATCHES_TYPE)
        )
        valid_matches = F.filter(matches, lambda m: recognizer.is_valid(m["value"]))
        return F.transform(
            valid_matches,
            lambda m: build_event(2 * m["start"] + 1, m["end"], recognizer.kind, m),
        )

    def build_event(
        sort_key: Column, covered_end: Column, kind: str | None, match: Column
    ) -> Column:
        fields = {
            "place": sort_key,
            "covers_to": covered_end,
            "kind": F.lit(kind).cast("string"),
            "match": match,
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    def drop_overlapping_candidates(events: Column) -> Column:
        def filter_events(max_ends: Column) -> Column:
            return F.filter(
                events,
                lambda event, i: event["kind"].isNotNull()
                | (F.get(max_ends, i) <= event["match"]["start"]),
            )

        return let(
            prefix_scan(events["covers_to"], F.size(events), F.greatest), filter_events
        )

    # Each candidate sorts by its end offset, after all identifiers starting before it, so a running max finds overlaps.
    candidates = F.filter(
        find_all(text, CANDIDATE_PATTERN, context=CONTEXT_CHARS),
        lambda m: F.length(m["value"]).between(*CANDIDATE_LENGTHS),
    )
    candidate_events = F.transform(
        candidates, lambda m: build_event(2 * m["end"], F.lit(0), None, m)
    )
    events = F.sort_array(F.concat(candidate_events, *map(run_recognizer, recognizers)))
    return F.transform(
        let(events, drop_overlapping_candidates),
        lambda event: event.dropFields("place", "covers_to"),
    )


def normalize_identifier(value: Column) -> Column:
    """Return an identifier's lowercase canonical form: a deobfuscated email address, or just its letters and digits.

    IP addresses and short numbers keep their punctuation, since their digits alone would collide in a large corpus.
    """
    normalized = F.lower(value)
    for word, symbol in (("at", "@"), ("dot", ".")):
        normalized = F.regexp_replace(
            normalized, rf"\x20?[\[(]{word}[\])]\x20?", symbol
        )
    alphanumeric = F.regexp_replace(normalized, "[^a-z0-9]", "")
    keep_punctuation = normalized.rlike(
        r"@|^[0-9]++(?:\.[0-9]++){3}$"
    ) | alphanumeric.rlike("^[0-9]{0,8}$")
    return F.when(keep_punctuation, normalized).otherwise(alphanumeric)


def extract_context_patterns(match: Column) -> Column:
    """The lexical patterns that a mention fits, such as ``me on <number>``, ``card <9999-9999>`` or ``<a9999>``.

    They combine up to two words on a side with the broad form of the mention, or with its exact shape.
    """
    value = match["value"]
    category = F.when(normalize_identifier(value).contains("@"), "<address>").when(
        value.rlike("[A-Za-z]"), "<code>"
    )
    category = category.otherwise("<number>")
    shape = F.concat(
        F.lit("<"),
        F.regexp_replace(F.regexp_replace(value, "[A-Za-z]+", "a"), "[0-9]", "9"),
        F.lit(">"),
    )
    words_before = F.regexp_extract_all(F.lower(match["before"]), F.lit(r"\p{L}+"), 0)
    words_after = F.regexp_extract_all(F.lower(match["after"]), F.lit(r"\p{L}+"), 0)
    second_prev_word, prev_word = (
        F.try_element_at(words_before, F.lit(index)) for index in (-2, -1)
    )
    next_word, second_next_word = (
        F.try_element_at(words_after, F.lit(index)) for index in (1, 2)
    )
    templates = (
        (shape,),
        (prev_word, shape),
        (shape, next_word),
        (prev_word, category),
        (second_prev_word, prev_word, category),
        (category, next_word, second_next_word),
    )

    def render_template(parts: Sequence[Column]) -> Column:
        """Join the parts with spaces, returning null if any context word is missing."""
        return F.concat(
            parts[0], *(token for part in parts[1:] for token in (F.lit(" "), part))
        )

    return F.array_compact(F.array(*map(render_template, templates)))
