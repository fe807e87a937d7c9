"""Detect secrets in text using known regex patterns and Shannon entropy.

The scan is a single projection of built-in functions, so it needs no shuffle or Python UDFs.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from math import log2
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stakesignal.llm.corpus import text_or_empty
from stakesignal.llm.spans import find_all, let


@dataclass(frozen=True)
class SecretPattern:
    """Pattern for one secret type: a ``value`` of at least ``min_length`` characters after the prefix ``lead``.

    Both are regular expressions without capturing groups. The reported span includes the prefix.
    """

    kind: str
    value: str
    min_length: int
    lead: str = ""


@dataclass(frozen=True)
class CharacterClass:
    """Entropy threshold for strings over ``alphabet``: some ``window`` must reach ``min_entropy`` bits per character.

    A string shorter than the window is scored as a whole, with the threshold scaled by ``log2(length) / log2(window)``.
    """

    name: str
    alphabet: str
    window: int
    min_entropy: float


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        "[A-Za-z0-9+/_.=-]+",
        6,
        lead=r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""",
    ),
    SecretPattern("access", "AKIA[A-Z0-9]+", 20),
    SecretPattern("hex", "[0-9a-f]{24,}", 24),
)

# Smallest alphabet first. Each threshold is about two standard deviations below the entropy of a random window.
CHARACTER_CLASSES = (
    CharacterClass("hex", digits + "abcdefABCDEF", 16, 2.8),
    CharacterClass("upper", digits + ascii_uppercase, 20, 3.5),
    CharacterClass("lower", digits + ascii_lowercase, 20, 3.5),
    CharacterClass("base64", digits + ascii_letters + "+/_-=", 20, 3.75),
)

_WORDS = (
    r"(?:[A-Z]?[a-z]{2,}+|[A-Z]++(?![a-z0-9])|[0-9]{1,4}+(?![A-Za-z0-9])|[+/_=-])++"
)

# A run of 16+ same-case letters is not a word if it has seven consecutive consonants or a rare letter in a cluster.
_CONSONANT = "[b-df-hj-np-tv-xz]"
_UNPRONOUNCEABLE = (
    r"(?:(?<![a-z])(?=[a-z]{16})|(?<![A-Z])(?=[A-Z]{16}))"
    rf"(?i:[a-z]{{0,64}}?(?:{_CONSONANT}{{7}}|q[a-tv-z]|[jv](?![lr]){_CONSONANT}|{_CONSONANT}x|x[bdgjkmnrvwxz]))"
)

# Known false positives of the entropy check.
ALLOW_LIST = (
    r"^[0-9+/_-]+$",  # numbers, dates and telephone numbers
    rf"^(?!.*{_UNPRONOUNCEABLE}){_WORDS}$",  # words, names and paths
    r"^(?i)[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}$",  # UUIDs
    r"^sha(?:256|384|512)-",  # integrity digests
    r"(?i)example|placeholder|changeme|abcdefgh|01234567|12345678",  # placeholders and sequential characters
)

ENTROPY_PATTERN = SecretPattern("entropy", "[A-Za-z0-9+/_-]{16,}={0,2}", 16)


def scan_secrets(
    docs: DataFrame,
    patterns: Sequence[SecretPattern] = SECRET_PATTERNS,
    char_classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Add or replace the ``secrets`` column, an array of (``kind``, ``start``, ``end``) spans.

    Each pattern yields its leftmost non-overlapping matches. Any other long token is reported as
    ``entropy`` if it meets the threshold of the narrowest character class that covers it and matches
    no allow-list entry. The allow-list does not apply to ``patterns``. Offsets are zero-based,
    end-exclusive and measured in code points. Spans are sorted by start, then by order in ``patterns``.

    Null and empty texts produce no spans, and long texts are not truncated. Rows are scanned
    independently, regardless of ids, duplicates or other columns. Empty input returns no rows.
    """
    text = text_or_empty()
    candidates = F.filter(
        _find_pattern_matches(text, ENTROPY_PATTERN),
        lambda match: _looks_random(match["value"], char_classes, allow_list),
    )
    pattern_spans = [
        _tag_spans(_find_pattern_matches(text, pattern), pattern.kind, priority)
        for priority, pattern in enumerate(patterns)
    ]
    spans = F.sort_array(
        F.concat(
            *pattern_spans, _tag_spans(candidates, ENTROPY_PATTERN.kind, len(patterns))
        )
    )
    return docs.withColumn("secrets", let(spans, _drop_nested_entropy_spans))


def peak_entropy(value: Column, alphabet: str, window_size: int) -> Column:
    """Return the maximum sliding-window Shannon entropy of a string over ``alphabet``, or 0 if no full window fits.

    The entropy is ``log2(window_size) - sum(c * log2(c)) / window_size`` over the character counts c.
    Each step only changes the counts of the incoming and outgoing characters, so the sum is updated
    incrementally.
    """
    terms = [count * log2(count) if count else 0.0 for count in range(window_size + 2)]
    term_deltas = F.lit([next_term - term for term, next_term in zip(terms, terms[1:])])

    def build_state(counts: Column, total: Column, peak: Column) -> Column:
        return F.struct(
            counts.alias("counts"), total.alias("total"), peak.alias("peak")
        )

    def scan_windows(codes: Column) -> Column:
        def update_state(state: Column, index: Column) -> Column:
            incoming = F.get(codes, index)
            outgoing = F.coalesce(F.get(codes, index - window_size), F.lit(-1))
            counts = F.transform(
                state["counts"],
                lambda count, code: count
                + (code == incoming).cast("int")
                - (code == outgoing).cast("int"),
            )
            increment = F.get(term_deltas, F.get(state["counts"], incoming))
            decrement = F.coalesce(
                F.get(term_deltas, F.get(state["counts"], outgoing) - 1), F.lit(0.0)
            )
            total = state["total"] + F.when(incoming == outgoing, 0.0).otherwise(
                increment - decrement
            )
            entropy = F.when(
                index >= window_size - 1, log2(window_size) - total / window_size
            )
            return build_state(counts, total, F.greatest(state["peak"], entropy))

        initial_state = build_state(
            F.array_repeat(F.lit(0), len(alphabet)), F.lit(0.0), F.lit(0.0)
        )
        return F.aggregate(
            F.sequence(F.lit(0), F.size(codes) - 1),
            initial_state,
            update_state,
            lambda state: state["peak"],
        )

    return let(
        F.transform(
            F.split(value, ""), lambda char: F.instr(F.lit(alphabet), char) - 1
        ),
        scan_windows,
    )


def _shannon_entropy(value: Column) -> Column:
    """Return the Shannon entropy of a non-empty string, in bits per character."""
    length = F.length(value)
    counts = F.transform(
        F.split(value, ""), lambda char: length - F.length(F.replace(value, char))
    )
    return (
        F.log2(length)
        - F.aggregate(counts, F.lit(0.0), lambda total, count: total + F.log2(count))
        / length
    )


def _looks_random(
    value: Column, char_classes: Sequence[CharacterClass], allow_list: Sequence[str]
) -> Column:
    is_random = F.when(
        reduce(
            lambda acc, pattern: acc | value.rlike(pattern), allow_list, F.lit(False)
        ),
        False,
    )
    length = F.length(value)
    for char_class in char_classes:
        in_alphabet = F.translate(value, char_class.alphabet, "") == ""
        has_high_entropy = _shannon_entropy(value) >= char_class.min_entropy * F.log2(
            length
        ) / log2(char_class.window)
        has_high_entropy_window = (
            peak_entropy(value, char_class.alphabet, char_class.window)
            >= char_class.min_entropy
        )
        is_random = is_random.when(
            in_alphabet,
            F.when(length < char_class.window, has_high_entropy).otherwise(
                has_high_entropy_window
            ),
        )
    return is_random.otherwise(False)


def _find_pattern_matches(text: Column, pattern: SecretPattern) -> Column:
    matches = find_all(text, pattern.value, pattern.lead)
    return F.filter(matches, lambda span: F.length(span["value"]) >= pattern.min_length)


def _tag_spans(matches: Column, kind: str, priority: int) -> Column:
    def tag_span(span: Column) -> Column:
        fields = {
            "start": span["start"],
            "order": F.lit(priority),
            "end": span["end"],
            "kind": F.lit(kind),
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    return F.transform(matches, tag_span)


def _drop_nested_entropy_spans(spans: Column) -> Column:
    """Drop entropy spans that are contained in the preceding span."""

    def should_keep(span: Column, index: Column) -> Column:
        return (span["kind"] != ENTROPY_PATTERN.kind) | (
            span["end"] > F.coalesce(F.get(spans, index - 1)["end"], F.lit(0))
        )

    def select_output_fields(span: Column) -> Column:
        return F.struct(*(span[name].alias(name) for name in ("kind", "start", "end")))

    return F.transform(F.filter(spans, should_keep), select_output_fields)
