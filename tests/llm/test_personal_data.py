"""Tests for PII detection and redaction. All addresses, numbers and names are synthetic."""

import random
import re
import time
from collections import Counter, defaultdict
from hashlib import sha256
from math import prod

import pytest
from pyspark.sql import functions as F

from stakesignal.llm.bootstrapping import BootstrapSettings, bootstrap
from stakesignal.llm.personal_data import (
    collect_mentions,
    find_personal_data,
    learn_identifiers,
    redact,
)
from stakesignal.llm.queries import personal_data_findings
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    uses_python_workers,
)
from tests.support import assert_same_rows, make_df, read_rows


def extract_digits(value):
    return [int(char) for char in value if char.isdigit()]


def is_card(value):
    digits = extract_digits(value)[::-1]
    checksum = sum(digits[0::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and checksum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_report(doc_id, text):
    spans = {
        kind: [
            f"{kind}:{match.start()}:{match.end()}"
            for match in re.finditer(pattern, text or "")
            if is_valid(match[0])
        ]
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
    }
    joined_spans = ",".join(
        span for kind_spans in spans.values() for span in kind_spans
    )
    return (
        doc_id,
        *map(len, spans.values()),
        sha256(joined_spans.encode()).hexdigest(),
        joined_spans,
    )


def drop_learned_spans(report):
    return report.withColumn(
        "spans", F.regexp_replace("spans", ",?likely_.*", "")
    ).drop("n_learned")


def collect_learned_values(findings):
    return {
        row.text[span.start : span.end]: span.kind
        for row in findings.collect()
        for span in row.personal_data
        if span.learned
    }


def test_rule_based_spans_match_reference_regexes(spark, tmp_path):
    rng = random.Random(3)
    fragments = [
        "jo",
        "x_y",
        "%",
        "@",
        "@",
        ".",
        ".",
        "-",
        " ",
        " ",
        "+",
        "(",
        ")",
        "\n",
        "é",
        "\U0001f600",
        "a@b.test",
        "0",
        "7",
        "255",
        "256",
        "000012",
        "10.0.",
        "1.2.3.4",
        "4111111111111111",
        "4111 1111 1111 1111",
        "+1 555",
        "0100 99",
    ]
    rows = [(doc_id, "".join(rng.choices(fragments, k=40))) for doc_id in range(600)]
    rows += [
        (600, "a@b.c_d@e.f%g@h.i"),
        (601, f"{LONG_TEXT} jo@mail.test"),
        (602, "9" * 30 + ".1.1.1"),
        *EDGE_CASE_ROWS,
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    report = personal_data_findings(spark, str(tmp_path))
    assert not uses_python_workers(report)
    expected = [reference_report(*row) for row in rows]
    assert all(
        sum(row[kind_index] for row in expected) > 20 for kind_index in range(1, 5)
    )
    assert_same_rows(drop_learned_spans(report), expected)


def test_sample_corpus_keeps_rule_based_spans_and_learns_only_card_numbers(
    spark, data_root
):
    data_dir = str(data_root / "sf0.1")
    texts = {row["doc_id"]: row["text"] for row in read_rows(data_dir, "documents")}
    report = personal_data_findings(spark, data_dir)
    assert_same_rows(
        drop_learned_spans(report), [reference_report(*row) for row in texts.items()]
    )
    for row in report.filter("n_learned > 0").collect():
        for kind, start, end in re.findall(r"likely_(\w+):(\d+):(\d+)", row.spans):
            assert kind == "card" and re.fullmatch(
                r"\d{16}", texts[row.doc_id][int(start) : int(end)]
            )


def test_long_runs_and_dense_texts_take_linear_time(spark):
    texts = ["a" * 400_000 + " @", "1" * 400_000, "1 " * 200_000, "1." * 200_000]
    texts += ["x@" + "a." * 200_000, "j@k.l " * 20_000]
    start_time = time.monotonic()
    span_counts = find_personal_data(documents(spark, enumerate(texts))).select(
        "doc_id", F.size("personal_data")
    )
    assert_same_rows(span_counts, enumerate([0, 0, 0, 50_000, 1, 20_000]))
    assert time.monotonic() - start_time < 120


@pytest.fixture(scope="module")
def letters(spark):
    """Build documents where the contexts of seed phone numbers reveal a local format, which in turn reveals a new context."""
    texts = [f"Ring me on +44 20 7946 0{number}." for number in range(100, 112)]
    texts += [f"Ring me on 555-010-{number} today" for number in range(2000, 2008)]
    texts += [f"pager 555-010-{number}" for number in range(3000, 3008)]
    texts += [
        "pager (0)77 0090 0123",
        "In the margin: 077/0090/0123",
        "Ring me on 2025-03-04",
    ]
    texts += [f"Please write to user{number}@mail.test" for number in range(6)]
    texts += ["Please write to kim [at] mail [dot] test", "cc user3(at)mail(dot)test"]
    texts += [f"invoice {number}" for number in range(70_000_000, 70_000_020)]
    texts += ["host 10.20.30.40", "item 10203040"]
    return documents(
        spark,
        [
            (doc_id, f"{generate_text(doc_id, 9)} {text}")
            for doc_id, text in enumerate(texts)
        ],
    )


def test_patterns_discover_unseen_identifiers_over_several_rounds(letters):
    phone_numbers = [
        f"555-010-{number}" for number in (*range(2000, 2008), *range(3000, 3008))
    ]
    expected = dict.fromkeys(
        [*phone_numbers, "(0)77 0090 0123", "077/0090/0123"], "phone"
    )
    expected |= dict.fromkeys(
        ["kim [at] mail [dot] test", "user3(at)mail(dot)test"], "email"
    )
    assert collect_learned_values(find_personal_data(letters)) == expected

    instances, patterns = learn_identifiers(collect_mentions(letters))
    rounds = dict(instances.select("instance", "round").collect())
    assert [
        rounds[number]
        for number in ("442079460100", "5550102000", "5550103000", "07700900123")
    ] == [0, 1, 2, 3]
    assert {"me on <number>", "<999-999-9999>", "pager <number>"} <= {
        row.pattern for row in patterns.collect()
    }


def test_custom_seeds_bootstrap_new_kind_and_duplicates_add_no_support(spark):
    texts = [f"Patient record QX{number}" for number in range(41_000, 41_006)]
    texts += ["Dial +44 20 7946 0100"] * 50 + ["Dial 555-010-2000"]
    seeds = [("patient", f"qx-{number}") for number in range(41_000, 41_004)]
    seeds += [(None, "5550102000"), ("patient", None)]
    findings = find_personal_data(
        documents(spark, enumerate(texts)),
        make_df(spark, seeds, "kind string, value string"),
    )
    assert collect_learned_values(findings) == {
        f"QX{number}": "patient" for number in range(41_000, 41_006)
    }


def reference_bootstrap(edges, seeds, settings):
    labels = {
        instance: (kind, 1.0, 0) for instance, kind in sorted(seeds, reverse=True)
    }
    instances_by_pattern = defaultdict(set)
    for pattern, instance in edges:
        instances_by_pattern[pattern].add(instance)
    while True:
        error_probs = defaultdict(lambda: defaultdict(list))
        for instances in instances_by_pattern.values():
            weights = Counter()
            for instance in instances & labels.keys():
                weights[labels[instance][0]] += round(labels[instance][1] * 1e6)
            kind = min(weights, key=lambda name: (-weights[name], name), default=None)
            support = weights[kind] / 1e6
            conflicting_support = (weights.total() - weights[kind]) / 1e6
            unlabelled = instances - labels.keys()
            penalty = (
                settings.prior_doubt
                + settings.rival_weight * conflicting_support
                + settings.unknown_weight * len(unlabelled)
            )
            if (
                support >= settings.min_support
                and support / (support + penalty) >= settings.min_confidence
            ):
                for instance in unlabelled:
                    error_probs[instance][kind].append(penalty / (support + penalty))
        if not error_probs:
            return labels
        current_round = max(round_number for *_, round_number in labels.values()) + 1
        for instance, probs_by_kind in error_probs.items():
            penalty, kind = min(
                (round(prod(probs), 9), kind) for kind, probs in probs_by_kind.items()
            )
            labels[instance] = kind, settings.damping * (1 - penalty), current_round


def test_bootstrap_scores_match_reference(spark, no_broadcasts):
    rng = random.Random(5)
    edges = [
        (f"p{pattern}", f"i{3 * pattern + rng.randrange(14)}")
        for pattern in range(70)
        for _ in range(9)
    ]
    edges += [("hot", f"i{number}") for number in range(200)]
    edges += [
        (kind, instance)
        for kind in "ab"
        for instance in (f"{kind}1", f"{kind}2", f"{kind}3", "tied")
    ]
    seeds = [
        (f"i{number}", "abc"[number // 75]) for number in rng.sample(range(220), 55)
    ]
    seeds += [(f"{kind}{number}", kind) for kind in "ab" for number in (1, 2, 3)] + [
        ("a1", "b")
    ]
    expected = reference_bootstrap(edges, seeds, BootstrapSettings())
    assert (
        expected["tied"][0] == "a"
        and max(round_number for *_, round_number in expected.values()) > 2
    )
    result = bootstrap(
        make_df(spark, edges, "pattern string, instance string"),
        make_df(spark, seeds, "instance string, kind string"),
    )
    actual = {
        row.instance: (row.kind, pytest.approx(row.confidence, abs=1e-4), row.round)
        for row in result[0].collect()
    }
    assert actual == expected


def test_edge_case_rows_keep_their_columns_and_can_be_redacted(spark):
    pii_text = "\U0001f600 jo@mail.test,\n+1 10.20.30.40 77 or 4111-1111-1111-1111"
    rows = [*EDGE_CASE_ROWS, (1, pii_text), (1, pii_text), (None, "10.0.0.1 is up")]
    docs = documents(spark, rows).withColumns(
        {"personal_data": F.lit(1), "spans": F.lit(2), "kind": F.lit(3)}
    )
    findings = find_personal_data(docs)
    assert findings.columns == docs.columns
    redacted_text = "\U0001f600 [email],\n[phone] or [card]"
    assert_same_rows(
        redact(findings).select("doc_id", "text"),
        [*EDGE_CASE_ROWS, (1, redacted_text), (1, redacted_text), (None, "[ip] is up")],
    )
    assert find_personal_data(docs.limit(0)).count() == 0
