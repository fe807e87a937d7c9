"""Bootstrap labels from a few seed instances over a bipartite graph of patterns and instances.

Each round scores the patterns by the labelled instances they match, then uses the trusted patterns to
label their remaining instances (Agichtein and Gravano, *Snowball*, 2000). Labels (``kind``) are mutually
exclusive: an instance with one label is negative evidence for every other, which limits semantic drift.
"""

from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakesignal.operators.joins import lookup_join, sparse_join
from stakesignal.operators.lineage import materialize, release


@dataclass(frozen=True)
class BootstrapSettings:
    """Thresholds and weights for trusting patterns and scoring the instances they label.

    A pattern's *support* is the total confidence of its instances with its top label. Its confidence
    is ``support / (support + penalty)``. The penalty starts at ``prior_doubt`` and grows by ``rival_weight``
    for an instance with another label and by ``unknown_weight`` for an unlabelled one. The latter is small
    because seeds are sparse: most true instances of a label are expected to be unlabelled.
    """

    min_support: float = 3.0
    min_confidence: float = 0.7
    prior_doubt: float = 0.5
    rival_weight: float = 2.0
    unknown_weight: float = 0.02
    # Maximum confidence of a learned instance. Seeds have confidence 1.
    damping: float = 0.9


class BootstrapResult(NamedTuple):
    """The ``instances`` (instance, kind, confidence, round; seeds have round 0) and the trusted ``patterns``."""

    instances: DataFrame
    patterns: DataFrame


def bootstrap(
    edges: DataFrame,
    seeds: DataFrame,
    settings: BootstrapSettings = BootstrapSettings(),
) -> BootstrapResult:
    """Propagate labels from ``seeds`` (instance, kind) over ``edges`` (pattern, instance) until a round adds none.

    Edges are deduplicated, so duplicate texts don't inflate a pattern's support. Assigned labels never
    change. Ties between labels, and seeds with several labels, resolve to the first label by name.
    """
    edges = _filter_edges_by_support(edges, settings.min_support)
    labelled = materialize(
        seeds.groupBy("instance")
        .agg(F.min("kind").alias("kind"))
        .selectExpr("*", "1D AS confidence", "0 AS round")
    )
    for round_number in count(1):
        graph = lookup_join(edges, labelled, ["instance"], "left")
        trusted_patterns = materialize(_trusted_patterns(graph, settings))
        unlabelled_edges = graph.filter("kind IS NULL").select("pattern", "instance")
        new_labels = materialize(
            _score_instances(
                sparse_join(unlabelled_edges, trusted_patterns, ["pattern"]), settings
            )
        )
        if new_labels.isEmpty():
            release(edges, new_labels)
            return BootstrapResult(labelled, trusted_patterns)
        previous_labelled = labelled
        labelled = materialize(
            labelled.union(new_labels.withColumn("round", F.lit(round_number)))
        )
        release(previous_labelled, trusted_patterns, new_labels)


def _filter_edges_by_support(edges: DataFrame, min_support: float) -> DataFrame:
    """Deduplicate edges and drop patterns with too few instances to reach ``min_support``. Most have only one."""
    distinct_edges = materialize(edges.select("pattern", "instance").distinct())
    frequent_patterns = materialize(
        distinct_edges.groupBy("pattern")
        .count()
        .filter(F.col("count") >= min_support)
        .select("pattern")
    )
    filtered_edges = materialize(
        lookup_join(distinct_edges, frequent_patterns, ["pattern"], "left_semi")
    )
    release(distinct_edges, frequent_patterns)
    return filtered_edges


def _trusted_patterns(graph: DataFrame, settings: BootstrapSettings) -> DataFrame:
    # Sum confidences as decimals so the result doesn't depend on row order.
    label_stats = graph.groupBy("pattern", "kind").agg(
        F.expr("count(*) AS instances"),
        F.expr("sum(CAST(confidence AS DECIMAL(12, 6))) AS weight"),
    )
    patterns = label_stats.groupBy("pattern").agg(
        F.expr(
            "min_by(kind, struct(-weight, kind)) FILTER (WHERE kind IS NOT NULL) AS kind"
        ),
        F.expr("double(max(weight)) AS support"),
        F.expr("double(sum(weight) - max(weight)) AS rivals"),
        F.expr("sum(IF(kind IS NULL, instances, 0)) AS unknown"),
    )
    penalty = (
        settings.prior_doubt
        + settings.rival_weight * F.col("rivals")
        + settings.unknown_weight * F.col("unknown")
    )
    support = F.col("support")
    scored = patterns.filter(support >= settings.min_support).withColumn(
        "confidence", support / (support + penalty)
    )
    return scored.filter(F.col("confidence") >= settings.min_confidence).drop(
        "rivals", "unknown"
    )


def _score_instances(votes: DataFrame, settings: BootstrapSettings) -> DataFrame:
    """Combine pattern confidences with a noisy-OR and assign each instance its most likely label."""
    log_error_expr = (
        "sum(CAST(ln(greatest(1 - confidence, 1e-9)) AS DECIMAL(12, 6))) AS log_doubt"
    )
    return (
        votes.groupBy("instance", "kind")
        .agg(F.expr(log_error_expr))
        .groupBy("instance")
        .agg(
            F.expr("min_by(kind, struct(log_doubt, kind)) AS kind"),
            (settings.damping * (1 - F.exp(F.min("log_doubt")))).alias("confidence"),
        )
    )
