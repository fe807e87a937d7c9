"""Graph algorithms implemented as joins and aggregations.

Adjacency lists are never collected and groups are never expanded into pairs, so a node with a third of
all edges is just a hot key. Intermediate results are written to the checkpoint directory, which bounds
both the query plan size and the recomputation after an executor is lost.
"""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakesignal.operators.joins import skew_join
from stakesignal.operators.lineage import materialize, release

ITERATIONS_PER_CHECKPOINT = 5
MEMBER, GROUP, _LEAVES = range(3)


def connected_components(
    memberships: DataFrame, node_col: str, group_cols: list[str]
) -> DataFrame:
    """Label each node with the minimum node ID (``component``) reachable through shared groups.

    A row with a null group column does not connect its node to any other.
    """
    memberships = materialize(memberships.select(node_col, *group_cols).distinct())
    hubs = (
        memberships.dropna()
        .groupBy(group_cols)
        .agg(F.min(node_col).alias("b"), F.count(node_col).alias("members"))
    )
    star_edges = skew_join(
        memberships, hubs.filter("members > 1"), group_cols
    ).selectExpr(f"{node_col} AS a", "b")
    nodes = memberships.selectExpr(f"{node_col} AS a").distinct()
    labelled = materialize(label_components(nodes, "a", star_edges))
    components = labelled.groupBy("label").agg(
        F.expr("min(a) AS component"), F.expr("count(*) AS component_size")
    )
    return skew_join(labelled, components, ["label"]).selectExpr(
        f"a AS {node_col}", "component", "component_size"
    )


def label_components(df: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add a ``label`` column identifying each node's connected component in the graph of edges (``a``, ``b``)."""
    return _update_labels(
        df.withColumn("label", F.col(node_col)), _contract_graph(edges)
    )


def _contract_graph(edges: DataFrame) -> DataFrame | None:
    """Map each endpoint of the edges (a, b) to a connected component label, as columns ``a`` and ``label``.

    Each iteration relabels every node with the lowest-hash node among itself and its neighbours, then
    rewrites the edges to match. The graph shrinks by a constant factor each time regardless of its shape,
    so even a long chain needs only a logarithmic number of progressively cheaper iterations.
    """
    mappings, previous_checkpoints = [], []
    for seed in count():
        edges = (
            edges.filter("a <> b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )
        edges = materialize(edges)
        release(*previous_checkpoints)
        previous_checkpoints = [edges]
        if edges.isEmpty():
            break
        endpoints = edges.selectExpr(
            "explode(array(a, b)) AS end",
            f"IF(xxhash64(a, {seed}) < xxhash64(b, {seed}), a, b) AS lead",
        )
        representatives = endpoints.groupBy("end").agg(
            F.expr(f"min_by(lead, xxhash64(lead, {seed}))")
        )
        mapping = materialize(representatives.toDF("a", "label"))
        mappings.append(mapping)
        for endpoint_col in ("a", "b"):
            relabelled = skew_join(
                edges, mapping.toDF(endpoint_col, "label"), [endpoint_col]
            )
            edges = relabelled.drop(endpoint_col).withColumnRenamed(
                "label", endpoint_col
            )

    # Compose the mappings in reverse, smallest first, so the largest is joined only once.
    labels = None
    for mapping in reversed(mappings):
        labels = _update_labels(mapping, labels)
    return labels


def _update_labels(labels: DataFrame, updates: DataFrame | None) -> DataFrame:
    if updates is None:
        return labels
    joined = skew_join(labels, updates.toDF("label", "newer"), ["label"], "left")
    return joined.withColumn("label", F.coalesce("newer", "label")).select(
        labels.columns
    )


def find_roots(edges: DataFrame, node_col: str, parent_col: str) -> DataFrame:
    """Return the ``root`` and ``depth`` of each node that has a parent. The edges must form a forest.

    Uses pointer jumping: each iteration replaces a node's ancestor with that ancestor's own, doubling the distance.
    """
    paths = materialize(
        edges.filter(F.isnotnull(parent_col)).selectExpr(
            node_col, f"{parent_col} AS root", "1L AS depth"
        )
    )
    previous_checkpoint = paths
    while True:
        ancestor_paths = paths.toDF("root", "next_root", "next_depth")
        next_paths = skew_join(paths, ancestor_paths, ["root"], "left").selectExpr(
            node_col,
            "coalesce(next_root, root) AS root",
            "depth + coalesce(next_depth, 0) AS depth",
            "next_root IS NOT NULL AS moved",
        )
        next_paths = materialize(next_paths)
        release(previous_checkpoint)
        previous_checkpoint = next_paths
        paths = next_paths.drop("moved")
        if next_paths.filter("moved").isEmpty():
            return paths


def find_nearest_sources(
    memberships: DataFrame, sources: DataFrame, node_col: str, group_col: str
) -> DataFrame:
    """Return each reachable node's nearest ``source`` and distance in ``hops``, breaking ties by lowest source ID.

    Two nodes are one hop apart if they share a group. The breadth-first search runs from group to group
    through the few bridge nodes that belong to more than one; all other nodes are labelled once at the end.
    """
    memberships = materialize(memberships.select(node_col, group_col).distinct())
    sources = materialize(
        sources.selectExpr(node_col, "0L AS hops", f"{node_col} AS source").distinct()
    )
    multi_group_nodes = memberships.groupBy(node_col).count().filter("count > 1")
    bridges = materialize(
        skew_join(memberships, multi_group_nodes, [node_col], "left_semi")
    )

    def propagate(
        labels: DataFrame, edges: DataFrame, src_col: str, dst_col: str
    ) -> DataFrame:
        return (
            skew_join(edges, labels, [src_col])
            .groupBy(dst_col)
            .agg(F.expr("min(source) AS source"))
        )

    levels: list[DataFrame] = []
    frontier = propagate(sources, memberships, node_col, group_col)
    for hops in count(1):
        frontier = materialize(frontier.withColumn("hops", F.expr(f"{hops}L")))
        levels.append(frontier)
        if frontier.isEmpty():
            break
        # Edges are undirected, so any visited neighbour is in one of the last two BFS levels.
        visited = reduce(DataFrame.union, levels[-2:])
        neighbours = propagate(
            propagate(frontier, bridges, group_col, node_col),
            bridges,
            node_col,
            group_col,
        )
        frontier = skew_join(neighbours, visited, [group_col], "left_anti")

    reachable = skew_join(
        memberships, reduce(DataFrame.union, levels), [group_col]
    ).select(sources.columns)
    nearest = F.min(F.struct("hops", "source")).alias("nearest")
    return (
        reachable.union(sources)
        .groupBy(node_col)
        .agg(nearest)
        .select(node_col, "nearest.*")
    )


def bipartite_page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute PageRank over distinct undirected edges, given as two ID columns: member and group.

    Returns ``side`` (``MEMBER`` or ``GROUP``), ``id``, ``degree`` and ``rank``. Most members are leaves that
    belong to a single group, and all leaves of a group have the same rank. They are collapsed into one weighted
    node, which greatly reduces the number of edges joined per iteration, especially for the largest groups.

    Sort-merge joins are used at any size, since a broadcast would send all ranks through the driver every iteration.
    """
    edges = materialize(edges.toDF("member", "group"))
    endpoints = edges.selectExpr(
        f"stack(2, {MEMBER}, member, group, {GROUP}, group, member) AS (side, id, neighbour)"
    )
    is_leaf = f"side = {MEMBER} AND degree = 1"
    nodes = materialize(
        endpoints.groupBy("side", "id")
        .agg(F.expr("count(*) AS degree"), F.expr("min(neighbour) AS neighbour"))
        .selectExpr(
            "*",
            f"IF({is_leaf}, {_LEAVES}, side) AS kind",
            f"IF({is_leaf}, neighbour, id) AS node",
        )
    )
    member_nodes = nodes.filter(f"side = {MEMBER}").selectExpr(
        "id AS member", "kind", "node"
    )
    weighted_edges = (
        skew_join(edges, member_nodes.hint("merge"), ["member"])
        .groupBy("kind", "node", "group")
        .count()
    )
    stack_sql = (
        f"stack(2, kind, node, {GROUP}, group, count, {GROUP}, group, kind, node, 1L)"
    )
    directed_edges = materialize(weighted_edges).selectExpr(
        f"{stack_sql} AS (kind, node, to_kind, to_node, weight)"
    )

    initial_rank = 1 / max(nodes.count(), 1)
    rank_sql = f"{(1 - damping) * initial_rank!r}D + {damping!r}D * sum(weight * rank / degree)"
    ranks = (
        nodes.select("kind", "node", "degree")
        .distinct()
        .withColumn("rank", F.lit(initial_rank))
    )
    previous_checkpoint = ranks
    for iteration in range(1, iterations + 1):
        contributions = skew_join(
            directed_edges, ranks.hint("merge"), ["kind", "node"]
        ).groupBy("to_kind", "to_node")
        ranks = contributions.agg(F.sum("weight"), F.expr(rank_sql)).toDF(
            *ranks.columns
        )
        if iteration % ITERATIONS_PER_CHECKPOINT == 0:
            ranks = materialize(ranks)
            release(previous_checkpoint)
            previous_checkpoint = ranks
    ranked = skew_join(nodes, ranks.drop("degree").hint("merge"), ["kind", "node"])
    return ranked.select("side", "id", "degree", "rank")
