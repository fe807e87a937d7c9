-- uses: owner_history_upsert
WITH RECURSIVE ties AS (
    SELECT DISTINCT {node_type: 'owner', node_id: rptownercik} AS a, {node_type: 'issuer', node_id: issuercik} AS b
    FROM owner_history_upsert WHERE issuercik IS NOT NULL
), arcs AS MATERIALIZED (
    SELECT a AS node, b AS neighbour FROM ties UNION ALL SELECT b, a FROM ties
), ranks AS (
    SELECT 0 AS step, node, count(*) AS degree, count(*) OVER () AS nodes, 1 / count(*) OVER () AS centrality
    FROM arcs GROUP BY node
    UNION ALL
    SELECT step + 1, neighbour, count(*), nodes, 0.15e0 / nodes + 0.85e0 * sum(centrality / degree)
    FROM ranks JOIN arcs USING (node)
    WHERE step < 20
    GROUP BY step, neighbour, nodes
)
SELECT node.*, degree, centrality FROM ranks WHERE step = 20
