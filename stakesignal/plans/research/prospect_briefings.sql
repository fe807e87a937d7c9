-- uses: facts_by_ids as grouped_facts, id_keyed_scores, prospect_name_pairs as name_pairs, close_pairs
-- uses: owner_identity_clusters, latest_holdings, liquidity_events
WITH verdicts AS (
    SELECT prospect_id, count(DISTINCT identity_id) AS identities,
           if(identities = 1, min(identity_id), NULL) AS identity_id, if(identities = 1, min(canonical_name), NULL) AS canonical_name
    FROM (FROM close_pairs QUALIFY edits = min(edits) OVER (PARTITION BY prospect_id))
    JOIN owner_identity_clusters USING (rptownercik)
    GROUP BY prospect_id
), best AS (
    SELECT identity_id, capacity_signal_score AS best_score, capacity_tier AS best_tier, issuercik AS best_issuercik
    FROM id_keyed_scores JOIN owner_identity_clusters USING (rptownercik)
    QUALIFY row_number() OVER (PARTITION BY identity_id ORDER BY best_score DESC, issuercik) = 1
), held AS (
    SELECT identity_id, sum(holding_value) AS holding_value
    FROM (
        FROM latest_holdings JOIN owner_identity_clusters USING (rptownercik)
        QUALIFY row_number() OVER (PARTITION BY identity_id, issuercik ORDER BY last_trade_date DESC, rptownercik) = 1
    )
    GROUP BY identity_id
), sold AS (
    SELECT identity_id, last_sale_date, sale_value
    FROM liquidity_events JOIN owner_identity_clusters USING (rptownercik)
    QUALIFY row_number() OVER (PARTITION BY identity_id ORDER BY last_sale_date DESC, sale_value DESC) = 1
)
SELECT prospect_id, list_name, full_name,
       row_number() OVER (PARTITION BY list_name ORDER BY best_score DESC NULLS LAST, prospect_id) AS list_position,
       CASE WHEN identities = 1 THEN 'matched' WHEN identities > 1 THEN 'ambiguous' ELSE 'unmatched' END AS match_status,
       identity_id, canonical_name, best_score, best_tier, best_issuercik, holding_value, last_sale_date, sale_value
FROM prospects
LEFT JOIN verdicts USING (prospect_id)
LEFT JOIN best USING (identity_id)
LEFT JOIN held USING (identity_id)
LEFT JOIN sold USING (identity_id)
