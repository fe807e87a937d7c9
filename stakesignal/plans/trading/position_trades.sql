-- The dated trades of the filings in force, once for each owner, numbered within their position.
-- uses: trade_history_upsert, owner_history_upsert, amendment_chains
SELECT rptownercik, t.*, CASE raw.trans_acquired_disp_cd WHEN 'A' THEN t.shares WHEN 'D' THEN 0 - t.shares END AS share_change,
       dense_rank() OVER (ORDER BY rptownercik, t.issuercik, security_title, ownership_form) AS holding,
       row_number() OVER (
           PARTITION BY rptownercik, t.issuercik, security_title, ownership_form ORDER BY trade_date, nonderiv_trans_sk) AS turn
FROM trade_history_upsert t
JOIN (SELECT nonderiv_trans_sk, raw FROM current_lines) USING (nonderiv_trans_sk)
JOIN amendment_chains USING (accession_number)
JOIN owner_history_upsert USING (accession_number)
WHERE is_current AND t.issuercik IS NOT NULL AND trade_date IS NOT NULL
