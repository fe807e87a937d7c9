-- uses: facts
SELECT person_name, owner_type, company_name, ticker,
       count(*) FILTER (transaction_value > 0) / greatest(count(nonderiv_trans_sk), 1) AS valued_share,
       count(DISTINCT rptownercik) AS owner_id_count, count(issuercik) > 0 AS issuer_known,
       (0.25e0 + 0.75e0 * valued_share) / if(owner_id_count = 0, 2, owner_id_count) / if(issuer_known, 1, 2) AS confidence
FROM facts
GROUP BY person_name, owner_type, company_name, ticker
