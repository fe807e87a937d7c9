-- uses: owner_history_upsert
WITH seats AS (
    SELECT rptownercik, issuercik, count(*) OVER (PARTITION BY issuercik) AS board_size
    FROM owner_history_upsert
    WHERE is_director AND owner_type = 'Individual' AND issuercik IS NOT NULL
    GROUP BY rptownercik, issuercik
)
SELECT a.issuercik AS issuer_a, b.issuercik AS issuer_b, count(*) AS shared_directors,
       count(*) / (a.board_size + b.board_size - count(*)) AS board_overlap
FROM seats a JOIN seats b ON a.rptownercik = b.rptownercik AND a.issuercik < b.issuercik
GROUP BY a.issuercik, b.issuercik, a.board_size, b.board_size
