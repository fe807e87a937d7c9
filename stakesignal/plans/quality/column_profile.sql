-- uses: missing_tokens
WITH cells AS (
    SELECT 'submissions' AS table_name, *
    FROM (SELECT * EXCLUDE (issuercik, received_at) FROM submissions)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (archive_quarter))))
    UNION ALL
    SELECT 'reporting_owners', *
    FROM (SELECT * EXCLUDE (rptownercik, received_at) FROM reporting_owners)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (archive_quarter))))
    UNION ALL
    SELECT 'nonderiv_trans', *
    FROM (SELECT * EXCLUDE (nonderiv_trans_sk, received_at) FROM nonderiv_trans)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (archive_quarter))))
)
SELECT table_name, archive_quarter, column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
       count(cell) - count(kept) AS token_count, count(DISTINCT kept) AS distinct_count, max(length(kept)) AS max_length
FROM (SELECT *, CASE WHEN cell NOT IN (FROM missing_tokens) THEN cell END AS kept FROM cells)
GROUP BY ALL
