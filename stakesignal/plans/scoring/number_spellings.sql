-- uses: parsed_numbers
SELECT column_name, raw_text, count(*) AS row_count, number
FROM (
    SELECT 'trans_shares' AS column_name, trans_shares AS raw_text FROM nonderiv_trans
    UNION ALL SELECT 'trans_pricepershare', trans_pricepershare FROM nonderiv_trans
) LEFT JOIN parsed_numbers ON spelling = raw_text
GROUP BY ALL
