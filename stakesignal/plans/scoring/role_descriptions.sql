-- uses: owner_rows
SELECT raw.rptowner_relationship, raw.rptowner_title, raw.rptowner_txt, role_score, count(*) AS row_count
FROM owner_rows GROUP BY ALL
