-- uses: owner_rows
SELECT person_name, owner_type, count(*) AS row_count FROM owner_rows GROUP BY ALL
