-- uses: quarterly_scores
WITH later AS (
    SELECT person_name, company_name, ticker, quarter_number, capacity_tier FROM quarterly_scores JOIN quarters USING (archive_quarter)
), earlier AS (
    SELECT * REPLACE (quarter_number + 1 AS quarter_number) FROM later
), moves AS (
    SELECT quarter_number, coalesce(earlier.capacity_tier, 'Absent') AS from_tier,
           coalesce(later.capacity_tier, 'Absent') AS to_tier, count(*) AS record_count
    FROM earlier FULL JOIN later USING (person_name, company_name, ticker, quarter_number)
    GROUP BY ALL
)
SELECT archive_quarter, from_tier, to_tier, record_count,
       record_count / sum(record_count) OVER (PARTITION BY archive_quarter, from_tier) AS from_share
FROM moves JOIN quarters USING (quarter_number)
WHERE quarter_number IN (SELECT quarter_number FROM earlier INTERSECT SELECT quarter_number FROM later)
