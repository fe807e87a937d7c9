-- Every quarter with owner rows forms a population with the three quarters before it.
-- uses: quarters
SELECT ending.archive_quarter AS population, member.archive_quarter
FROM quarters ending JOIN quarters member ON ending.quarter_number - member.quarter_number BETWEEN 0 AND 3
WHERE ending.archive_quarter IN (SELECT archive_quarter FROM reporting_owners)
