-- Every quarter forms a population with all the quarters before it.
-- uses: quarters
SELECT ending.archive_quarter AS population, member.archive_quarter
FROM quarters ending JOIN quarters member ON member.quarter_number <= ending.quarter_number
