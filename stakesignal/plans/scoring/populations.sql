-- Which quarters are scored together: by default, all of them.
-- uses: quarters
SELECT 'all' AS population, archive_quarter FROM quarters
