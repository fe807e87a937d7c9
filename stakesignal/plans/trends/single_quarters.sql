-- Every quarter is a population of its own.
-- uses: quarters
SELECT archive_quarter AS population, archive_quarter FROM quarters
