-- uses: single_quarters as populations, scored
SELECT * RENAME (population AS archive_quarter) FROM scored
