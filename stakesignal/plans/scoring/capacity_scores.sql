-- uses: scored
SELECT * EXCLUDE (population) FROM scored
