-- uses: full_ranking
FROM full_ranking WHERE list_position <= 20
