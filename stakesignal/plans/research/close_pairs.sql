-- The name_pairs within two edits. levenshtein counts bytes, so in a pair with wider characters each
-- character is first replaced by a single byte of its own.
WITH spelled AS MATERIALIZED (
    SELECT *, list_distinct(string_split(text_a || text_b, '')) AS alphabet
    FROM name_pairs
    WHERE CASE WHEN abs(length(text_a) - length(text_b)) > 2 THEN false
               ELSE levenshtein(text_a, text_b) <= if(strlen(text_a || text_b) = length(text_a || text_b), 2, 8) END
), narrowed AS (
    SELECT * EXCLUDE (alphabet), array_to_string(alphabet, '') AS wide,
           array_to_string(list_transform(alphabet, lambda letter, place: chr(place::INT)), '') AS narrow
    FROM spelled
)
SELECT *, levenshtein(translate(text_a, wide, narrow), translate(text_b, wide, narrow)) AS edits
FROM narrowed WHERE edits <= 2
