WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
           regexp_extract_all(unnest(regexp_split_to_array(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]'
           )), '[^\x20\x09]+') AS words
    FROM documents
), runs AS (
    SELECT lang, size, unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS phrase
    FROM (SELECT *, unnest([1, 2, 3, 4]) AS size FROM pieces)
), counts AS (
    SELECT lang, size, phrase, count(*) AS f FROM runs GROUP BY ALL
), candidates AS (
    SELECT *, string_split(phrase, ' ') AS words FROM counts WHERE size > 1 AND f >= 30
), weakest AS (
    SELECT c.lang, c.phrase, c.f AS a, head.f AS l, rest.f AS r, (2000000::HUGEINT * a // (l + r))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, size)) AS k FROM candidates) c
    JOIN counts head ON head.lang = c.lang AND head.phrase = array_to_string(words[:k], ' ')
    JOIN counts rest ON rest.lang = c.lang AND rest.phrase = array_to_string(words[k + 1:], ' ')
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank, phrase, a, l, r, n, score
FROM weakest w JOIN (SELECT lang, sum(f)::BIGINT AS n FROM counts WHERE size = 1 GROUP BY lang) USING (lang)
WHERE NOT EXISTS (
    SELECT 1 FROM candidates longer
    WHERE longer.lang = w.lang AND longer.phrase <> w.phrase AND 100 * longer.f >= 80 * w.a
      AND contains(' ' || longer.phrase || ' ', ' ' || w.phrase || ' ')
)
QUALIFY rank <= 2000
