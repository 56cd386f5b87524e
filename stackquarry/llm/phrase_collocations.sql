WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
           regexp_extract_all(unnest(regexp_split_to_array(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]'
           )), '[^\x20\x09]+') AS words
    FROM documents
), counts AS (
    SELECT lang, words, count(*) AS a
    FROM (SELECT lang, unnest([words[start:start + size - 1] FOR start IN range(1, len(words) - size + 2)]) AS words
          FROM pieces, range(1, 5) sizes(size))
    GROUP BY ALL
), totals AS (
    SELECT lang, sum(a)::BIGINT AS n FROM counts WHERE len(words) = 1 GROUP BY lang
), candidates AS (
    SELECT * FROM counts WHERE len(words) > 1 AND a >= 30
), scored AS (
    SELECT c.lang, c.words, c.a, head.a AS l, tail.a AS r,
           (2000000::HUGEINT * c.a // (head.a + tail.a))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS cut FROM candidates) c
    JOIN counts head ON head.lang = c.lang AND head.words = c.words[:cut]
    JOIN counts tail ON tail.lang = c.lang AND tail.words = c.words[cut + 1:]
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.words ORDER BY score, cut) = 1
), inner_parts AS (
    SELECT lang, words[start:start + size - 1] AS words, a
    FROM candidates, range(1, 4) starts(start), range(2, 4) sizes(size)
    WHERE size < len(words) AND start + size - 1 <= len(words)
), kept AS (
    SELECT s.*, array_to_string(s.words, ' ') AS phrase
    FROM scored s ANTI JOIN inner_parts p ON p.lang = s.lang AND p.words = s.words AND 100 * p.a >= 80 * s.a
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM kept JOIN totals USING (lang)
QUALIFY rank <= 2000
