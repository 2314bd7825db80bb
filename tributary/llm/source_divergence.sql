-- Differences between the sources of each language in the words they use, pair by pair and word by word.
WITH docs AS (
    SELECT doc_id, coalesce(lang, '') AS lang, coalesce(source, '') AS source, coalesce(text, '') AS text
    FROM documents
),
words AS (
    SELECT doc_id, lang, source,
           unnest(regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS word
    FROM docs
),
kept AS (
    SELECT lang, word, count(*) AS lang_count
    FROM words GROUP BY lang, word HAVING count(DISTINCT doc_id) >= 10
),
langs AS (
    SELECT d.lang, coalesce(any_value(k.words), 0) AS words, coalesce(any_value(k.total), 0) AS total
    FROM (SELECT DISTINCT lang FROM docs) d
    LEFT JOIN (SELECT lang, count(*) AS words, sum(lang_count) AS total FROM kept GROUP BY lang) k USING (lang)
    GROUP BY d.lang
),
groups AS (SELECT DISTINCT lang, source FROM docs),
counts AS (
    SELECT g.lang, g.source, k.word, k.lang_count, coalesce(c.n, 0) AS n
    FROM groups g JOIN kept k USING (lang)
    LEFT JOIN (SELECT lang, source, word, count(*) AS n FROM words GROUP BY ALL) c
        ON c.lang = g.lang AND c.source = g.source AND c.word = k.word
),
totals AS (SELECT lang, source, sum(n) AS total FROM counts GROUP BY lang, source),
shares AS (
    SELECT c.lang, c.source, c.word, c.n,
           (1 + 1000000000::HUGEINT * (c.n + 2) // (t.total + 2 * l.words))::BIGINT AS p,
           (1 + 1000000000::HUGEINT * (c.lang_count + 2) // (l.total + 2 * l.words))::BIGINT AS q
    FROM counts c JOIN totals t USING (lang, source) JOIN langs l USING (lang)
),
pairs AS (
    SELECT a.lang, a.source, b.source AS item,
           coalesce(sum((x.p - y.p) * (x.p - y.p) // (x.p + y.p)), 0)::BIGINT AS value
    FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source
    LEFT JOIN shares x ON x.lang = a.lang AND x.source = a.source
    LEFT JOIN shares y ON y.lang = b.lang AND y.source = b.source AND y.word = x.word
    WHERE x.word IS NULL OR y.word IS NOT NULL
    GROUP BY a.lang, a.source, b.source
),
rows AS (
    SELECT lang, source, 'pair' AS part, item, value FROM pairs
    UNION ALL
    SELECT lang, source, 'term', word, (p - q) * (p - q) // (p + q) FROM shares WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value,
       row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM rows
QUALIFY part = 'pair' OR rank <= 10
