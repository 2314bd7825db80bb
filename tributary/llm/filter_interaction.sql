-- What each of five filters removes per source, at every step of all 120 orders.
WITH texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS text FROM documents
),
marks AS (
    SELECT doc_id, max(coalesce(quality = 1, false)::INT) AS good, max(coalesce(toxic = 1, false)::INT) AS toxic
    FROM labels GROUP BY doc_id
),
judged AS (
    SELECT t.part, coalesce(m.good, 0) AS good, coalesce(m.toxic, 0) AS toxic,
           MAP {'A': len(words) < 200,
                'B': 100 * len(list_distinct(words)) < 50 * len(words),
                'C': 100 * len(regexp_replace(text, '[^A-Z]', '', 'g')) > 2 * len(text),
                'D': regexp_matches(text, '[#$%&*|]'),
                'E': t.doc_id > min(t.doc_id) OVER (PARTITION BY text)} AS fails
    FROM (SELECT *, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM texts) t
    LEFT JOIN marks m USING (doc_id)
),
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS f),
orders AS (
    SELECT a.f || b.f || c.f || d.f || e.f AS filter_order
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE len(list_distinct([a.f, b.f, c.f, d.f, e.f])) = 5
),
steps AS (SELECT filter_order, unnest(range(1, 6)) AS step FROM orders),
cells AS (
    SELECT part, fails, count(*) AS n, sum(good) AS good, sum(toxic) AS toxic FROM judged GROUP BY part, fails
),
placed AS (
    SELECT c.*, s.filter_order, s.step::INT AS step, fails[filter_order[s.step]] AS own,
           len(list_filter(range(1, 6), lambda i: i < s.step AND fails[filter_order[i]])) > 0 AS gone,
           len(list_filter(range(1, 6), lambda i: fails[filter_order[i]])) AS failed
    FROM cells c, steps s
),
counted AS (
    SELECT part, filter_order, step,
           coalesce(sum(n) FILTER (NOT gone AND NOT own), 0)::BIGINT AS kept,
           coalesce(sum(n) FILTER (NOT gone AND own), 0)::BIGINT AS removed,
           coalesce(sum(n) FILTER (gone AND own), 0)::BIGINT AS redundant,
           coalesce(sum(n) FILTER (own AND failed = 1), 0)::BIGINT AS unique_fails,
           coalesce(sum(good) FILTER (NOT gone AND own), 0)::BIGINT AS good_lost,
           coalesce(sum(toxic) FILTER (NOT gone AND own), 0)::BIGINT AS toxic_lost
    FROM placed GROUP BY ALL
)
SELECT *, (sum(removed) OVER (PARTITION BY part, filter_order[step]))::BIGINT AS shapley
FROM counted
