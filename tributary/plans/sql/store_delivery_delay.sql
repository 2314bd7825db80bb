-- How late records and their revisions reached the store, per owner and month.
WITH records AS (
    SELECT id, owner, CAST(datetime[:10] AS DATE) AS day FROM water_records
),
receipts AS (
    SELECT r.id, date_diff('day', r.day, CAST(p.received_at AS DATE)) AS delay,
           row_number() OVER (PARTITION BY r.id ORDER BY p.received_at, p.receipt_id) AS turn
    FROM record_receipts p JOIN records r ON r.id = p.record_id
    WHERE p.received_at IS NOT NULL
)
SELECT r.owner, CAST(date_trunc('month', r.day) AS DATE) AS month,
       count(DISTINCT r.id) AS records, count(p.delay) FILTER (turn = 1) AS delivered,
       CAST(quantile_disc(p.delay, 0.5) FILTER (turn = 1) AS INT) AS median_delay,
       count(*) FILTER (turn = 1 AND p.delay > 31) AS late_records,
       count(*) FILTER (turn > 1) AS revisions,
       count(*) FILTER (turn > 1 AND p.delay > 31) AS late_revisions
FROM records r LEFT JOIN receipts p USING (id)
GROUP BY r.owner, date_trunc('month', r.day)
