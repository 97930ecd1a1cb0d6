WITH pending AS (
  SELECT id AS recipient_id, (id - 158000) // 1000 AS batch
  FROM range(158000, 220000, 10) t(id)
  WHERE id NOT IN (SELECT recipient_id FROM recipient_versions WHERE completed)),
latest AS (
  SELECT recipient_id, fetched_at, html FROM (
    SELECT *, row_number() OVER (PARTITION BY recipient_id ORDER BY fetched_at DESC, html ASC NULLS LAST) AS rn
    FROM profile_pages WHERE snapshot_month = '202612') WHERE rn = 1)
SELECT p.recipient_id, p.batch, l.fetched_at, l.html, (l.html IS NULL OR length(l.html) = 0) AS no_file
FROM pending p LEFT JOIN latest l ON p.recipient_id = l.recipient_id
