WITH p AS (SELECT *, coalesce(regexp_matches(html, 'Sorry, the recipient you(''|&#39;|&#039;|&#x27;|&apos;|&rsquo;|&#8217;|’)re looking for can(''|&#39;|&#039;|&#x27;|&apos;|&rsquo;|&#8217;|’)t be found'), false) AS nf FROM profile_pages),
d AS (SELECT snapshot_month, count(*) AS n_distinct FROM (SELECT DISTINCT * EXCLUDE (nf) FROM p) GROUP BY snapshot_month)
SELECT p.snapshot_month, count(*) AS n_rows, count(DISTINCT recipient_id) AS n_ids,
       count(*) FILTER (WHERE http_status = 200 AND length(html) > 0 AND NOT nf) AS n_ok,
       count(*) FILTER (WHERE nf) AS n_not_found,
       count(*) FILTER (WHERE NOT nf AND (fetch_error IS NOT NULL OR http_status IS NULL OR http_status <> 200)) AS n_error,
       count(*) FILTER (WHERE html = '') AS n_empty,
       count(*) - any_value(d.n_distinct) AS n_repeated,
       count(*) FILTER (WHERE fetched_at < strptime(p.snapshot_month || '01', '%Y%m%d')::TIMESTAMPTZ) AS n_late
FROM p JOIN d ON p.snapshot_month = d.snapshot_month
GROUP BY p.snapshot_month
