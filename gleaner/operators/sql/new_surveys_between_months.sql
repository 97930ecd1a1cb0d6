WITH latest AS (
  SELECT recipient_id, snapshot_month, html FROM (
    SELECT *, row_number() OVER (PARTITION BY recipient_id, snapshot_month ORDER BY fetched_at DESC) AS rn
    FROM profile_pages WHERE snapshot_month IN ('202611', '202612') AND html IS NOT NULL AND length(html) > 0 AND NOT regexp_matches(html, 'Sorry, the recipient you(''|&#39;|&#039;|&#x27;|&apos;|&rsquo;|&#8217;|’)re looking for can(''|&#39;|&#039;|&#x27;|&apos;|&rsquo;|&#8217;|’)t be found')) WHERE rn = 1),
found AS (SELECT recipient_id, snapshot_month, unnest(list_append(list_distinct(regexp_extract_all(html, 'payment_[0-9]{1,2}')), 'enrollment')) AS survey FROM latest),
f AS (SELECT recipient_id, snapshot_month, survey, CASE WHEN survey = 'enrollment' THEN 0 ELSE TRY_CAST(regexp_extract(survey, '^payment_([0-9]+)$', 1) AS BIGINT) END AS payment FROM found),
cur AS (SELECT * FROM f WHERE snapshot_month = '202612'),
old AS (SELECT * FROM f WHERE snapshot_month = '202611')
SELECT recipient_id, payment, min(survey) AS survey FROM cur
WHERE recipient_id IN (SELECT recipient_id FROM old)
  AND NOT EXISTS (SELECT 1 FROM old WHERE old.recipient_id = cur.recipient_id AND old.payment = cur.payment)
GROUP BY recipient_id, payment
