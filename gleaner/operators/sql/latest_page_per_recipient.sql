SELECT recipient_id, snapshot_month, fetched_at, url, html FROM (
  SELECT *, row_number() OVER (PARTITION BY recipient_id ORDER BY fetched_at DESC, snapshot_month DESC, html ASC) AS rn
  FROM profile_pages
  WHERE http_status = 200 AND fetch_error IS NULL AND html IS NOT NULL AND length(html) > 0 AND NOT regexp_matches(html, 'Sorry, the recipient you(''|&#39;|&#039;|&#x27;|&apos;|&rsquo;|&#8217;|’)re looking for can(''|&#39;|&#039;|&#x27;|&apos;|&rsquo;|&#8217;|’)t be found'))
WHERE rn = 1
