WITH d AS (SELECT recipient_id, fetched_at, unnest(list_append(list_distinct(regexp_extract_all(html, 'payment_[0-9]{1,2}')), 'enrollment')) AS survey FROM profile_pages WHERE html IS NOT NULL AND length(html) > 0 AND NOT regexp_matches(html, 'Sorry, the recipient you(''|&#39;|&#039;|&#x27;|&apos;|&rsquo;|&#8217;|’)re looking for can(''|&#39;|&#039;|&#x27;|&apos;|&rsquo;|&#8217;|’)t be found'))
SELECT recipient_id, fetched_at, survey, CASE WHEN survey = 'enrollment' THEN 0 ELSE TRY_CAST(regexp_extract(survey, '^payment_([0-9]+)$', 1) AS BIGINT) END AS payment FROM d
