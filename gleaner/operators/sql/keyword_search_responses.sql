WITH t AS (SELECT *, list_transform(regexp_extract_all(response, '[\p{L}\p{N}_][\p{L}\p{N}_'']*'),
                                     lambda x: CASE WHEN lower(x) LIKE '%''s' THEN x[1:length(x) - 2] ELSE x END) AS toks
           FROM survey_responses)
SELECT t.response_id, t.recipient_id, t.payment, t.question, t.response, l.campaign
FROM t LEFT JOIN (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY recipient_id ORDER BY last_updated DESC, completed DESC, age ASC NULLS FIRST, country ASC NULLS FIRST, occupation ASC NULLS FIRST, name ASC NULLS FIRST, campaign ASC NULLS FIRST) AS rn FROM recipient_versions) WHERE rn = 1) l ON t.recipient_id = l.recipient_id
WHERE list_contains(list_transform(toks, lambda x: lower(x)), 'cow')
