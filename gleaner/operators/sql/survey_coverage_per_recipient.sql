WITH r AS (SELECT recipient_id, count(DISTINCT payment) AS n_surveys, count(*) AS n_responses, max(payment) AS max_payment,
                  min(year) AS first_year, max(year) AS last_year FROM survey_responses GROUP BY recipient_id),
l AS (SELECT recipient_id, completed FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY recipient_id ORDER BY last_updated DESC, completed DESC, age ASC NULLS FIRST, country ASC NULLS FIRST, occupation ASC NULLS FIRST, name ASC NULLS FIRST, campaign ASC NULLS FIRST) AS rn FROM recipient_versions) WHERE rn = 1)),
ids AS (SELECT recipient_id FROM r UNION SELECT recipient_id FROM l)
SELECT ids.recipient_id, coalesce(r.n_surveys, 0) AS n_surveys, coalesce(r.n_responses, 0) AS n_responses, r.max_payment,
       r.first_year, r.last_year, r.max_payment + 1 - r.n_surveys AS missing_payments, l.completed
FROM ids LEFT JOIN r ON ids.recipient_id = r.recipient_id LEFT JOIN l ON ids.recipient_id = l.recipient_id
