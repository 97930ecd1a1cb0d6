WITH s AS (SELECT DISTINCT recipient_id, payment, usdollar FROM survey_responses WHERE payment > 0 AND usdollar IS NOT NULL)
SELECT l.campaign, l.country, count(*) AS n_surveys, sum(s.usdollar) AS total_usd, min(s.usdollar) AS min_usd,
       max(s.usdollar) AS max_usd, avg(s.usdollar) AS avg_usd, count(*) FILTER (WHERE s.usdollar >= 1000) AS n_over_cap
FROM s JOIN (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY recipient_id ORDER BY last_updated DESC, completed DESC, age ASC NULLS FIRST, country ASC NULLS FIRST, occupation ASC NULLS FIRST, name ASC NULLS FIRST, campaign ASC NULLS FIRST) AS rn FROM recipient_versions) WHERE rn = 1) l ON s.recipient_id = l.recipient_id
GROUP BY l.campaign, l.country
