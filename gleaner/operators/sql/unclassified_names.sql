WITH l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY recipient_id ORDER BY last_updated DESC, completed DESC, age ASC NULLS FIRST, country ASC NULLS FIRST, occupation ASC NULLS FIRST, name ASC NULLS FIRST, campaign ASC NULLS FIRST) AS rn FROM recipient_versions) WHERE rn = 1),
lost AS (SELECT recipient_id, name FROM l WHERE name NOT IN (SELECT name FROM name_genders WHERE gender IS NOT NULL AND name IS NOT NULL)),
per AS (SELECT recipient_id, count(*) AS n FROM survey_responses GROUP BY recipient_id)
SELECT lost.name, count(DISTINCT lost.recipient_id) AS n_recipients, coalesce(sum(per.n), 0) AS n_responses
FROM lost LEFT JOIN per ON lost.recipient_id = per.recipient_id
GROUP BY lost.name
