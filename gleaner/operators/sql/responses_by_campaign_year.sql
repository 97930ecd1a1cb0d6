SELECT l.campaign, r.year, r.payment, count(*) AS n_responses, count(DISTINCT r.recipient_id) AS n_recipients,
       count(DISTINCT (r.recipient_id, r.payment)) AS n_surveys
FROM survey_responses r JOIN (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY recipient_id ORDER BY last_updated DESC, completed DESC, age ASC NULLS FIRST, country ASC NULLS FIRST, occupation ASC NULLS FIRST, name ASC NULLS FIRST, campaign ASC NULLS FIRST) AS rn FROM recipient_versions) WHERE rn = 1) l ON r.recipient_id = l.recipient_id
GROUP BY l.campaign, r.year, r.payment
