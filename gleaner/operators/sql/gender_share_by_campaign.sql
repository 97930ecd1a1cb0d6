WITH g AS (SELECT name, gender, probabilityCalibrated FROM (
             SELECT *, row_number() OVER (PARTITION BY name ORDER BY probabilityCalibrated DESC NULLS LAST,
                                          gender ASC NULLS LAST, genderScale ASC NULLS FIRST, score ASC NULLS FIRST) AS rn
             FROM name_genders WHERE gender IS NOT NULL AND name IS NOT NULL) WHERE rn = 1),
r AS (SELECT l.recipient_id, l.campaign, coalesce(g.gender, 'unclassified') AS gender, g.probabilityCalibrated
      FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY recipient_id ORDER BY last_updated DESC, completed DESC, age ASC NULLS FIRST, country ASC NULLS FIRST, occupation ASC NULLS FIRST, name ASC NULLS FIRST, campaign ASC NULLS FIRST) AS rn FROM recipient_versions) WHERE rn = 1) l LEFT JOIN g ON l.name = g.name),
per AS (SELECT campaign, gender, count(DISTINCT recipient_id) AS n_recipients, avg(probabilityCalibrated) AS avg_probability
        FROM r GROUP BY campaign, gender)
SELECT campaign, gender, n_recipients, n_recipients / sum(n_recipients) OVER (PARTITION BY campaign) AS share, avg_probability
FROM per
