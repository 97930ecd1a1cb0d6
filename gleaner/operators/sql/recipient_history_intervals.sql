WITH d AS (SELECT DISTINCT * FROM recipient_versions),
o AS (SELECT *, lead(last_updated) OVER w AS valid_to, row_number() OVER w AS rn, count(*) OVER (PARTITION BY recipient_id) AS cnt
      FROM d
      WINDOW w AS (PARTITION BY recipient_id ORDER BY last_updated ASC, completed ASC, age DESC NULLS LAST, country DESC NULLS LAST,
                   occupation DESC NULLS LAST, name DESC NULLS LAST, campaign DESC NULLS LAST))
SELECT recipient_id, name, age, country, occupation, completed, campaign, last_updated AS valid_from, valid_to, rn = cnt AS is_current
FROM o
