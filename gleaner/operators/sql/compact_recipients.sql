SELECT recipient_id, name, age, country, occupation, completed, campaign, last_updated
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY recipient_id
    ORDER BY last_updated DESC, completed DESC, age ASC NULLS FIRST, country ASC NULLS FIRST,
             occupation ASC NULLS FIRST, name ASC NULLS FIRST, campaign ASC NULLS FIRST) AS rn
  FROM recipient_versions)
WHERE rn = 1
