WITH latest AS (
  SELECT recipient_id, name, campaign FROM (
    SELECT *, row_number() OVER (
      PARTITION BY recipient_id
      ORDER BY last_updated DESC, completed DESC, age ASC NULLS FIRST, country ASC NULLS FIRST,
               occupation ASC NULLS FIRST, name ASC NULLS FIRST, campaign ASC NULLS FIRST) AS rn
    FROM recipient_versions) WHERE rn = 1),
genders AS (
  SELECT name, gender FROM (
    SELECT *, row_number() OVER (
      PARTITION BY name ORDER BY probabilityCalibrated DESC NULLS LAST, gender ASC NULLS LAST,
                                 genderScale ASC NULLS FIRST, score ASC NULLS FIRST) AS rn
    FROM name_genders WHERE gender IS NOT NULL AND name IS NOT NULL) WHERE rn = 1),
facts AS (SELECT r.recipient_id, g.gender, l.campaign, r.payment, r.usdollar, r.year, r.question, r.response
FROM survey_responses r
JOIN latest l ON r.recipient_id = l.recipient_id
JOIN genders g ON l.name = g.name),
joined AS (SELECT gender, campaign, payment, usdollar, question,
                  string_agg(response, ',' ORDER BY recipient_id, response) AS j
           FROM facts, (SELECT list(word) AS sw FROM stop_words) stopset GROUP BY gender, campaign, payment, usdollar, question)
SELECT gender, campaign, payment, usdollar, question, array_to_string(list_filter(regexp_extract_all(j, '[^\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+'), lambda t: NOT list_contains(sw, t)), ' ') AS agg_response FROM joined, (SELECT list(word) AS sw FROM stop_words) stopset
