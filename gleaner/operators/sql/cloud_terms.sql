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
cleaned AS (SELECT *, array_to_string(list_filter(regexp_extract_all(response, '[^\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+'), lambda t: NOT list_contains(sw, t)), ' ') AS cleaned FROM facts, (SELECT list(word) AS sw FROM stop_words) stopset WHERE usdollar < 1000 OR usdollar IS NULL),
raw AS (SELECT unnest(regexp_extract_all(cleaned, '[\p{L}\p{N}_][\p{L}\p{N}_'']*')) AS t FROM cleaned),
toks AS (SELECT CASE WHEN t LIKE '%''s' OR t LIKE '%''S' THEN t[1:length(t) - 2] ELSE t END AS t FROM raw),
kept AS (SELECT t FROM toks WHERE NOT regexp_full_match(t, '\p{Nd}+')
                              AND lower(t) NOT IN (SELECT lower(word) FROM stop_words)),
spell AS (SELECT lower(t) AS low, t, count(*) AS c FROM kept GROUP BY ALL),
grp AS (SELECT low, first(t ORDER BY c DESC, t) AS term, sum(c) AS n FROM spell GROUP BY low),
keyed AS (SELECT g.low, g.n, CASE WHEN g.low LIKE '%s' AND g.low NOT LIKE '%ss'
                                   AND g.low[1:length(g.low) - 1] IN (SELECT low FROM grp)
                              THEN g.low[1:length(g.low) - 1] ELSE g.low END AS key
          FROM grp g)
SELECT (SELECT term FROM grp WHERE grp.low = keyed.key) AS term, sum(n) AS n
FROM keyed GROUP BY key
