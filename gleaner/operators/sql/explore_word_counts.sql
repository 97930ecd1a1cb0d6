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
cleaned AS (SELECT regexp_extract_all(translate(array_to_string(list_filter(regexp_extract_all(response, '[^\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+'), lambda t: NOT list_contains(sw, t)), ' '), '.,!?', '    '), '[^\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+') AS tok_list FROM facts, (SELECT list(word) AS sw FROM stop_words) stopset WHERE usdollar < 1000 OR usdollar IS NULL),
tags AS (SELECT word, first(tag ORDER BY freq DESC, tag) AS tag FROM word_tags GROUP BY word),
toks AS (SELECT unnest(tok_list) AS token FROM cleaned),
counts AS (SELECT token, count(*) AS n FROM toks GROUP BY ALL),
tagged AS (
  SELECT c.*, coalesce(e.tag, l.tag) AS tag FROM counts c
  LEFT JOIN tags e ON e.word = c.token
  LEFT JOIN tags l ON l.word = lower(c.token)),
classed AS (
  SELECT CASE WHEN tag IN ('NN','NNP','NNS') THEN 'noun'
              WHEN tag IN ('VB','VBD','VBG','VBN','VBP','VBZ') THEN 'verb'
              WHEN tag IN ('JJR','JJS') THEN 'adjective' END AS word_class,
         token AS word, n
  FROM tagged)
SELECT word_class, word, n, row_number() OVER (PARTITION BY word_class ORDER BY n DESC, word) AS rank
FROM classed WHERE word_class IS NOT NULL
