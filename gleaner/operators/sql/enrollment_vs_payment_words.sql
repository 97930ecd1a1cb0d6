WITH tags AS (SELECT word, first(tag ORDER BY freq DESC, tag) AS tag FROM word_tags GROUP BY word),
cleaned AS (SELECT CASE WHEN payment = 0 THEN 'enrollment' ELSE 'payment' END AS phase,
                   regexp_extract_all(translate(array_to_string(list_filter(regexp_extract_all(response, '[^\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+'), lambda t: NOT list_contains(sw, t)), ' '), '.,!?', '    '), '[^\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+') AS tok_list FROM survey_responses, (SELECT list(word) AS sw FROM stop_words) stopset WHERE payment IS NOT NULL),
toks AS (SELECT phase, unnest(tok_list) AS token FROM cleaned),
counts AS (SELECT phase, token, count(*) AS n FROM toks GROUP BY ALL),
tagged AS (
  SELECT c.*, coalesce(e.tag, l.tag) AS tag FROM counts c
  LEFT JOIN tags e ON e.word = c.token
  LEFT JOIN tags l ON l.word = lower(c.token)),
classed AS (
  SELECT phase, CASE WHEN tag IN ('NN','NNP','NNS') THEN 'noun'
              WHEN tag IN ('VB','VBD','VBG','VBN','VBP','VBZ') THEN 'verb'
              WHEN tag IN ('JJR','JJS') THEN 'adjective' END AS word_class,
         token AS word, n
  FROM tagged),
nn AS (SELECT phase, word, n FROM classed WHERE word_class = 'noun'),
tot AS (SELECT sum(CASE WHEN phase = 'enrollment' THEN n END) AS te, sum(CASE WHEN phase = 'payment' THEN n END) AS tp FROM nn),
wide AS (SELECT word, sum(CASE WHEN phase = 'enrollment' THEN n ELSE 0 END) AS n_enrollment,
                sum(CASE WHEN phase = 'payment' THEN n ELSE 0 END) AS n_payment FROM nn GROUP BY word)
SELECT word, n_enrollment, n_payment, coalesce(n_enrollment / te, 0.0) AS share_enrollment,
       coalesce(n_payment / tp, 0.0) AS share_payment,
       coalesce(n_payment / tp, 0.0) - coalesce(n_enrollment / te, 0.0) AS delta
FROM wide, tot
