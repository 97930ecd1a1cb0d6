WITH tags AS (SELECT word, first(tag ORDER BY freq DESC, tag) AS tag FROM word_tags GROUP BY word),
cleaned AS (SELECT year, regexp_extract_all(translate(array_to_string(list_filter(regexp_extract_all(response, '[^\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+'), lambda t: NOT list_contains(sw, t)), ' '), '.,!?', '    '), '[^\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+') AS tok_list FROM survey_responses, (SELECT list(word) AS sw FROM stop_words) stopset ),
toks AS (SELECT year, unnest(tok_list) AS token FROM cleaned),
counts AS (SELECT year, token, count(*) AS n FROM toks GROUP BY ALL),
tagged AS (
  SELECT c.*, coalesce(e.tag, l.tag) AS tag FROM counts c
  LEFT JOIN tags e ON e.word = c.token
  LEFT JOIN tags l ON l.word = lower(c.token)),
classed AS (
  SELECT year, CASE WHEN tag IN ('NN','NNP','NNS') THEN 'noun'
              WHEN tag IN ('VB','VBD','VBG','VBN','VBP','VBZ') THEN 'verb'
              WHEN tag IN ('JJR','JJS') THEN 'adjective' END AS word_class,
         token AS word, n
  FROM tagged)
SELECT * FROM (SELECT year, word, n, n / sum(n) OVER (PARTITION BY year) AS share,
                      row_number() OVER (PARTITION BY year ORDER BY n DESC, word) AS rank
               FROM classed WHERE word_class = 'noun') WHERE rank <= 10
