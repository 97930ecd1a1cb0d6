WITH t AS (SELECT question, sw, regexp_extract_all(response, '[^\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+') AS toks FROM survey_responses, (SELECT list(word) AS sw FROM stop_words) stopset)
SELECT question, sum(len(toks)) AS n_tokens,
       sum(len(list_filter(toks, lambda x: list_contains(sw, x)))) AS n_stop,
       CASE WHEN sum(len(toks)) > 0 THEN sum(len(list_filter(toks, lambda x: list_contains(sw, x)))) / sum(len(toks)) END AS share
FROM t GROUP BY question
