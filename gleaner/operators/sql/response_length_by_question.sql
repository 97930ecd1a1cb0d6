WITH t AS (SELECT question, len(regexp_extract_all(translate(response, '.,!?', '    '), '[^\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+')) AS n FROM survey_responses)
SELECT question, count(*) AS n_responses, avg(n) AS avg_tokens, max(n) AS max_tokens,
       count(*) FILTER (WHERE n > 300) AS n_long, count(*) FILTER (WHERE n = 0) AS n_empty
FROM t GROUP BY question
