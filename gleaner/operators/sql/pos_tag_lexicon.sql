WITH tags AS (SELECT word, first(tag ORDER BY freq DESC, tag) AS tag FROM word_tags GROUP BY word),
t AS (SELECT response_id, CAST(p.pos - 1 AS INTEGER) AS pos, p.token
      FROM survey_responses, LATERAL (SELECT unnest(toks) AS token, unnest(generate_series(1, len(toks))) AS pos
                                     FROM (SELECT regexp_extract_all(translate(response, '.,!?', '    '), '[^\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+') AS toks)) p)
SELECT t.response_id, t.pos, t.token, coalesce(e.tag, l.tag) AS tag
FROM t LEFT JOIN tags e ON e.word = t.token LEFT JOIN tags l ON l.word = lower(t.token)
