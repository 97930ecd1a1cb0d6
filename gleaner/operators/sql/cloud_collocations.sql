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
          FROM grp g),
keyn AS (SELECT key, sum(n) AS key_n FROM keyed GROUP BY key),
pieces AS (
  SELECT gender, campaign, payment, usdollar, question, recipient_id, response,
         list_filter(list_transform(regexp_extract_all(cleaned, '[\p{L}\p{N}_][\p{L}\p{N}_'']*'),
                                    lambda t: CASE WHEN t LIKE '%''s' OR t LIKE '%''S' THEN t[1:length(t) - 2] ELSE t END),
                     lambda t: NOT regexp_full_match(t, '\p{Nd}+')) AS toks
  FROM cleaned),
nonempty AS (SELECT * FROM pieces WHERE len(toks) > 0),
positions AS (SELECT toks, unnest(range(1, len(toks))) AS i FROM nonempty WHERE len(toks) > 1),
within AS (SELECT toks[i] AS a, toks[i + 1] AS b FROM positions),
boundary AS (
  SELECT lag(toks[len(toks)]) OVER (PARTITION BY gender, campaign, payment, usdollar, question
                                    ORDER BY recipient_id, response) AS a,
         toks[1] AS b
  FROM nonempty),
allpairs AS (SELECT a, b FROM within UNION ALL SELECT a, b FROM boundary WHERE a IS NOT NULL),
stopl AS (SELECT lower(word) AS w FROM stop_words),
p AS (SELECT lower(a) AS la, lower(b) AS lb, a || ' ' || b AS sp FROM allpairs
      WHERE lower(a) NOT IN (SELECT w FROM stopl) AND lower(b) NOT IN (SELECT w FROM stopl)),
pc AS (SELECT la, lb, sp, count(*) AS c FROM p GROUP BY ALL),
shown AS (SELECT la, lb, first(sp ORDER BY c DESC, sp) AS pair, sum(c) AS n FROM pc GROUP BY la, lb),
nw AS (SELECT sum(n) AS nw FROM grp),
scored AS (
  SELECT s.pair, s.n, CAST(s.n AS DOUBLE) AS c12, CAST(n1.key_n AS DOUBLE) AS c1, CAST(n2.key_n AS DOUBLE) AS c2,
         CAST(nw.nw AS DOUBLE) AS nn
  FROM shown s
  JOIN keyed k1 ON k1.low = s.la JOIN keyn n1 ON n1.key = k1.key
  JOIN keyed k2 ON k2.low = s.lb JOIN keyn n2 ON n2.key = k2.key, nw),
llr AS (
  SELECT pair, n, CASE WHEN nn <= c1 OR nn <= c2 THEN 0.0 ELSE 2.0 * (
      (c12 * ln(greatest(c12 / c1, 1e-10)) + (c1 - c12) * ln(greatest(1 - c12 / c1, 1e-10)))
    + ((c2 - c12) * ln(greatest((c2 - c12) / (nn - c1), 1e-10)) + (nn - c1 - (c2 - c12)) * ln(greatest(1 - (c2 - c12) / (nn - c1), 1e-10)))
    - (c12 * ln(greatest(c2 / nn, 1e-10)) + (c1 - c12) * ln(greatest(1 - c2 / nn, 1e-10)))
    - ((c2 - c12) * ln(greatest(c2 / nn, 1e-10)) + (nn - c1 - (c2 - c12)) * ln(greatest(1 - c2 / nn, 1e-10)))) END AS llr
  FROM scored)
SELECT pair, n, llr FROM llr WHERE llr > 30
