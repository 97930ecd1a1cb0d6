WITH rows AS (
  SELECT response_id, recipient_id, year, payment, usdollar, localfx, question, response, count(*) AS c,
         coalesce(response_id = md5(CAST(recipient_id AS VARCHAR) ||
                  CASE WHEN payment = 0 THEN 'enrollment' ELSE 'payment_' || CAST(payment AS VARCHAR) END || response), false) AS ok
  FROM survey_responses GROUP BY ALL)
SELECT response_id, sum(c) AS n_rows, count(*) AS n_distinct, bool_and(ok) AS formula_ok
FROM rows GROUP BY response_id
HAVING NOT bool_and(ok) OR count(*) > 1
