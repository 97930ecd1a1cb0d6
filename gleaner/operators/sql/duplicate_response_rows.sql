SELECT response_id, recipient_id, year, payment, usdollar, localfx, question, response, count(*) AS copies
FROM survey_responses
GROUP BY ALL
HAVING count(*) > 1
