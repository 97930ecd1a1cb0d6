SELECT DISTINCT recipient_id, payment, CAST(recipient_id AS VARCHAR) || '_' || CAST(payment AS VARCHAR) AS survey_key
FROM survey_responses
