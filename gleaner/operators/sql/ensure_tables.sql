SELECT 'recipient_versions' AS table_name, count(*) AS row_count FROM recipient_versions
UNION ALL
SELECT 'survey_responses', count(*) FROM survey_responses
