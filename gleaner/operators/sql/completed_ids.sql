SELECT DISTINCT recipient_id FROM recipient_versions WHERE completed
