SELECT DISTINCT name FROM recipient_versions WHERE name IS NOT NULL
