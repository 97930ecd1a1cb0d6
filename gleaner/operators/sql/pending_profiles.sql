SELECT id AS recipient_id, (id - 158000) // 1000 AS batch,
       'https://profiles.example.org/recipients/' || CAST(id AS VARCHAR) AS url
FROM range(158000, 220000, 10) t(id)
WHERE id NOT IN (SELECT recipient_id FROM recipient_versions WHERE completed)
