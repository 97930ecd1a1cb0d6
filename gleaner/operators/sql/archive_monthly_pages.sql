SELECT recipient_id, snapshot_month, fetched_at, url, http_status, html, fetch_error
FROM profile_pages WHERE snapshot_month = '202612'
