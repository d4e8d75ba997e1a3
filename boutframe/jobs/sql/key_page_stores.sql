SELECT kind, url, fetch_id, html_sha256
FROM {{compact_page_store}}
WHERE kind != 'index' AND fetch_id IS NOT NULL
