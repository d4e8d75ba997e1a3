WITH fetches AS (
    SELECT 'index' AS kind, * FROM index_pages
    UNION ALL SELECT 'card', * FROM card_pages
    UNION ALL SELECT 'fight', * FROM fight_pages
    UNION ALL SELECT 'search', * FROM search_pages
    UNION ALL SELECT 'profile', * FROM profile_pages
),
current_pages AS (
    SELECT * FROM fetches WHERE html IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY kind, url ORDER BY fetched_at DESC, fetch_id DESC) = 1
),
counts AS (
    SELECT kind, url, count(*) AS fetches, count(*) - count(html) AS failed, count(DISTINCT html) AS versions
    FROM fetches GROUP BY kind, url
)
SELECT kind, url, fetch_id, fetched_at, sha256(html) AS html_sha256, counts.fetches, failed, versions
FROM counts LEFT JOIN current_pages USING (kind, url)
