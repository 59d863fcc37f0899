-- The verdict on each page's URL under the crawl policy, in DuckDB's dialect.
WITH sites(verdict, host, path) AS (
    VALUES
        ('allow', 'org', '/'),
        ('block', 'example.org', '/es/'),
        ('block', 'example.org', '/en/1'),
        ('allow', 'com', '/fr/'),
        ('block', 'com', '/de/')
),
urls AS (
    SELECT
        page_id,
        translate(
            regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
            'abcdefghijklmnopqrstuvwxyz'
        ) AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT
    urls.page_id,
    urls.host,
    urls.path,
    site.host || site.path AS rule,
    coalesce(
        site.verdict,
        CASE
            WHEN regexp_matches(urls.host, '(^|[.-])(adult|bets|betting|casino|porn|spam|xxx)[.-]')
            THEN 'block'
            ELSE 'allow'
        END
    ) AS verdict
FROM urls
LEFT JOIN LATERAL (
    SELECT *
    FROM sites
    WHERE ends_with('.' || urls.host, '.' || sites.host) AND starts_with(urls.path, sites.path)
    ORDER BY length(sites.host || sites.path) DESC
    LIMIT 1
) AS site ON true
