"""DuckDB SQL equivalents of the ``crawl`` queries that do not require HTML parsing."""

UPSERT_CURRENT_PAGES = r"""
    SELECT url,
           CASE WHEN url LIKE 'http://ledger.example/budgets/%' THEN 'budgets'
                WHEN url LIKE 'http://films.example/find?q=%&s=tt' THEN 'search'
                WHEN regexp_full_match(url, '(?s)http://films\.example/title/[^/]+/(\?.*)?') THEN 'detail'
                WHEN regexp_full_match(url, 'http://films\.example/title/[^/]+/reviews') THEN 'reviews'
                ELSE 'other' END AS kind,
           fetch_id, fetched_at, html
    FROM crawl_pages WHERE status = 200
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) = 1"""
