-- The latest stored page of every company, ties to the larger page id.
SELECT company, page_id, fetched_at, pages FROM (
    SELECT company, page_id, fetched_at, count(*) OVER (PARTITION BY company) AS pages,
           row_number() OVER (PARTITION BY company ORDER BY fetched_at DESC, page_id DESC) AS n
    FROM news_pages) WHERE n = 1
