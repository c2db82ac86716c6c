-- First five distinct long lines of each document, with lexicon scores.
WITH lines AS (
    SELECT doc_id AS request_id, source AS company,
           unnest(string_split(text, chr(10))) AS line,
           unnest(range(1, len(string_split(text, chr(10))) + 1)) AS pos
    FROM documents WHERE text IS NOT NULL
), kept AS (
    SELECT request_id, company, pos, trim(line, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) AS headline FROM lines
    WHERE length(trim(line, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) > 20
), firsts AS (
    SELECT *, row_number() OVER (PARTITION BY request_id, headline ORDER BY pos) AS n FROM kept
), ranked AS (
    SELECT request_id, company, headline, row_number() OVER (PARTITION BY request_id ORDER BY pos) AS rank
    FROM firsts WHERE n = 1
)
SELECT request_id, company, CAST(rank AS INTEGER) AS rank, headline,
       CAST((contains(lower(headline), 'surge')::INT + contains(lower(headline), 'profit')::INT
             + contains(lower(headline), 'gain')::INT + contains(lower(headline), 'growth')::INT
             + contains(lower(headline), 'success')::INT + contains(lower(headline), 'ai')::INT
             + contains(lower(headline), 'new')::INT)
            - (contains(lower(headline), 'scandal')::INT + contains(lower(headline), 'loss')::INT
             + contains(lower(headline), 'lawsuit')::INT + contains(lower(headline), 'drop')::INT
             + contains(lower(headline), 'failure')::INT + contains(lower(headline), 'layoff')::INT)
            AS INTEGER) AS sentiment_score
FROM ranked WHERE rank <= 5
