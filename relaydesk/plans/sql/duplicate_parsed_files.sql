-- Files stored under two or more document ids.
SELECT filename, count(*) AS documents, list(document_id ORDER BY document_id) AS document_ids,
       count(DISTINCT extracted_text) = 1 AND count(extracted_text) = count(*) AS same_text
FROM parsed_docs GROUP BY filename HAVING count(*) >= 2
