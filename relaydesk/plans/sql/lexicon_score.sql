-- Substring lexicon hits of every stored document.
SELECT document_id,
       CAST(contains(lower(extracted_text), 'surge')::INT + contains(lower(extracted_text), 'profit')::INT
            + contains(lower(extracted_text), 'gain')::INT + contains(lower(extracted_text), 'growth')::INT
            + contains(lower(extracted_text), 'success')::INT + contains(lower(extracted_text), 'ai')::INT
            + contains(lower(extracted_text), 'new')::INT AS INTEGER) AS pos_hits,
       CAST(contains(lower(extracted_text), 'scandal')::INT + contains(lower(extracted_text), 'loss')::INT
            + contains(lower(extracted_text), 'lawsuit')::INT + contains(lower(extracted_text), 'drop')::INT
            + contains(lower(extracted_text), 'failure')::INT + contains(lower(extracted_text), 'layoff')::INT
            AS INTEGER) AS neg_hits,
       pos_hits - neg_hits AS score
FROM parsed_docs
