SELECT * EXCLUDE (indexed_at), count(*) OVER (PARTITION BY year, location) AS copies
FROM parsed_documents
QUALIFY row_number() OVER (PARTITION BY year, location ORDER BY indexed_at DESC, doc_key DESC) = 1
