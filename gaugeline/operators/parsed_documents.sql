SELECT year, location, doc_key, indexed_at,
       means[1] AS avg_min_temp, means[2] AS avg_max_temp, means[3] AS avg_rainfall
FROM (
    SELECT doc_key, indexed_at, doc ->> 'year' AS year, doc ->> 'location' AS location,
           [if(json_type(x) IN ('BIGINT', 'UBIGINT', 'DOUBLE'), TRY_CAST(x AS DOUBLE), NULL)
            FOR x IN json_extract(doc, ['avg_min_temp', 'avg_max_temp', 'avg_rainfall'])] AS means
    FROM (SELECT *, if(json_valid(doc_json), doc_json, NULL)::JSON AS doc FROM index_documents)
    WHERE json_type(doc, 'year') = 'VARCHAR' AND json_type(doc, 'location') = 'VARCHAR'
)
