if($1[1] = '-', -1, 1) * CASE
    WHEN regexp_full_match($1, '[+-]?(NaN|Infinity)') THEN TRY_CAST(ltrim($1, '+-') AS DOUBLE)
    WHEN regexp_full_match($1, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?')
        THEN TRY_CAST(rtrim(ltrim($1, '+-'), 'dDfF') AS DOUBLE)
    WHEN regexp_full_match(lower($1), '[+-]?0x([0-9a-f]+\.?[0-9a-f]*|\.[0-9a-f]+)p[+-]?[0-9]+[df]?')
        THEN TRY_CAST(replace(regexp_extract(lower($1), '0x[0-9a-f.]+'), '.', '') AS UBIGINT)
            * pow(2, TRY_CAST(regexp_extract(lower($1), 'p([+-]?[0-9]+)', 1) AS DOUBLE)
                - 4 * length(regexp_extract(lower($1), '\.([0-9a-f]*)', 1)))
END
