WITH texts AS (
    SELECT doc_id, source, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), repeated_windows AS (
    SELECT doc_id, place
    FROM (
        SELECT doc_id, unnest(range(1, len(words) - 1)) AS place,
               unnest([words[i:i + 2] FOR i IN range(1, len(words) - 1)]) AS three
        FROM texts
    )
    QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1
), repeats AS (
    SELECT doc_id, count(DISTINCT word) AS repeated
    FROM (SELECT doc_id, unnest([place, place + 1, place + 2]) AS word FROM repeated_windows)
    GROUP BY doc_id
), judged AS (
    SELECT doc_id, source, len(words) AS n_words,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(repeated, 0) AS n_repeat_words,
           len([w FOR w IN words IF regexp_matches(w, '[A-Z]') AND NOT regexp_matches(w, '[a-z]')]) AS n_upper,
           concat_ws(',', if(n_words < 50, 'too_short', NULL), if(2 * n_repeat_words > n_words, 'repeated_words', NULL),
                     if(10 * n_symbols > n_words, 'symbols', NULL),
                     if(2 * n_dup_lines > len(lines), 'repeated_lines', NULL),
                     if(5 * n_upper > 3 * n_words, 'shouting', NULL), if(word_chars > 15 * n_words, 'long_words', NULL)
           ) AS failed_rules
    FROM texts LEFT JOIN repeats USING (doc_id)
), counts AS (
    SELECT source, rule, count(*) AS n, count(*) FILTER (failed_rules <> '' AND contains(failed_rules, rule)) AS k
    FROM judged,
         unnest(['', 'too_short', 'repeated_words', 'symbols', 'repeated_lines', 'shouting', 'long_words']) r(rule)
    WHERE source IS NOT NULL
    GROUP BY ALL
), priors AS (
    SELECT rule, avg(k / n) AS mean,
           (var_samp(k / n) / nullif(mean * (1 - mean), 0) - avg(1 / n)) / nullif(1 - avg(1 / n), 0) AS correlation,
           greatest(1 / greatest(correlation, 1 / 1001) - 1, 2) AS strength
    FROM counts
    GROUP BY rule
), hosts AS (
    SELECT source, max(rate) FILTER (rule = '') AS failure_rate,
           bool_or(rate > 0.5 AND rate - 2 * sqrt(rate * (1 - rate) / (n + strength + 1)) > mean) AS blocked
    FROM (SELECT *, (k + strength * mean) / (n + strength) AS rate FROM counts JOIN priors USING (rule))
    GROUP BY source
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed, failed_rules = '' AND blocked IS NOT TRUE AS kept,
       failed_rules, failure_rate AS host_failure_rate, blocked IS TRUE AS host_blocked
FROM judged LEFT JOIN hosts USING (source)
