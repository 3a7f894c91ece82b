WITH split AS (
    SELECT doc_id, source, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(coalesce(text, ''), chr(10))
                 IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 1)) AS place,
           unnest([array_to_string(words[i:i + 2], ' ') FOR i IN range(1, len(words) - 1)]) AS phrase
    FROM split
), repeats AS (
    SELECT doc_id, count(DISTINCT covered) AS n_repeat_words
    FROM (SELECT doc_id, unnest([place, place + 1, place + 2]) AS covered
          FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1))
    GROUP BY doc_id
), counted AS (
    SELECT doc_id, source, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(lines) AS n_lines,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n_repeat_words, 0) AS n_repeat_words
    FROM split LEFT JOIN repeats USING (doc_id)
), checked AS (
    SELECT *, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
           concat_ws(',', IF(n_words < 50, 'too_short', NULL),
                     IF(2 * n_repeat_words > n_words, 'repeated_phrases', NULL),
                     IF(10 * n_symbols > n_words, 'many_symbols', NULL),
                     IF(2 * n_dup_lines > n_lines, 'repeated_lines', NULL),
                     IF(word_chars NOT BETWEEN 2 * n_words AND 20 * n_words, 'odd_word_length', NULL)) AS broken_rules,
           broken_rules != '' AS failed
    FROM counted
), hosts AS (
    SELECT source, count(*) AS n_docs, avg(failed::INT) AS share
    FROM checked WHERE source IS NOT NULL GROUP BY source
), moments AS (
    SELECT *, avg(share) OVER () AS mean, var_samp(share) OVER () AS variance, avg(1 / n_docs) OVER () AS noise
    FROM hosts
), shrunk AS (
    SELECT source, mean,
           IF(variance > 0 AND noise < 1, (variance / (mean * (1 - mean)) - noise) / (1 - noise), 0) AS correlation,
           IF(correlation > 0, least(greatest(1 / correlation - 1, 2), 1000), 1000) AS strength,
           (share * n_docs + mean * strength) / (n_docs + strength) AS rate,
           rate - 2 * sqrt(rate * (1 - rate) / (n_docs + strength + 1)) > greatest(mean, 0.5) AS rejected
    FROM moments
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
       NOT failed AND NOT coalesce(rejected, false) AS kept, coalesce(rejected, false) AS host_rejected, broken_rules
FROM checked LEFT JOIN shrunk USING (source)
