"""Plain DuckDB SQL for the results of this package that SQL can state. The tests compare the two."""

QUALITY_VERDICTS = r"""
WITH texts AS (SELECT doc_id, coalesce(text, '') AS text FROM documents),
split AS (
    SELECT *, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(text, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM texts),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER text || ' ' || lead(word, 2) OVER text AS phrase
    FROM placed WINDOW text AS (PARTITION BY doc_id ORDER BY place)),
covered AS (
    SELECT doc_id, count(DISTINCT place) AS n_repeat_words
    FROM (SELECT doc_id, unnest([place, place + 1, place + 2]) AS place
          FROM (FROM windows WHERE phrase IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1))
    GROUP BY doc_id),
top AS (SELECT doc_id, max(n) AS n_top_word
        FROM (SELECT doc_id, count(*) AS n FROM placed GROUP BY doc_id, word) GROUP BY 1),
measured AS (
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(lines) AS n_lines,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n_repeat_words, 0) AS n_repeat_words,
           len(list_filter(words, lambda word: regexp_matches(word, '[A-Za-z]|[^\x00-\x7F]'))) AS n_letter_words,
           len(regexp_extract_all(text, '[A-Z]')) AS n_upper, coalesce(n_top_word, 0) AS n_top_word
    FROM split LEFT JOIN covered USING (doc_id) LEFT JOIN top USING (doc_id)),
ledger AS (
    SELECT *, (n_words < 50)::BIGINT + 2 * (2 * n_repeat_words > n_words)::BIGINT
            + 4 * (10 * n_symbols > n_words)::BIGINT + 8 * (5 * n_dup_lines > 2 * n_lines)::BIGINT
            + 16 * (word_chars < 3 * n_words OR word_chars > 10 * n_words)::BIGINT
            + 32 * (5 * n_letter_words < 4 * n_words)::BIGINT + 64 * (2 * n_upper > word_chars)::BIGINT
            + 128 * (10 * n_top_word > 3 * n_words)::BIGINT + 256 * (n_words > 100000)::BIGINT AS failed_rules
    FROM measured)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       failed_rules % 4 > 0 AS base_failed, failed_rules % 256 = 0 AS kept, failed_rules,
       ['too_short', 'repeated_phrases', 'symbols', 'repeated_lines', 'word_length', 'few_letters', 'shouting',
        'stuffed_word'][list_position([1, 2, 4, 8, 16, 32, 64, 128], failed_rules % 256)] AS deciding_rule,
       CASE WHEN bit_count(failed_rules % 256) = 1 THEN count(*) OVER (PARTITION BY failed_rules % 256) END AS n_decided
FROM ledger
"""

BENCHMARK_MATCHES = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark UNION ALL SELECT false, doc_id, text FROM documents),
terms AS (
    SELECT is_item, id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts),
postings AS (SELECT id AS doc_id, term, count(*) AS tf FROM terms WHERE NOT is_item GROUP BY ALL),
lengths AS (SELECT doc_id, sum(tf)::BIGINT AS n FROM postings GROUP BY doc_id),
corpus AS (SELECT count(*) AS n_documents, sum(n)::BIGINT AS n_terms FROM lengths),
weights AS (
    SELECT term, floor(1000 * ln((2 * n_documents + 2)::DOUBLE / (2 * count(*) + 1)))::BIGINT AS w
    FROM postings, corpus GROUP BY term, n_documents),
scores AS (
    SELECT id AS item_id, doc_id,
           sum(w * (1000000000 * tf // (1000 * tf + 8 * (25 + 75 * n * n_documents // n_terms))))::BIGINT AS score
    FROM terms JOIN weights USING (term) JOIN postings USING (term) JOIN lengths USING (doc_id), corpus
    WHERE is_item GROUP BY ALL)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""
