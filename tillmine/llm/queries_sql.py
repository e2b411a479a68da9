"""DuckDB reference queries, used by the tests, for the SQL-expressible parts of the corpus jobs."""

# Reference for all of `near_duplicate_groups`; counts shared shingles for every document pair.
NEAR_DUPLICATE_GROUPS_SQL = r"""
    WITH RECURSIVE split AS (
        SELECT doc_id, regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
        FROM documents),
    placed AS (
        SELECT doc_id, len(words) AS n, unnest(words) AS word, unnest(range(len(words))) AS place
        FROM split),
    shingles AS (
        SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
        FROM placed QUALIFY place <= greatest(n - 5, 0)),
    sizes AS (
        SELECT doc_id, count(shingle) AS n
        FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
    common AS (
        SELECT a.doc_id, b.doc_id AS other, count(*) AS shared
        FROM shingles a JOIN shingles b USING (shingle) WHERE a.doc_id <> b.doc_id GROUP BY ALL),
    links AS (
        SELECT common.doc_id, other
        FROM common JOIN sizes a USING (doc_id) JOIN sizes b ON b.doc_id = other
        WHERE 100 * shared >= 80 * (a.n + b.n - shared)),
    reached AS (
        SELECT doc_id, doc_id AS other FROM documents
        UNION SELECT reached.doc_id, links.other
        FROM reached JOIN links ON links.doc_id = reached.other)
    SELECT doc_id, n AS n_shingles,
        (SELECT min(other) FROM reached WHERE reached.doc_id = sizes.doc_id) AS component_id
    FROM sizes"""

# Reference for the `quality_rules` columns up to and including `base_failed`.
TEXT_COUNTS_SQL = r"""
    WITH split AS (
        SELECT doc_id, coalesce(text, '') AS whole,
            regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
            [line FOR line IN string_split(whole, chr(10))
                IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
        FROM documents),
    placed AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split),
    windows AS (
        SELECT doc_id, place, word, lead(word) OVER next AS second, lead(word, 2) OVER next AS third
        FROM placed WINDOW next AS (PARTITION BY doc_id ORDER BY place)),
    repeated AS (
        SELECT doc_id, place FROM windows
        QUALIFY count(third) OVER (PARTITION BY doc_id, word, second, third) > 1),
    covered AS (
        SELECT doc_id, count(DISTINCT place) AS n
        FROM (SELECT doc_id, place + unnest([0, 1, 2]) AS place FROM repeated) GROUP BY doc_id)
    SELECT doc_id, len(words) AS n_words,
        length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
        n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
    FROM split LEFT JOIN covered USING (doc_id)"""

# Reference for the `licence_scan` columns up to and including `base_labels`.
BASE_NOTICES_SQL = r"""
    WITH split AS (
        SELECT doc_id, regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
        FROM documents),
    placed AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split),
    found AS (
        SELECT doc_id, place, CASE
            WHEN word = 'cc' AND lead(word) OVER next = 'by' THEN 'cc-by'
            ELSE CASE word || ' ' || lead(word) OVER next || ' ' || lead(word, 2) OVER next
                WHEN 'general public license' THEN 'gpl'
                WHEN 'all rights reserved' THEN 'reserved' END END AS label
        FROM placed WINDOW next AS (PARTITION BY doc_id ORDER BY place) QUALIFY label IS NOT NULL)
    SELECT doc_id, any_value(len(words)) AS n_words, count(label) AS n_base,
        min(place) AS first_word, max(place) AS last_word,
        coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
    FROM split LEFT JOIN found USING (doc_id) GROUP BY doc_id"""
