-- Each benchmark window is joined to every place where a document has the same words.
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS text_no, *,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (
        SELECT true AS is_document, doc_id, text FROM documents
        UNION ALL BY NAME
        SELECT DISTINCT false AS is_document, item_id::VARCHAR AS item_id, text FROM benchmark)
), words AS (
    SELECT text_no, is_document, item_id, len(words) AS n_words,
        unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM texts
), runs AS (
    SELECT *, list(word) OVER (
        PARTITION BY text_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM words
), windows AS (
    SELECT * FROM runs WHERE NOT is_document AND len(run) = least(n_words, 10)
), candidates AS (
    SELECT text_no, place, run[:width] AS run
    FROM runs JOIN (SELECT DISTINCT len(run) AS width FROM windows) ON width <= len(run)
    WHERE is_document
), hits AS (
    -- The windows of one unbroken match keep their shift and follow each other.
    SELECT c.text_no, c.place, w.item_id, w.text_no AS item_no, len(run) AS width,
        c.place - w.place AS shift,
        c.place - row_number() OVER (
            PARTITION BY c.text_no, w.text_no, c.place - w.place ORDER BY c.place) AS match_no
    FROM candidates c JOIN windows w USING (run)
), matches AS (
    SELECT text_no, item_id, min(place) AS start, max(place + width) AS stop
    FROM hits GROUP BY text_no, item_id, item_no, shift, match_no
), findings AS (
    SELECT text_no, list_unique(flatten(list(range(start, stop))))::BIGINT AS n_hit,
        list_sort(list(DISTINCT item_id)) AS items, max(stop - start) AS longest_match
    FROM matches GROUP BY text_no
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    findings.text_no IS NOT NULL AS contaminated, coalesce(longest_match, 0) AS longest_match
FROM texts LEFT JOIN findings USING (text_no)
WHERE is_document
