WITH texts AS (
    SELECT 'document' AS kind, doc_id AS id, text FROM documents
    UNION
    SELECT 'item', item_id, text FROM benchmark
), split AS MATERIALIZED (
    SELECT kind, id, row_number() OVER () AS entry,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words
    FROM texts
), words AS (
    SELECT kind, id, entry, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM split
), stretches AS MATERIALIZED (
    SELECT *, list(word) OVER (PARTITION BY entry ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS ahead
    FROM words
), windows AS (
    SELECT id AS item_id, word, ahead FROM stretches WHERE kind = 'item' AND len(ahead) = least(13, n_words)
), hit_words AS (
    SELECT s.entry, w.item_id, unnest(range(s.place, s.place + len(w.ahead))) AS place
    FROM stretches s JOIN windows w ON s.word = w.word AND s.ahead[1:len(w.ahead)] = w.ahead
    WHERE s.kind = 'document'
), hits AS (
    SELECT entry, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR) AS items
    FROM hit_words
    GROUP BY entry
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit, coalesce(hits.n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM split LEFT JOIN hits USING (entry)
WHERE kind = 'document'
