WITH texts AS (
    SELECT doc_id AS id, text, false AS is_item FROM documents
    UNION ALL
    SELECT item_id, text, true FROM benchmark
), terms AS (
    SELECT id, is_item, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'
    )) AS term
    FROM texts
), postings AS (
    SELECT id AS doc_id, term, count() AS tf,
        count() OVER (PARTITION BY term) AS df,
        sum(count()) OVER (PARTITION BY id) AS n
    FROM terms
    WHERE NOT is_item
    GROUP BY id, term
), corpus AS (
    SELECT count(DISTINCT doc_id) AS documents, sum(tf) AS words FROM postings
), impacts AS (
    SELECT doc_id, term,
        floor(1000 * ln((2 * documents + 2) / (2 * df + 1)))::BIGINT AS weight,
        1000000000 * tf // (1000 * tf + 12 * (75 + 25 * n * documents // words)) AS impact
    FROM postings, corpus
), scored AS (
    SELECT id AS item_id, doc_id, sum(weight * impact)::BIGINT AS score
    FROM terms JOIN impacts USING (term)
    WHERE is_item
    GROUP BY ALL
)
SELECT item_id,
    (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank,
    doc_id, score
FROM scored
WHERE score > 0
QUALIFY rank <= 20
