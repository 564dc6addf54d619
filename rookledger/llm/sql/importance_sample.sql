WITH texts AS (
    SELECT doc_id, text, false AS is_target FROM documents
    UNION ALL
    SELECT NULL, text, true FROM benchmark
), words AS (
    SELECT doc_id, is_target, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    )) AS word
    FROM texts
), spelt AS (
    -- The bits of each distinct word, from the lowest bit of its first byte.
    SELECT word, encode(word)::BIT AS bits,
        [get_bit(bits, xor(i, 7)::INT)::BIGINT FOR i IN range(8 * strlen(word))] AS stream
    FROM (SELECT DISTINCT word FROM words)
), hashed AS (
    -- CRC-32, whose reflected polynomial is EDB88320.
    SELECT word, xor(4294967295, list_reduce(
        stream, lambda crc, bit: xor(crc >> 1, (xor(crc, bit) & 1) * 3988292384), 4294967295
    )) % 10000 AS bucket
    FROM spelt
), features AS (
    FROM words JOIN hashed USING (word)
), counts AS (
    SELECT bucket, count_if(NOT is_target)::DOUBLE AS s, count_if(is_target)::DOUBLE AS t
    FROM features
    GROUP BY bucket
), gains AS (
    SELECT bucket, floor(1000 * ln(
        (t + 1) * (sum(s) OVER () + 10000) / ((s + 1) * (sum(t) OVER () + 10000))
    )) AS gain
    FROM counts
), weights AS (
    SELECT doc_id, count() AS n, floor(sum(gain) / count()) AS mean
    FROM features JOIN gains USING (bucket)
    GROUP BY doc_id
), scored AS (
    SELECT doc_id, coalesce(n, 0) AS n_features, coalesce(mean, 0)::BIGINT AS weight,
        weight + floor(-1000 * ln(-ln(
            (('0x' || sha256('2024:' || doc_id)[:8])::BIGINT + 0.5::DOUBLE) / 4294967296
        )))::BIGINT AS score
    FROM documents LEFT JOIN weights USING (doc_id)
), drawn AS (
    SELECT doc_id, row_number() OVER (ORDER BY score DESC, doc_id) AS rank
    FROM scored
    WHERE n_features >= 20
    QUALIFY rank <= 10 * count() OVER () // 100
)
SELECT scored.*, rank FROM scored LEFT JOIN drawn USING (doc_id)
