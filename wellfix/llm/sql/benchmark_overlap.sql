WITH texts AS (
    SELECT row_number() OVER () AS place, doc_id AS id, text, false AS is_item FROM documents
    UNION ALL
    SELECT 0, item_id, text, true FROM benchmark
), split AS MATERIALIZED (
    SELECT place, id, is_item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), patterns AS (
    SELECT id, least(len(words), 10) AS width, unnest(list_transform(
        range(1, greatest(len(words) - 9, 1) + 1), lambda i: array_to_string(words[i:i + 9], ' '))) AS passage
    FROM split WHERE is_item AND len(words) > 0
), placed AS (
    SELECT place, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM split WHERE NOT is_item
), ahead AS (
    SELECT place, start,
        list(word) OVER (PARTITION BY place ORDER BY start ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
    FROM placed
), passages AS (
    SELECT place, start, width, array_to_string(words[1:width], ' ') AS passage
    FROM ahead, (SELECT DISTINCT width FROM patterns)
), hit_words AS (
    SELECT place, id::VARCHAR AS item, unnest(range(start, start + width)) AS word
    FROM passages JOIN patterns USING (passage, width)
), hits AS (
    SELECT place, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hit_words GROUP BY place
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, hits.place IS NOT NULL AS contaminated
FROM split LEFT JOIN hits ON split.place = hits.place WHERE NOT is_item
