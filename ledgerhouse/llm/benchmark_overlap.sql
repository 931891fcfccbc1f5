WITH texts AS (
    SELECT is_item, id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
           ) AS words
    FROM (
        SELECT true AS is_item, item_id AS id, text FROM benchmark UNION ALL SELECT false, doc_id, text FROM documents
    )
), words AS (
    SELECT is_item, id, len(words) AS n_words, generate_subscripts(words, 1) AS start, unnest(words) AS word FROM texts
), ahead AS (
    SELECT *,
           list(word) OVER (PARTITION BY is_item, id ORDER BY start ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS next
    FROM words
), windows AS (
    SELECT id AS item_id, next AS wanted FROM ahead WHERE is_item AND len(next) = least(n_words, 13)
), hits AS (
    SELECT id, item_id, unnest(range(start, start + size)) AS position
    FROM ahead
    CROSS JOIN (SELECT DISTINCT len(wanted) AS size FROM windows)
    JOIN windows ON next[1:size] = wanted AND len(wanted) = size
    WHERE NOT is_item
), totals AS (
    SELECT id, count(DISTINCT position) AS n_hit, count(DISTINCT item_id) AS n_items,
           array_to_string(list_sort(list(DISTINCT CAST(item_id AS VARCHAR))), ',') AS items
    FROM hits
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, coalesce(20 * totals.n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN totals USING (id)
WHERE NOT is_item
