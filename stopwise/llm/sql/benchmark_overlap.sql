WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL SELECT true, item_id, text FROM benchmark
    )
),
item_windows AS (
    SELECT id AS item_id, width, array_to_string(words[place:place + width - 1], ' ') AS passage
    FROM (
        SELECT *, least(len(words), 13) AS width, unnest(range(1, greatest(len(words) - 11, 2))) AS place
        FROM texts WHERE is_item AND len(words) > 0
    )
),
document_windows AS (
    SELECT id, place, array_to_string(words[place:place + width - 1], ' ') AS passage
    FROM (
        SELECT *, unnest(range(1, len(words) - width + 2)) AS place
        FROM texts JOIN (SELECT DISTINCT width FROM item_windows) ON width <= len(words)
        WHERE NOT is_item
    )
),
hits AS (
    SELECT id, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS items
    FROM (
        SELECT id, item_id, unnest(range(place, place + width)) AS word
        FROM document_windows JOIN item_windows USING (passage)
    )
    GROUP BY id
)
SELECT
    id AS doc_id,
    len(words) AS n_words,
    coalesce(n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    coalesce(20 * n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits USING (id)
WHERE NOT is_item
