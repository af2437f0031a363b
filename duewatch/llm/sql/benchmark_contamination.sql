WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS number, doc_id, item_id, is_item,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
           ) AS words
    FROM (
        SELECT doc_id, text, false AS is_item FROM documents
        UNION ALL BY NAME
        SELECT item_id::VARCHAR AS item_id, text, true AS is_item FROM benchmark
    )
),
sizes AS (SELECT DISTINCT least(len(words), 13) AS size FROM texts WHERE is_item AND len(words) > 0),
windows AS (
    SELECT number, item_id, is_item, size,
           unnest(range(1, len(words) - size + 2)) AS place,
           unnest([array_to_string(words[i : i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS phrase
    FROM texts JOIN sizes ON NOT is_item OR size = least(len(words), 13)
),
hits AS (
    SELECT doc.number, item.item_id, unnest(range(doc.place, doc.place + doc.size)) AS place
    FROM windows AS doc JOIN windows AS item USING (phrase)
    WHERE item.is_item AND NOT doc.is_item
),
found AS (
    SELECT number, count(DISTINCT place) AS hit, count(DISTINCT item_id) AS items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM hits GROUP BY number
)
SELECT doc_id,
       len(words) AS n_words,
       coalesce(hit, 0) AS n_hit,
       coalesce(items, 0) AS n_items,
       sha256(coalesce(item_ids, '')) AS items_sha256,
       coalesce(20 * hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN found USING (number)
WHERE NOT is_item
