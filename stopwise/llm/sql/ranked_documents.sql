WITH terms AS (
    SELECT is_item, id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'
    )) AS term
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL SELECT true, item_id, text FROM benchmark
    )
),
postings AS (
    SELECT id AS doc_id, term, count(*) AS tf,
        count(*) OVER (PARTITION BY term) AS df,
        sum(count(*)) OVER (PARTITION BY id) AS n_own,
        sum(count(*)) OVER () AS n_terms,
        count(DISTINCT id) OVER () AS n_documents
    FROM terms
    WHERE NOT is_item
    GROUP BY id, term
),
scores AS (
    SELECT id AS item_id, doc_id, sum(
        floor(1000 * ln((2 * n_documents + 2) / (2 * df + 1)))::BIGINT
        * (1000000000 * tf // (1000 * tf + 12 * (75 + 25 * n_own * n_documents // n_terms)))
    )::BIGINT AS score
    FROM terms JOIN postings USING (term)
    WHERE is_item
    GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank,
    doc_id, score
FROM scores
WHERE score > 0
QUALIFY rank <= 20
