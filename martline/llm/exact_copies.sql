-- For each document: the smallest id with the same text, white space normalised, and how many share it.
SELECT doc_id, min(doc_id) OVER (PARTITION BY normal) AS keep_id, count(*) OVER (PARTITION BY normal) AS group_size,
       doc_id = min(doc_id) OVER (PARTITION BY normal) AS kept, sha256(normal) AS text_sha256
FROM (SELECT doc_id, regexp_replace(coalesce("text", ''), '[\x20\x09-\x0D]+', ' ', 'g') AS normal FROM documents)
