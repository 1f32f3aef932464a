-- uses: document_words
WITH tokens AS (
    -- A blank is no word, so it can stand for the end of a text.
    SELECT doc_id, crc32_text % 7 = 2 AS held_out, unnest(list_append(words, ' ')) AS token FROM document_words
), counts AS (
    SELECT token, count(*) AS n FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT coalesce(sum(n), 0)::BIGINT AS train_tokens, count(*) AS kinds FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(n) AS n_known, train_tokens,
       sum(log10((coalesce(n, 0) + 1) / (train_tokens + kinds + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY ALL
