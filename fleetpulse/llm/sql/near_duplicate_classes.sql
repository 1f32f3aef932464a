-- uses: document_words
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[n:n + 2], ' ') FOR n IN range(1, greatest(len(words) - 1, 2))]) AS shingle
    FROM document_words
    WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM document_words LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), pairs AS (
    SELECT a.doc_id, b.doc_id AS other_id, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY ALL
), links AS (
    SELECT pairs.doc_id, other_id, 2 * shared = a.n_shingles + b.n_shingles AS same_set
    FROM pairs JOIN sizes a ON a.doc_id = pairs.doc_id JOIN sizes b ON b.doc_id = other_id
    WHERE 100 * shared >= 90 * (a.n_shingles + b.n_shingles - shared)
), reached AS (
    SELECT doc_id, doc_id AS other_id, true AS same_set FROM sizes
    UNION
    SELECT reached.doc_id, links.other_id, reached.same_set AND links.same_set
    FROM reached JOIN links ON links.doc_id = reached.other_id
)
SELECT doc_id, n_shingles, min(other_id) AS component_id, min(other_id) FILTER (same_set) AS representative_id
FROM sizes JOIN reached USING (doc_id)
GROUP BY ALL
