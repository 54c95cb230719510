-- uses: document_words
-- All pairs that share a shingle, and everything that their links reach.
WITH RECURSIVE shingles AS (
  SELECT DISTINCT doc_id, translate(shingle, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS shingle
  FROM (
    SELECT doc_id, unnest(list_transform(range(1, greatest(len(words) - 3, 2)),
      lambda i: concat_ws(' ', words[i], words[i + 1], words[i + 2], words[i + 3], words[i + 4]))) AS shingle
    FROM document_words WHERE len(words) > 0
  )
), sized AS (
  SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS (
  SELECT a.doc_id, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
  GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reached AS (
  SELECT doc_id, doc_id AS other FROM documents
  UNION SELECT reached.doc_id, links.other FROM reached JOIN links ON reached.other = links.doc_id
)
SELECT doc_id, coalesce(any_value(size), 0) AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reached LEFT JOIN (SELECT DISTINCT doc_id, size FROM sized) USING (doc_id)
GROUP BY doc_id
