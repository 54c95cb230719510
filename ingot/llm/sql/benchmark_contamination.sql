-- Every stretch of every document, in each length that a window has, looked up among all windows.
WITH texts AS (
  SELECT doc_id, item_id, regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
  ) AS words
  FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
), windows AS (
  SELECT item_id, unnest(list_transform(range(1, greatest(len(words) - 8, 2)), lambda i: words[i:i + 9])) AS passage
  FROM texts WHERE doc_id IS NULL AND len(words) > 0
), stretches AS (
  SELECT doc_id, unnest(list_transform(range(1, len(words) - n + 2), lambda i: {start: i, passage: words[i:i + n - 1]}), max_depth := 2)
  FROM texts, (SELECT DISTINCT len(passage) AS n FROM windows) WHERE doc_id IS NOT NULL
), hits AS (
  SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items, string_agg(DISTINCT item, ',' ORDER BY item) AS items
  FROM (SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + len(passage))) AS place FROM stretches JOIN windows USING (passage))
  GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
  sha256(coalesce(items, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id) WHERE doc_id IS NOT NULL
