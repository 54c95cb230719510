-- Every rule tried on every page.
WITH addresses AS (
  SELECT page_id,
    translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
    regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
  FROM pages
), site_rules(action, site, prefix) AS (
  VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
    ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
), word_rules AS (
  SELECT format(shape, word) AS pattern
  FROM unnest(['casino', 'poker', 'porn', 'xxx', 'viagra', 'pills']) w(word), unnest(['{}.*', '{}-*', '*-{}.*', '*-{}-*']) s(shape)
), by_site AS (
  SELECT page_id, arg_max(site || prefix, length(site || prefix)) AS rule, arg_max(action, length(site || prefix)) AS action
  FROM addresses JOIN site_rules ON ends_with('.' || host, '.' || site) AND starts_with(path, prefix)
  GROUP BY page_id
), by_word AS (
  SELECT page_id, arg_max(pattern, (length(pattern), pattern)) AS pattern
  FROM addresses JOIN word_rules ON ('.' || host) GLOB ('*.' || pattern)
  GROUP BY page_id
)
SELECT page_id, host, path, rule, coalesce(action, if(pattern IS NULL, 'allow', 'block')) AS verdict,
  if(rule IS NULL, pattern, NULL) AS word_rule
FROM addresses LEFT JOIN by_site USING (page_id) LEFT JOIN by_word USING (page_id)
