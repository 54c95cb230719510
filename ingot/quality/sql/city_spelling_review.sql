WITH cities AS (
    SELECT * FROM value_maps WHERE map_name = 'city'
), spellings AS (
    SELECT trim(regexp_replace(city, '[ \t\n\v\f\r]+', ' ', 'g'), ' ') AS spelling, count(*) AS row_count
    FROM (SELECT DISTINCT * FROM raw_customers)
    GROUP BY 1
)
-- DuckDB measures edits in bytes, so this states the result only for spellings in ASCII.
SELECT spelling, row_count, exact.mapped_value AS mapped_city, near.mapped_value AS suggested_city,
       levenshtein(lower(spelling), lower(near.mapped_value))::INT AS distance
FROM spellings
LEFT JOIN cities exact ON exact.raw_value = spelling
LEFT JOIN cities near ON exact.raw_value IS NULL AND levenshtein(lower(spelling), lower(near.mapped_value)) <= 2
WHERE spelling <> ''
QUALIFY row_number() OVER (PARTITION BY spelling ORDER BY distance, suggested_city) = 1
