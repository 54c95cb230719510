-- Every product row with a usable id, cleaned.
WITH tidied AS (
    SELECT trim(product_id, ' ') AS product_id,
           replace(trim(regexp_replace(product_name, '[ \t\n\v\f\r]+', ' ', 'g'), ' '), 'QuorvaBite', 'NuvrekFuel')
               AS full_name,
           trim(regexp_replace(regexp_replace(full_name, '\(.+\)', ''), ' +', ' ', 'g'), ' ') AS bare_name,
           trim(regexp_replace(category, '[ \t\n\v\f\r]+', ' ', 'g'), ' ') AS bare_category
    FROM raw_products
), polished AS (
    SELECT *, [
        replace(array_to_string([upper(w[1]) || lower(w[2:]) FOR w IN string_split(t, ' ')], ' '), 'Protien', 'Protein')
        FOR t IN [bare_name, bare_category]
    ] AS texts
    FROM tidied
)
SELECT product_id, texts[1] AS product_name, regexp_extract(full_name, '\((.+)\)', 1) AS variant, texts[2] AS category
FROM polished
WHERE regexp_full_match(product_id, '[0-9]{8}')
