WITH names AS (
    SELECT DISTINCT category_id, trim(lower(brand), ' ') AS brand_key,
           trim(regexp_replace(strip_accents(lower(name)), '[^a-z0-9]+', ' ', 'g')) AS name_key
    FROM stored_products
), shingled AS (
    SELECT *, list_distinct([substr(name_key, i, 3) FOR i IN range(1, len(name_key) - 1)]) AS grams
    FROM names WHERE brand_key <> '' AND len(name_key) >= 3
), pairs AS (
    SELECT category_id, brand_key, a.name_key AS name_a, b.name_key AS name_b,
           len(list_intersect(a.grams, b.grams)) AS shared,
           len(a.grams) + len(b.grams) - shared AS combined
    FROM shingled a JOIN shingled b USING (category_id, brand_key)
    WHERE a.name_key < b.name_key
)
SELECT category_id, brand_key, name_a, name_b, shared / combined AS similarity
FROM pairs
WHERE 10 * shared >= 7 * combined
