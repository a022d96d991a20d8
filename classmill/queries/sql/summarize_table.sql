WITH cells AS (
    SELECT
-- include parts/each_measurement
    FROM specimens
)
SELECT feature AS column_name, 'double' AS column_type,
-- include parts/statistics
FROM (SELECT unnest(['sepal_length', 'sepal_width', 'petal_length', 'petal_width']) AS feature)
LEFT JOIN cells USING (feature) GROUP BY feature
UNION ALL BY NAME
SELECT unnest(['species', 'field_note']) AS column_name, 'string' AS column_type, count(*) AS n,
       unnest([count(*) - count(species), count(*) - count(field_note)]) AS n_missing
FROM specimens
