WITH cells AS (
    SELECT species,
-- include parts/each_measurement
    FROM specimens
)
SELECT species, feature,
-- include parts/statistics
FROM cells GROUP BY species, feature
