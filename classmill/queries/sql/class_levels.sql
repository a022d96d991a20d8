SELECT species AS label, (row_number() OVER (ORDER BY species) - 1)::INT AS code, count(*) AS n
FROM specimens WHERE species IS NOT NULL GROUP BY species
