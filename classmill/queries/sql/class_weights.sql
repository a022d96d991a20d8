SELECT specimen_id, species,
       CASE WHEN species IS NOT NULL
            THEN (SELECT count(species) / count(DISTINCT species) FROM specimens)
                 / count(*) OVER (PARTITION BY species) END AS weight
FROM specimens
