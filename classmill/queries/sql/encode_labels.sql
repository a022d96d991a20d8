WITH levels AS (
-- include class_levels
)
SELECT specimen_id, code AS boosted_code, code + 1 AS logit_code, label AS decoded
FROM specimens LEFT JOIN levels ON label = species
