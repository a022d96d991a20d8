WITH RECURSIVE
-- include parts/main_boosted_inputs
,
-- include parts/scored_with_all_trees
SELECT row_id AS specimen_id, class_name, probability, is_prediction FROM scored
