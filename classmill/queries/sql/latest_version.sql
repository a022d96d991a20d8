SELECT registered_name, model_version, run_id,
       count(*) OVER (PARTITION BY registered_name) AS n_versions
FROM model_versions
QUALIFY model_version = max(model_version) OVER (PARTITION BY registered_name)
