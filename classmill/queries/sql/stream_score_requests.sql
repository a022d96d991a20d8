-- include batch_scoring_job
