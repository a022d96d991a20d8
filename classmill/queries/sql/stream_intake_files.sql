-- include create_training_table
