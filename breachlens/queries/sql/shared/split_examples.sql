SELECT * FROM ${model_training_set} JOIN ${stratified_split} USING (event_id)
