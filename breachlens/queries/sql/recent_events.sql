SELECT * FROM ${model_training_set} ORDER BY event_date DESC, event_id LIMIT 2000
