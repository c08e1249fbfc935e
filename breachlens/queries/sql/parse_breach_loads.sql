SELECT DISTINCT * EXCLUDE (loaded_at) FROM ${typed_loads}
