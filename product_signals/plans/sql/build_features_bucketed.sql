SELECT * FROM {{build_features}}
