"""Jobs over a folder of landing tables: each takes (spark, data_dir) and returns a DataFrame."""
