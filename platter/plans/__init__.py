"""Jobs over the track catalog; each public job takes ``(spark, data_dir)`` and returns a DataFrame."""
