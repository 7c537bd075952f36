"""End-to-end jobs. Each public job takes ``(spark, data_dir)``, reads the
named tables under ``data_dir`` and returns its result as a DataFrame."""
