"""Named jobs: each takes ``(spark, lake_dir)``, reads the landed tables and returns a DataFrame."""
