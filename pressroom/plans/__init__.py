"""Named jobs: each function takes ``(spark, catalog_dir)``, reads the raw tables it needs under
their declared schemas and returns the job's DataFrame."""
