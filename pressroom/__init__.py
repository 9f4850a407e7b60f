"""pressroom: batch and streaming analytics over a statistics publisher's content catalog.

The catalog holds legacy HTML posts, Google-Docs posts with their revisions, charts with JSON
configurations, datasets, variables and their data values, tags, and a page-view log.  Every job
here is a Spark DataFrame program: inputs are Parquet tables, outputs are DataFrames or tables
written back as Parquet, and the heavy lifting runs on Spark executors.

Layout
------
``sources``    declared schemas, table loading, quarantine, snapshot publishing
``functions``  reusable column expressions (URL parsing, HTML to markdown, JSON access, numbers)
``operators``  DataFrame-in, DataFrame-out building blocks, grouped by subject
``plans``      one function per named job, taking ``(spark, catalog_dir)``
``streaming``  Structured Streaming jobs over the page-view log and GDocs revisions
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
