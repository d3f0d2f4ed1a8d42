"""orderlake: retail order ETL and reporting on Apache Spark.

The package turns raw daily order exports into validated, enriched order
lines and derives the shop's reports from them: daily revenue and top
categories, product performance, stock alerts, daily summaries and monthly
cohort retention.  Every transformation is a ``DataFrame -> DataFrame``
function, so it composes with ``df.transform`` and lets Catalyst plan the
whole job.

Layout:

* ``functions``  column expressions (status rule, rounding, coercion, dates)
* ``sources``    readers for the stored tables and the raw landing exports
* ``operators``  reusable relational steps (dedupe, lookups, validation)
* ``plans``      the pipelines and reports built from those steps
* ``sinks``      Parquet, JSON, CSV and catalog-table writers
* ``streaming``  Structured Streaming forms of the daily pipeline
* ``jobs``       ready-to-run entry points taking ``(spark, tables_dir)``
"""

from orderlake.errors import DataValidationError, JobError

__all__ = ["DataValidationError", "JobError"]
