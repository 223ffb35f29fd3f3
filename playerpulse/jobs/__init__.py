"""Runnable jobs: read the logs, compute, write, report.

* ``metric_jobs`` -- one metric for one run date, and all five at once.
* ``backfill_jobs`` -- a metric for every requested run date in one job.
* ``incremental`` -- restartable jobs with durable ledgers: requested runs,
  an id-bookmark DAU refresh, the registration registry upsert.
* ``table_jobs`` -- append, skip-empty and replace-by-period writes, catalog
  tables, the bucketed registration table and the user-day rollup.
* ``log_views`` -- each building block of the metrics over the whole logs.
* ``reports`` -- analytics, user, data-quality, estimate and forecast jobs.
"""
