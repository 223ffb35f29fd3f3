"""playerpulse: game-activity statistics on Spark.

Turns a login log and a registration log into the platform's activity
metrics -- daily, trailing-week and previous-month active users, newly
registered users and retention by registration cohort -- plus the
analytics, data-quality, backfill and streaming jobs built on them.

Every metric is a lazy ``DataFrame -> DataFrame`` function of its input
tables and an explicit run date, written with native Spark expressions
so that Catalyst prunes columns, pushes the date bounds into the Parquet
scan and keeps the work inside whole-stage code generation.

Layout:

* ``functions`` -- column expressions: event dates, reporting periods.
* ``operators`` -- reusable projections, filters, joins and aggregates.
* ``plans`` -- the metrics and analytics, each one Catalyst plan.
* ``sources`` / ``sinks`` -- reading and writing tables.
* ``jobs`` -- runnable jobs: read, compute, write, report.
* ``streaming`` -- the metrics kept current from a stream of log files.
"""

__version__ = "0.1.0"
