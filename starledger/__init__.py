"""starledger: sales-analytics jobs for a star schema, written on Spark DataFrames.

The package loads transaction, product and customer deliveries into typed
tables, joins them into one wide sales table, computes exact-decimal measures
(gross sales, profit, margin, average order value) for dashboard panels, and
validates each load.  Every job is a plain function over DataFrames so that
Catalyst plans the whole computation; nothing is collected to the driver.

Layout:

* ``schema``      – declared table schemas and column limits.
* ``session``     – session defaults and the shared work folder.
* ``sources``     – readers, delivery-file parsers and table writers.
* ``functions``   – ``Column`` building blocks: measures, calendar, text keys.
* ``operators``   – reusable DataFrame operators: joins, latest-row, ranking.
* ``plans``       – the jobs: model, reports, dashboard, quality, warehouse.
* ``streaming``   – Structured Streaming versions of the incremental jobs.
* ``jobs``        – every job as ``f(spark, base_path)`` over a folder of tables.
"""

__version__ = "0.1.0"
