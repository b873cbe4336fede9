"""The marketplace pipeline built from the operators.

* ``spec``         -- declarative table specifications and declared source schemas.
* ``transform``    -- the cleaning chain of one table, driven by its spec.
* ``etl``          -- ``DailyEtl``: stage, transform and load one run.
* ``jobs``         -- ready-to-run jobs taking ``(spark, source_dir)``.
* ``reports``      -- audits, data-quality reports and estimates.
* ``backfill``     -- one-pass replay of the daily orders load.
* ``imputation``   -- product weight model.
* ``consistency``  -- cross-table checks on the cleaned tables.
* ``ingest``       -- staging of CSV, JSON and JDBC deliveries.
* ``reference_sql`` -- SQL restating the jobs' results, used by the tests.
"""
