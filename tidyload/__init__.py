"""tidyload: Spark-native cleaning and incremental loading of raw marketplace tables.

The package is organised by role:

* ``tidyload.functions``  -- Column expressions (missing-value tokens, text and timestamp parsing).
* ``tidyload.sources``    -- ordered ingest from Parquet, CSV, JSON and JDBC, staging and the
                             versioned table store used for warehouse tables and key registries.
* ``tidyload.operators``  -- table-agnostic DataFrame operators: de-duplication, surrogate keys,
                             cleaning, orphan removal, change detection and profiling.
* ``tidyload.plans``      -- the marketplace table specifications and the daily jobs built from
                             the operators (stage, transform, load, audits and reports).
* ``tidyload.streaming``  -- Structured Streaming versions of the arrival-order jobs.
"""

__version__ = "0.1.0"
