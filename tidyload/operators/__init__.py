"""Table-agnostic DataFrame operators.

* ``dedup``        -- keep the first row per key in source order; drop repeated rows.
* ``keys``         -- surrogate keys: dense first-appearance numbering, registries, key maps.
* ``cleaning``     -- fill defaults, drop incomplete rows, column selection, table cleaning.
* ``integrity``    -- drop rows whose foreign keys have no parent.
* ``incremental``  -- new, matched and changed rows; delete by keys; upsert; identity columns.
* ``profiling``    -- null profiles, sorted distinct values, cardinality and skew estimates.
"""
