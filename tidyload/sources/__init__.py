"""Reading sources in source order, staging them, and versioned table storage.

* ``ordered``      -- the ``_ord`` source-position column for Parquet, CSV and JSON scans.
* ``csv``, ``json_doc``, ``jdbc`` -- readers for the delivery formats.
* ``staging``      -- token nulling and staging writes with row and token counts.
* ``table_store``  -- versioned Parquet tables with atomic append and replace.
"""
