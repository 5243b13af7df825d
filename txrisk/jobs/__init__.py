"""Ready-to-run jobs. Each takes a Spark session and the folder holding the
input tables (``account_txns``, ``txn_feed``, ``bank_accounts``,
``merchant_registry`` as Parquet) and returns a DataFrame.

Where a job has an exact statement in SQL, the SQL sits beside it as a
top-level constant; the tests run it in an embedded engine over the same
tables and compare.
"""
