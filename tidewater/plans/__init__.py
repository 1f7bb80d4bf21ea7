"""Query plans: loads, reports, audits and run-log analytics, each a job of
``(spark, tables_dir)`` returning a DataFrame."""
