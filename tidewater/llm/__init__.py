"""Jobs that turn a document corpus into training data.

Each module holds one operation as a function over DataFrames, and a job of
``(spark, tables_dir)`` that applies it to a whole table.
"""
