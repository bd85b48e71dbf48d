"""Jobs that turn a raw document corpus into language-model training data.

Each module holds one operator: a function (or small class) over DataFrames
with its own parameters, and a thin ``*_job(spark, tables_dir)`` that applies
it to a whole table. Nothing outside this package imports it.
"""
