"""demandcast: sales analytics and demand forecasting as Spark DataFrame jobs.

Sale lines are cleaned and rolled up into daily series, enriched with city
weather and post sentiment, reported on, turned into model features, and
used to train and score MLlib regressors under what-if scenarios.

Layout:
    sources    declared table schemas, CSV and Parquet stores, model registry
    functions  column expressions (day parsing, calendar, bins, text, formats)
    operators  DataFrame -> DataFrame steps (roll-ups, windows, joins, reports)
    ml         feature table, exact scalers and encoders, learners, metrics
    plans      whole jobs over a folder of input tables
    streaming  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
