"""marginlens: budget, cost and margin analysis of a sales ledger on Spark.

The library turns raw sales ledgers into typed tables, rolls them up into a
monthly fact table and reports budget-versus-actual variance, cost structure
and margins by product, market and month.  Every job is a Spark DataFrame plan
built from native column expressions; money stays in exact decimals.

Packages
--------
``functions``  column expressions: text, counts, dates, money, ratios.
``sources``    readers: parquet tables, dropped CSV files, schema and previews.
``operators``  DataFrame -> DataFrame jobs: cleaning, the fact, reports,
               audits, time-series views, sketches and models.
``plans``      stored-table jobs: clean and fact builds, incremental loads,
               published views, CSV exports and the full refresh run.
``streaming``  Structured Streaming versions of the fact and the CSV intake.
"""

__version__ = "0.1.0"
