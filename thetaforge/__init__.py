"""thetaforge: item response theory scoring and assessment analytics on Spark.

The library turns three assessment tables -- raw answer records, item
calibrations under the three-parameter logistic (3PL) model, and per-test
ability estimates -- into probabilities of a correct answer, model-fit
diagnostics, classical test statistics, ability estimates and item
calibrations. Every transform is a DataFrame plan built from Spark's
built-in expressions, so Catalyst prunes columns, pushes filters into the
Parquet scans and picks join strategies from measured sizes.

Layout:

- ``functions``  column expressions (typing rules, the 3PL curve, audit stamps)
- ``sources``    table readers and writers with explicit schemas
- ``operators``  DataFrame -> DataFrame building blocks
- ``plans``      end-to-end jobs and reports over a folder of tables
- ``streaming``  Structured Streaming versions of the ingest and report jobs
"""

__version__ = "0.1.0"
