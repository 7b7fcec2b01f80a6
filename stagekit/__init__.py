"""stagekit: data-quality checks and staging jobs for tabular extracts, built on PySpark.

The package reads landing extracts, repairs text fields, checks keys, measures and references,
stamps rows with audit columns and publishes each table with its rejected rows and a check summary.
Every operator is a DataFrame transformation made of Spark's built-in expressions, so Catalyst
plans, prunes and pushes filters down, and the work runs distributed on the cluster.

Sub-packages:

* ``functions``  column expressions (quote stripping, first token, measure tests, audit values)
* ``operators``  DataFrame operators (null, range, orphan and duplicate checks, profiles, sketches)
* ``sources``    readers for Parquet and CSV landing extracts
* ``sinks``      CSV publishing and reject writing
* ``plans``      the retail sales staging jobs and the reports built on the operators
* ``streaming``  Structured Streaming versions of the order-line jobs
"""

__version__ = "0.1.0"
