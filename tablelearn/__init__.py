"""tablelearn: classification, clustering and survival models on large tables with Spark.

The library takes DataFrames and returns DataFrames or fitted models.  Everything runs on
Spark SQL and MLlib: data cleaning and deduplication are joins and aggregations, models are
`pyspark.ml` estimators, and streams are Structured Streaming queries.  Only model-sized
values (a label vocabulary, a handful of cluster centres, a few coefficients) ever reach
the Spark driver.

Sub-packages:

* ``sources``   - readers for the digit scans, point files, lifetimes and CSV/text inputs.
* ``functions`` - column expressions: repeatable hashing, validation verdicts, parsing.
* ``operators`` - table operators: versions, sampling, features, labels, classifiers,
  evaluation, k-means and survival regression.
* ``plans``     - end-to-end jobs that compose the operators and write their reports.
* ``streaming`` - Structured Streaming versions of ingestion, scoring and counting.
"""

__version__ = "0.1.0"
