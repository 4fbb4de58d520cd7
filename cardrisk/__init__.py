"""cardrisk: transaction-risk analytics on Apache Spark.

The package turns a labelled card-transaction feed into a checked ledger,
rule alerts, classifier and anomaly scores, evaluation tables, statistical
profiles and dashboard views.  Every operator takes and returns Spark
DataFrames so that Catalyst plans the work and the cluster runs it.

Layout:

* ``sources``   -- reading the stored tables and writing results.
* ``functions`` -- column expressions and scalable building blocks
  (rounding, global ordering without a single partition, exact quantiles).
* ``operators`` -- the analytical operators, grouped by subject.
* ``plans``     -- the batch jobs that chain operators and write tables.
* ``streaming`` -- Structured Streaming versions of the monitoring jobs.
* ``catalog``   -- every named query as a function of (spark, folder).
"""

__version__ = "0.1.0"
