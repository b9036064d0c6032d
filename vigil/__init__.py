"""vigil: behavioural analytics on event logs and ledgers, built on Spark.

Three analyses share one library:

* login threats (brute-force addresses, impossible travel) over authentication logs,
* insider threats (off-shift bulk transfers, per-employee volume outliers) over
  system-access logs joined to an HR roster,
* customer value and churn (recency, frequency and monetary value segments) over a
  transaction ledger joined to customer profiles.

Every job is a ``DataFrame -> DataFrame`` plan of native Spark expressions; column
names and thresholds are keyword arguments.  Sub-packages:

``sources``    declared schemas, table readers, CSV ingest with quarantine, sinks
``functions``  column expressions (distance, elapsed time, robust scores, labels)
``operators``  reusable distributed operators (exact and approximate group
               quantiles, bucketed previous-row lookup, connected components,
               scenario injection)
``plans``      the analyses and their reports
``streaming``  Structured Streaming and incremental (batch-upsert) variants
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
