"""lockstep: keep analytical tables in step with their sources on Apache Spark.

* :mod:`lockstep.operators` — DataFrame-to-DataFrame operators: key-wise diffs and change feeds,
  soft and hard sync, MERGE-style DML, key checks, extract histories, clustering, sketches.
* :mod:`lockstep.sources` — versioned Parquet tables, JDBC range reads, file inventories.
* :mod:`lockstep.functions` — column helpers and seeded data generators.
* :mod:`lockstep.streaming` — Structured Streaming jobs with exactly-once sinks.
* :mod:`lockstep.plans` — the named jobs over the customer and claims tables.
* :mod:`lockstep.session` — a tuned session builder and the shared folder for written tables.
"""
