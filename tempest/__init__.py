"""tempest: keyed analytics over sensor readings and word streams on Spark.

The package is organised by role:

* ``sources``   - readers with fixed schemas for feeds, text, CSV and JSON.
* ``functions`` - column expressions (payload parsing, Java-style split,
  number formatting) and registered user functions.
* ``operators`` - ``DataFrame -> DataFrame`` building blocks: ingest,
  routing, rolling scans, windows, lateness, alerts, changelogs, top-k.
* ``sinks``     - payload builders and idempotent writers for files,
  topics, search indexes, key-value hashes and JDBC tables.
* ``plans``     - the named jobs, each a function ``(spark, data_dir)``.
* ``streaming`` - Structured Streaming forms with durable progress.
"""

__version__ = "0.1.0"
