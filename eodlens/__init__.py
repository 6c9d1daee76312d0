"""eodlens: end-of-day securities market analytics on Apache Spark.

Landed documents (JSON envelopes, HTML pages, CSV files and raw quote
snapshots) are parsed on the executors into typed tables, and every report
is a DataFrame transform over those tables, so the same code serves one
trading day or a multi-year archive.

Sub-packages:

* ``functions`` - column expressions (number, text and date parsing).
* ``sources``   - landed-table readers and document parsers, plus sinks.
* ``operators`` - reusable DataFrame operators (filters, ranking, joins,
  windows, deduplication).
* ``plans``     - ingest jobs and reports built from the operators.
* ``streaming`` - Structured Streaming versions of the ingest jobs.
"""

__version__ = "0.1.0"
