"""vitrine: Spark jobs for paged museum-collection data.

The package turns raw responses of a paged collection API (one landed row per
HTTP response) into three stored tables -- object metadata, media counts and
colour entries -- and answers analytical questions over those tables.  Every
job is a lazy DataFrame plan, so Catalyst prunes columns, pushes filters into
the Parquet scans and picks join strategies at run time.

Sub-packages:

* ``functions``  -- column expressions: strict JSON typing, ISO-8601 instants.
* ``sources``    -- readers for landed pages and stored tables (Parquet, JDBC).
* ``operators``  -- DataFrame -> DataFrame steps: page validation, record
  extraction, deduplication, staging, analytics, integrity checks.
* ``plans``      -- jobs with side effects: catalog refresh, ingest, upsert,
  compaction, the named-query catalog and ad-hoc SQL.
* ``streaming``  -- Structured Streaming versions of the landing jobs.
"""

__version__ = "0.1.0"
