"""vouchgraph: analytics over a community's confirmation graph, on Spark.

Members confirm having met each other in person. The stored graph is a table of
members (``users``) and a table of directed, timestamped, soft-deleted edges
(``confirmations``). The package computes degrees, reciprocity, verification,
feeds, digests and monthly statistics over whole tables, ingests raw event
batches and streams with a status per event, and reads an external account
directory for name lookups, blocks and renames.

Layout:

* ``sources``   - fixed-schema readers, the versioned table store and snapshots;
* ``functions`` - column expressions (name folding, timestamp checks, formats);
* ``operators`` - DataFrame -> DataFrame building blocks;
* ``plans``     - jobs that bind operators to stored tables under a path;
* ``streaming`` - Structured Streaming forms of the ingest and summary jobs.
"""

__version__ = "0.1.0"
