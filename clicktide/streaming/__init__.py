"""Continuous versions of the jobs on Structured Streaming.

Continuous jobs have two stages, each its own query with its own checkpoint:

1. Ingest (``ingest``): new files are read with a declared schema, repeated
   deliveries are dropped by ``seq`` within a watermark on arrival order,
   and the rows are appended to a clean table by the exactly-once file sink.
   Bad CSV lines go to a quarantine table.
2. Analytics (``analytics``): the clean table is read as a stream, an
   event-time watermark bounds the state, and stateful aggregates write
   their changes in update mode to a versioned table (``sinks``).  The
   current result is the latest version of every key, so windows that are
   still open at the end of input are reported too.

Keeping deduplication in the first stage lets each query have the one
watermark it needs: arrival order to bound the deduplication state, event
time to bound the window state.
"""
