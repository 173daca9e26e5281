"""Structured Streaming over broker records: archive, quarantine, clean ingest, aggregates.

Streams run with ``trigger(availableNow=True)`` from a checkpoint folder, so a
stopped job restarts where it left off and a finished one re-run reads nothing
new.  Sinks are either Spark's exactly-once file sink or ``foreachBatch``
writers that are idempotent per batch id.
"""
