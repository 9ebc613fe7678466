"""Structured Streaming sources, idempotent sinks and the streaming jobs.

Sinks written with ``foreachBatch`` store each micro-batch under its own
``batch_id`` folder and overwrite it on replay, so a batch re-run after a
failure replaces its own output instead of adding to it; together with the
checkpointed source offsets this gives exactly-once results.
"""
