"""Structured Streaming jobs.

``sinks`` turns any stream of ratings or requests into a writer that updates tables with
exactly-once semantics; the caller sets a trigger and starts it. ``jobs`` runs the same writers
until they have caught up with an input table, using ``arrivals`` to read it as a stream.

No sink uses a watermark, because late-arriving ratings must never be dropped.
"""
