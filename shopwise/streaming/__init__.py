"""Structured Streaming versions of the incremental jobs.

Streams read the raw tables' files as they land, de-duplicate by record id,
keep running aggregates in Spark's state store and
hand every micro-batch to ``foreachBatch``, which writes the changed keys as a
committed delta of a keyed table (``shopwise.streaming.tables``).  Progress is
kept in the query checkpoint; a replayed batch finds its delta already
committed and is skipped, so a restart neither loses nor double counts.
"""
