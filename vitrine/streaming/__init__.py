"""Structured Streaming jobs over the landing table.

Landed responses arrive as files in a folder (or a glob); each job reads them
with ``readStream``, keeps its progress in a checkpoint folder, and writes
idempotently per micro-batch, so a stop and restart neither loses nor repeats
work.  ``Trigger.AvailableNow`` processes everything present and stops, which
suits scheduled runs; a processing-time trigger keeps the job running.
"""
