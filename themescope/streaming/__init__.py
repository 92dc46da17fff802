"""Structured Streaming jobs over arriving files.

Every job keeps its progress in a checkpoint folder and writes through a sink
that is idempotent per micro-batch, so a stopped and restarted query neither
loses nor repeats rows.  ``trigger(availableNow=True)`` processes what is
there and stops; a processing-time trigger keeps a query running.
"""
