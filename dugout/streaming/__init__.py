"""Structured Streaming loads: landed files processed as they arrive.

Each stream reads a landing folder with the feed's declared schema and
applies a micro-batch function through `foreachBatch`. Every function is
idempotent for a replayed batch (merges keep the latest version, appends
skip keys already stored, and a commit table records finished batch ids),
so a restart from the streaming checkpoint neither loses nor doubles a row.
"""
