"""Structured Streaming versions of three jobs.

Each takes a streaming DataFrame of the raw rows (for example a file source
over a landing folder), keeps its state in the checkpoint, and writes to a
sink that tolerates a replayed micro-batch, so a restart from the checkpoint
never counts a row twice.
"""
