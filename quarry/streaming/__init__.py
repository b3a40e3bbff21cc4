"""Structured Streaming jobs over the same datasets.

Each job reads a table folder as a file stream, keeps its running state in
Spark's checkpointed state store, and writes every micro-batch with an
idempotent ``foreachBatch`` sink (a replayed batch overwrites its own
folder), so a restart from the checkpoint neither loses nor double-counts.
"""
