"""Structured Streaming versions of the monitoring jobs.

Each job reads its table as a file stream, keeps its state in the stream's
checkpoint, and writes every micro-batch into a folder keyed by the batch
(epoch) id.  A batch replayed after a restart rewrites the same folder, so
nothing is counted twice; readers take the latest epoch per key.
"""
