"""Structured Streaming jobs: the request log and staging files read as streams.

Each stream runs micro-batches through ``foreachBatch``: a batch's results
are written as one atomic batch of an append log, keyed by the epoch id, so
a batch replayed after a restart rewrites the same folder instead of adding
rows, and the query's checkpoint keeps its progress through the files.
"""
