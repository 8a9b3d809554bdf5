"""Structured Streaming jobs.

Each job reads a folder of files as a stream with a declared schema, keeps its progress in
a checkpoint folder under its output, and writes through a sink that is safe to replay, so
a stopped job resumes where it left off without losing or double counting rows. Jobs run
with ``trigger(availableNow=True)``: they process everything present, in micro-batches,
then stop; scheduling them repeatedly (or with a processing-time trigger) keeps results
current.
"""
