"""Structured Streaming jobs over the record feed.

The feed table is read as a file stream.  Each job checkpoints its progress,
so a stopped job resumes where it left off, and every micro-batch writes its
results idempotently: a batch replayed after a restart writes nothing new.
"""
