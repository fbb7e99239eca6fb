"""Structured Streaming jobs.

Each builder returns a ``StreamJob`` that stores its checkpoint and results in one folder.
Restarting with that folder resumes from the checkpoint. Spark may replay the last micro-batch on
restart, so every job's writes are idempotent.
"""
