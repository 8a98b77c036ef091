"""Incremental loads built on Structured Streaming.

Each function takes a streaming DataFrame and a folder, processes all available data and returns. The folder holds
the checkpoint, so the next call resumes where the previous one finished or was interrupted. Spark may replay the
last micro-batch after an interruption, so every sink in this package is idempotent.
"""
