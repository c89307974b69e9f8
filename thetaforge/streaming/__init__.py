"""Structured Streaming versions of the ingest and reporting jobs.

Answer records arrive as files in a folder (or any file-source glob); each
job reads them with the stored schema, keeps its running state in the
query's checkpoint folder, and writes through a sink that commits each
micro-batch exactly once, so a stopped job restarted on the same checkpoint
neither loses nor doubles a record.
"""
