"""Structured Streaming versions of ingestion, scoring and monitoring.

Each ``start_*`` function takes streaming DataFrames from any source and an output directory, which also holds its
checkpoint. When restarted on the same directory, a stream resumes without losing or duplicating rows.
"""
