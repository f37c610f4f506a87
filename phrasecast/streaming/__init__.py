"""Structured Streaming jobs.

Each job takes a streaming DataFrame and an output directory, which also holds its checkpoint, and
returns the running query. Restarting a job on the same directory resumes it with exactly-once
semantics. By default a job processes the available data and stops; set ``every`` to a trigger
interval to keep it running.
"""
