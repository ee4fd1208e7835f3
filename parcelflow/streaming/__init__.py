"""Structured Streaming jobs.

Each job takes a session, the operational data directory, an ``output_dir`` for its tables and checkpoint,
and a ``feed`` that supplies its input. It returns its stored result when the feed ends. When restarted with
the same ``output_dir``, a job resumes without losing or duplicating input. Late data is never dropped.
"""
