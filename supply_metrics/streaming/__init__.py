"""Structured Streaming jobs: continuous landing, current-row dedupe and monthly KPIs.

Streams read arriving extract files with declared schemas. Progress lives in
a checkpoint folder, so a stopped job resumes where it left off; a rerun of
an interrupted micro-batch rewrites the same results (every sink here is
either Spark's exactly-once file sink or an idempotent merge).
"""
