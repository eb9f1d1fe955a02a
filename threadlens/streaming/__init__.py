"""Structured Streaming jobs over landed feed files.

Every job reads its source as a file stream with a fixed schema, keeps a
checkpoint (offsets plus operator state) so a restart resumes exactly where
it stopped, and runs with ``trigger(availableNow=True)``: it processes
everything available and stops, which suits a scheduled incremental job.
"""
