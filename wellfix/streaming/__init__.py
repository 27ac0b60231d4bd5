"""Structured Streaming jobs.

Each `StreamJob` can consume any stream with the expected schema. Its companion function replays the
stored feed through the job as a file stream and returns the job's final output.
"""
