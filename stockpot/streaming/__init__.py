"""Structured Streaming jobs.

Each job processes all available input in micro-batches and then stops, so it is run on a schedule.
Its checkpoint and tables are stored under one directory, and a later run on that directory resumes
from the checkpoint. Replaying a batch after an interruption does not create duplicates.
"""
