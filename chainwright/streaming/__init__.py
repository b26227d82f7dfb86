"""Structured Streaming jobs.

Each ``start_*`` function stores its checkpoint and tables under one ``root`` directory, and resumes
from the checkpoint when restarted with the same directory. By default it processes all available
data and stops; with ``every`` it keeps running at that trigger interval.
"""
