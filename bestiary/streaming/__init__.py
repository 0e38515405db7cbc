"""Structured Streaming jobs: staging, storage loads, live marts and monitors.

A job processes all available input and returns its table. If ``every`` is set, for example to
``"5 minutes"``, it keeps running at that trigger interval instead. Rerunning with the same ``output`` resumes
from the checkpoint. No job uses a watermark, because late rows must never be dropped.
"""
