"""Structured Streaming jobs that update tables incrementally as files and deliveries arrive.

Feeds can correct bars years later, so these jobs set no watermark and never drop late data.
Each job resumes from its checkpoint after a restart, and its result is independent of
arrival order and micro-batch boundaries.
"""
