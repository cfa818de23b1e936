"""Restartable Structured Streaming jobs.

A :class:`footfall.streaming.job.StreamJob` holds a source, outputs and checkpoints. The other
modules define its processing logic, for example :func:`footfall.streaming.dashboard.dashboard`.
"""
