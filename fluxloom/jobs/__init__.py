"""Batch jobs. Each reads and writes under a root folder and returns a ``Report``."""
