"""Runnable jobs and the catalog of named queries over a folder of stored tables."""
