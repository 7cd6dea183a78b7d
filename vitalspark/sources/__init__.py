"""Readers and writers: stored tables, message topics, alert logs, files and databases."""
