"""Structured Streaming jobs: landing, per-patient window buffers, live detection and the legacy path."""
