"""Structured Streaming jobs: the same measures and detectors on streams."""
