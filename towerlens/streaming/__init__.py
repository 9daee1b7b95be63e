"""Structured Streaming jobs: restartable loads, running checks and weekly drift."""
