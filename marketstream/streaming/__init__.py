"""Structured Streaming jobs: topic-to-index feeds and continuously maintained dashboards."""
