"""Structured Streaming jobs: reports and profiles kept current as log files land."""
