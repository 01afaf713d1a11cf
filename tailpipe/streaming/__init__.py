"""Structured Streaming jobs: online training, landing, monitoring and scoring."""
