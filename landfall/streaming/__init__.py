"""Structured Streaming jobs: deliveries are picked up as they land and processed per micro-batch."""
