"""Structured Streaming jobs: land pages, keep staged orders, daily revenue and customer history current."""
