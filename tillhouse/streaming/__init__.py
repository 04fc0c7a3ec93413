"""Structured Streaming jobs that keep tables up to date between nightly refreshes.

Corrections can arrive months late, so the jobs use no event-time watermarks and store per-sale state in tables
rather than in memory. Every micro-batch is idempotent, and the final tables do not depend on arrival order or
batch boundaries.
"""
