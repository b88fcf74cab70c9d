"""Structured Streaming jobs: incremental feed loading and continuously updated results.

All of them checkpoint their progress, so a stopped job restarts where it
left off without losing or repeating input.
"""
