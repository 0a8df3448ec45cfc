"""tarmac: flight-delay analytics on Spark.

Loads monthly on-time flight records, converts local clocks to UTC, turns
flights into event streams, computes delay statistics in batch and over
sliding windows, builds repeatable training sets, and trains, evaluates and
applies on-time arrival models, all as DataFrame jobs.
"""

__all__ = ["session"]
