"""Skew handling, partitioning and fault tolerance utilities for large clusters."""
