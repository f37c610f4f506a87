"""Batch jobs. Each reads its inputs from paths, writes its outputs and raises on failure."""
