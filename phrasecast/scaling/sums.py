"""NumPy integer sums that raise on overflow, matching Spark's behavior."""

import numpy as np


def segment_sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum each segment of the 64-bit ``values``, where ``starts`` holds the segment offsets."""
    sums = np.add.reduceat(values, starts)
    # An overflowed sum is off by a multiple of 2**64, far more than any float rounding error.
    if np.any(
        np.abs(np.add.reduceat(values, starts, dtype=np.float64) - sums) > 2.0**63
    ):
        raise OverflowError("a sum of counts does not fit into 64 bits")
    return sums
