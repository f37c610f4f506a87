"""Linear-time fingerprints of every prefix and single-character deletion of a text.

A fingerprint is the XOR of the hashes of all (position, character) pairs, stored as two 64-bit
halves. Each job uses new random seeds, so collisions cannot be crafted, and two distinct texts
collide with probability 2**-128.
"""

import secrets
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

HASH_HALVES = ["high", "low"]
"""Names of the two 64-bit columns that make up a fingerprint."""


def explode_characters(
    texts: DataFrame, text: Column, *passthrough_cols: str
) -> DataFrame:
    """Explode each text into (``position``, ``character``) rows, ending with a null character.

    ``number`` must uniquely identify each text. Repartitioning by it before the explode avoids
    shuffling the per-character rows.
    """
    n_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    characters = F.array_append(F.regexp_extract_all(text, F.lit("(?s)."), 0), None)
    exploded = F.posexplode(characters).alias("position", "character")
    return texts.repartition(n_partitions, "number").select(
        "number", *passthrough_cols, exploded
    )


def next_character() -> Column:
    """Return the next character for each row of ``explode_characters`` output."""
    return F.lead("character").over(_text_window())


class Fingerprints(NamedTuple):
    """Seeded hash functions. Fingerprints are returned as columns keyed by ``HASH_HALVES``."""

    seeds: dict[str, str]

    @classmethod
    def at_random(cls) -> "Fingerprints":
        return cls({half: secrets.token_hex(8) for half in HASH_HALVES})

    def of_start(self, text: Column) -> dict[str, Column]:
        """Hash a whole text to produce the initial value for ``so_far``."""
        return {
            half: F.xxhash64(F.lit(seed), text) for half, seed in self.seeds.items()
        }

    def so_far(self) -> dict[str, Column]:
        """Return the running fingerprint of the initial value and all preceding characters.

        Expects ``explode_characters`` output with the initial value in the ``HASH_HALVES`` columns.
        """
        preceding_window = _text_window().rowsBetween(Window.unboundedPreceding, -1)
        prefix_hashes = {
            half: F.zeroifnull(F.bit_xor(self._mark(half)).over(preceding_window))
            for half in HASH_HALVES
        }
        return {
            half: _xor(F.col(half), prefix_hash)
            for half, prefix_hash in prefix_hashes.items()
        }

    def without_character(self) -> dict[str, Column]:
        """Return the fingerprint of the text with the current row's character, if any, deleted.

        Expects ``explode_characters`` output.
        """
        running_window = _text_window().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        full_window = _text_window().rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )

        def deletion_fingerprint(char_hash: Column, shifted_hash: Column) -> Column:
            # Shift all characters left by one, then undo the shift up to and including this row.
            shift_correction = F.bit_xor(_xor(char_hash, shifted_hash)).over(
                running_window
            )
            return _xor(
                F.bit_xor(shifted_hash).over(full_window), shift_correction, char_hash
            )

        return {
            half: deletion_fingerprint(self._mark(half), self._mark(half, shift=-1))
            for half in HASH_HALVES
        }

    def _mark(self, half: str, shift: int = 0) -> Column:
        char_hash = F.xxhash64(
            F.lit(self.seeds[half]), F.col("position") + shift, "character"
        )
        return F.when(F.isnull("character"), 0).otherwise(char_hash)


def _text_window() -> WindowSpec:
    return Window.partitionBy("number").orderBy("position")


def _xor(*values: Column) -> Column:
    return reduce(lambda left, right: left.bitwiseXOR(right), values)
