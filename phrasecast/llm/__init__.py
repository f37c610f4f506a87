"""Operators that turn a raw corpus into training data for language models.

========================  ==============================================================
``html_extraction``       Main content extraction using per-host wrapper induction
``quality_rules``         Repetition rules and a likelihood ratio against trusted texts
``quality_classifier``    Boosted trees over document statistics
``licenses``              Licence detection using a positional index of rare words
``jaccard_join``          Near-duplicate detection using signature trees
``pii``                   PII detection and redaction using only SQL expressions
``curriculum``            Source mixing with weights that vary during training
``bpe``                   BPE encoding and decoding using a table of distinct words
``token_counts``          Exact token counts for every prefix
``neighbours``            Nearest-neighbour search using int8 tiles
``exact_search``          Maximum integer inner product search using a bit-sliced index
``periodic_runs``         Detection of consecutive word repeats using suffix arrays
``prefix_trie``           Shared conversation prefix detection using block hashes
========================  ==============================================================

Operators that add columns preserve every input row, including duplicates, and overwrite input
columns with the same names. The rest of the library does not depend on this package.
"""
