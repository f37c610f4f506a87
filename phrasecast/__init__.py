"""Phrase counts, next-word models and autocomplete on Apache Spark.

The top-level API covers the text-to-suggestions pipeline. Everything else is in the subpackages.
"""

import sys

from pyspark import cloudpickle

from phrasecast.operators.cells import (
    live_model,
    model_rows,
    rank_suggestions,
    upsert_model,
)
from phrasecast.operators.counts import merge_counts, top_ngrams
from phrasecast.operators.model import (
    language_model,
    model_from_lines,
    model_from_texts,
)
from phrasecast.operators.ngrams import count_ngrams, expand_ngrams, text_lines
from phrasecast.operators.suggest import (
    reply_to_requests,
    suggest,
    suggest_batch,
    suggestions_json,
)
from phrasecast.operators.words import count_words
from phrasecast.scaling.scratch import scratch_scope
from phrasecast.session import build_session
from phrasecast.sources.catalog import declare_counts_table, drop_counts_table
from phrasecast.sources.count_files import export_top, write_counts
from phrasecast.sources.counts import read_counts
from phrasecast.sources.models import read_model, write_model
from phrasecast.sources.tables import read_table
from phrasecast.sources.text import read_lines, read_skip_patterns

__version__ = "0.3.0"

# Pickle this package by value so executors only need dependencies such as numpy and pyarrow.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = [
    "build_session",
    "count_ngrams",
    "count_words",
    "declare_counts_table",
    "drop_counts_table",
    "expand_ngrams",
    "language_model",
    "live_model",
    "merge_counts",
    "model_from_lines",
    "model_from_texts",
    "model_rows",
    "rank_suggestions",
    "read_counts",
    "read_lines",
    "read_model",
    "read_skip_patterns",
    "read_table",
    "reply_to_requests",
    "scratch_scope",
    "suggest",
    "suggest_batch",
    "suggestions_json",
    "text_lines",
    "upsert_model",
    "write_counts",
    "write_model",
]
