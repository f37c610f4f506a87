"""Named queries over a dataset: a folder of Parquet tables, described in ``dataset``.

Each query is a function of ``(spark, data_dir)`` that returns a DataFrame. Where the result can be
expressed in SQL, an adjacent ``<NAME>_SQL`` constant holds the DuckDB reference query that the
tests compare it against. Queries that write output use the shared scratch folder.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from phrasecast.plans import (
    approximate,
    autocomplete,
    completion,
    count_files,
    evaluation,
    learning,
    models,
    request_log,
    store,
    streams,
    text,
    upkeep,
    words,
)

Query = Callable[[SparkSession, str], DataFrame]

MODULES = (
    text,
    words,
    count_files,
    models,
    store,
    autocomplete,
    request_log,
    completion,
    evaluation,
    learning,
    approximate,
    streams,
    upkeep,
)


def named_queries() -> dict[str, Query]:
    """Return all query functions, keyed by name."""
    return {
        name: member
        for module in MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
