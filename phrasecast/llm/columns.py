"""Column helpers shared by the operators, implemented with built-in Spark expressions only."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_or_empty(text: Column | str) -> Column:
    """Cast a column to a valid UTF-8 string, replacing null with the empty string."""
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.make_valid_utf8(column.cast("string")), F.lit(""))


def with_struct_fields(df: DataFrame, fields: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing existing columns with the same names.

    The struct is expanded by a generator, so filter pushdown cannot make Spark evaluate it twice.
    """
    expanded_df = df.select(*alias_passthrough_columns(df), F.inline(F.array(fields)))
    return restore_passthrough_columns(
        expanded_df, df, *expanded_df.columns[len(df.columns) :]
    )


def alias_passthrough_columns(df: DataFrame) -> list[Column]:
    """Alias all columns to numbered names to avoid collisions with an operator's own columns."""
    escaped_names = [name.replace("`", "``") for name in df.columns]
    return [
        F.col(f"`{name}`").alias(f"input{index}")
        for index, name in enumerate(escaped_names)
    ]


def restore_passthrough_columns(
    result_df: DataFrame, input_df: DataFrame, *added_columns: str
) -> DataFrame:
    """Select the passthrough columns under their original names, followed by ``added_columns``.

    An added column replaces any column of ``input_df`` with the same name.
    """
    passthrough = [
        (index, name)
        for index, name in enumerate(input_df.columns)
        if name.lower() not in added_columns
    ]
    return result_df.select(
        *[F.col(f"input{index}").alias(name) for index, name in passthrough],
        *added_columns,
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` only once, even inside nested lambdas."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array, such as a running sum.

    The stride doubles in each pass (Hillis-Steele), which takes O(n log n) steps rather than the
    O(n^2) of repeated appends.
    """

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(combine(acc[i - stride], x)),
        )

    def scan(array: Column) -> Column:
        max_exponent = F.log2(F.greatest(F.size(array), F.lit(1))).cast("int")
        return F.aggregate(F.sequence(F.lit(0), max_exponent), array, scan_step)

    return bind_once(values, scan)
