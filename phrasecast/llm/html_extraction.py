"""Extract the main text of web pages using a wrapper (page template) inferred per host."""

import math
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phrasecast.defaults import require_int
from phrasecast.llm.articles import extract_blocks
from phrasecast.llm.batches import slices, configure_arrow_batch_size
from phrasecast.llm.columns import (
    text_or_empty,
    restore_passthrough_columns,
    alias_passthrough_columns,
    with_struct_fields,
)
from phrasecast.llm.html_tokens import parse
from phrasecast.llm.wrappers import (
    Outline,
    Part,
    collapse_rare_parts,
    fit_wrapper,
    infer_wrapper,
    merge_wrappers,
    prune_page_specific_parts,
)
from phrasecast.scaling.joins import broadcast_if_small, skew_join
from phrasecast.scaling.scratch import materialize

_PARTIAL_WRAPPERS_SCHEMA = "host STRING, lot BIGINT, wrapper STRING"


def extract_host(url: Column | str) -> Column:
    """Return the lowercase host of a URL, with or without a scheme, or "" if it has none."""
    pattern = r"^(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//)?(?:[^/?#@]*+@)?([^/?#:]*+)"
    return F.lower(F.regexp_extract(text_or_empty(url), pattern, 1))


def infer_wrappers(
    pages: DataFrame, pages_per_host: int = 256, fan_in: int = 32
) -> DataFrame:
    """Infer each ``host``'s wrapper, as JSON (``wrapper``) and in readable form (``expression``).

    A host's pages are hashed into buckets (``lot``) of about ``pages_per_host``, so a large host is
    fitted across many tasks. The partial wrappers are merged by tree aggregation, ``fan_in`` at a
    time, and rare parts are collapsed at every level, so task input does not grow with host size.
    Only outlines are shuffled, with long texts replaced by digests. Pages that differ only in minor
    boilerplate are deduplicated.
    """
    require_int("fan_in", fan_in, minimum=2)

    @F.arrow_udf("string")
    def build_outlines(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for htmls in batches:
            for row_slice in slices(htmls):
                parsed_pages = map(parse, htmls[row_slice].to_pylist())
                yield pa.array(
                    [Outline.of(page).to_json() for page in parsed_pages], pa.string()
                )

    configure_arrow_batch_size(pages.sparkSession)
    page_outlines = pages.select(
        extract_host("url").alias("host"), build_outlines(text_or_empty("html"))
    )
    outlines = materialize(page_outlines.toDF("host", "outline").distinct())
    bucket_counts = outlines.groupBy("host").agg(
        F.ceil(F.count("*") / pages_per_host).alias("n_lots")
    )
    with_counts = skew_join(
        outlines,
        broadcast_if_small(bucket_counts, F.octet_length("host") + 8),
        ["host"],
    )
    bucketed = with_counts.select(
        "host", "outline", F.pmod(F.xxhash64("outline"), "n_lots").alias("lot")
    )
    partial_wrappers = bucketed.groupBy("host", "lot").applyInArrow(
        _fit_partial_wrapper, _PARTIAL_WRAPPERS_SCHEMA
    )
    max_buckets = bucket_counts.agg(F.max("n_lots")).first()[0] or 0
    while (max_buckets := math.ceil(max_buckets / fan_in)) > 1:
        rebucketed = partial_wrappers.withColumn("lot", F.floor(F.col("lot") / fan_in))
        partial_wrappers = rebucketed.groupBy("host", "lot").applyInArrow(
            _merge_partial_wrappers, _PARTIAL_WRAPPERS_SCHEMA
        )
    schema = "host STRING, wrapper STRING, expression STRING"
    return materialize(
        partial_wrappers.groupBy("host").applyInArrow(_finalize_host_wrapper, schema)
    )


def _fit_partial_wrapper(lot: pa.Table) -> pa.Table:
    wrapper = collapse_rare_parts(
        fit_wrapper(map(Outline.from_json, _sort_longest_first(lot["outline"])))
    )
    return lot.select(["host", "lot"])[:1].append_column(
        "wrapper", [[wrapper.to_json()]]
    )


def _merge_partial_wrappers(lots: pa.Table) -> pa.Table:
    return lots.select(["host", "lot"])[:1].append_column(
        "wrapper", [[_merged(lots).to_json()]]
    )


def _finalize_host_wrapper(lots: pa.Table) -> pa.Table:
    wrapper = _merged(lots)
    wrapper_columns = {
        "expression": [str(wrapper)],
        "wrapper": [prune_page_specific_parts(wrapper).to_json()],
    }
    return pa.table({"host": lots["host"][:1], **wrapper_columns})


def _merged(lots: pa.Table) -> Part:
    return collapse_rare_parts(
        merge_wrappers(map(Part.from_json, _sort_longest_first(lots["wrapper"])))
    )


def _sort_longest_first(texts: pa.ChunkedArray) -> list[str]:
    return sorted(texts.to_pylist(), key=lambda text: (-len(text), text))


def extract_main_text(pages: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Add a ``text`` column with the article from each page's full ``html``, one block per line.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and reader comments are
    removed, as is text from the host's template. Character references are decoded, whitespace in a
    block is collapsed to a single space, and ``<br>`` ends a block. Content that the wrapper does
    not cover is treated as an extra optional slot. If a page has prose blocks, additional parts or
    unusual text next to the host's usual article element, their common ancestor is extracted.

    If a page's host has no wrapper, or the page uses a different template, it is processed on its
    own. Pages without a ``url`` are grouped as one host. Null or empty ``html`` yields empty text,
    sibling articles are treated as one, and empty input yields empty output. All rows are kept,
    including duplicates. Other columns pass through unchanged, except that an existing ``text``
    column is replaced. Pages of any length and depth are parsed in full, using at most about 100
    bytes of memory per input byte.
    """

    @F.arrow_udf("string")
    def extract_texts(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        load_wrapper = lru_cache(maxsize=256)(Part.from_json)

        def extract_page_text(html: str, wrapper_json: str | None) -> str:
            page = parse(html)
            wrapper = (
                load_wrapper(wrapper_json) if wrapper_json else infer_wrapper([page])
            )
            return "\n".join(extract_blocks(wrapper, page))

        for htmls, wrapper_jsons in batches:
            for row_slice in slices(htmls):
                texts = map(
                    extract_page_text,
                    htmls[row_slice].to_pylist(),
                    wrapper_jsons[row_slice].to_pylist(),
                )
                yield pa.array(list(texts), pa.string())

    configure_arrow_batch_size(pages.sparkSession)
    wrapper_column = "wrapper".ljust(
        max(map(len, pages.columns)) + 1, "_"
    )  # Avoid name collisions
    row_bytes = F.octet_length("host") + F.octet_length(wrapper_column)
    host_wrappers = broadcast_if_small(
        wrappers.select("host", F.col("wrapper").alias(wrapper_column)), row_bytes
    )
    keyed_pages = pages.select(
        *alias_passthrough_columns(pages), extract_host("url").alias("host")
    )
    joined = restore_passthrough_columns(
        skew_join(keyed_pages, host_wrappers, ["host"]), pages, wrapper_column
    )
    text = extract_texts(text_or_empty("html"), wrapper_column).alias("text")
    return with_struct_fields(joined, F.struct(text)).drop(wrapper_column)
