"""Point-in-time lookups of what the model would have suggested for each past request."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phrasecast.operators.cells import CELL_KEY
from phrasecast.operators.requests import deduplicate_requests
from phrasecast.scaling.groups import max_before, sum_before, with_running_aggregates
from phrasecast.scaling.joins import skew_join
from phrasecast.scaling.scratch import materialize, materialize_if_large
from phrasecast.scaling.sizes import disable_broadcast

# Tie-break order for equal timestamps: requests and cell versions fall in that load's epoch.
_REQUEST, _CELL, _LOAD = 0, 1, 2

# A block is the 2**level epochs of a prefix that start at index * 2**level.
_BLOCK_KEY = ["prefix", "level", "index"]


def suggest_as_of(cells: DataFrame, requests: DataFrame) -> DataFrame:
    """Return each request's stored word count (``n_words``) and top word as of ``requested_at``.

    A prefix's loads divide time into epochs, numbered from 1 for the newest, and each cell version
    is valid for a range of epochs. As in a segment tree, each range is split into a few aligned
    power-of-two blocks, and each epoch looks up the blocks that contain it. Requests are never
    joined directly to versions, so the cost stays near-linear even for a prefix with many of both.
    """
    timeline = materialize(_assign_epochs(cells, requests))
    request_epochs = timeline.filter(F.col("kind") == _REQUEST).select(
        "request_id", "prefix", "epoch"
    )
    versions = timeline.filter(F.col("kind") == _CELL).select(
        *CELL_KEY, "probability", "epoch"
    )

    ranges = with_running_aggregates(
        versions, CELL_KEY, ["epoch"], newer=max_before(F.col("epoch"))
    )
    candidate = F.struct((-F.col("probability")).alias("order"), "word", "probability")
    block_stats = (
        _split_ranges_into_blocks(
            ranges, first=F.zeroifnull("newer") + 1, end=F.col("epoch") + 1
        )
        .groupBy(*_BLOCK_KEY)
        .agg(F.count("*").alias("n_words"), F.min(candidate).alias("best"))
    )
    epoch_blocks = (
        request_epochs.select("prefix", "epoch")
        .distinct()
        .withColumn("level", _explode_levels(F.col("epoch")))
        .withColumn("index", _block_index(F.col("epoch")))
    )
    epoch_stats = (
        skew_join(epoch_blocks, disable_broadcast(block_stats), _BLOCK_KEY, "inner")
        .groupBy("prefix", "epoch")
        .agg(F.sum("n_words").alias("n_words"), F.min("best").alias("best"))
    )
    return skew_join(request_epochs, epoch_stats, ["prefix", "epoch"]).select(
        "request_id",
        F.zeroifnull("n_words").alias("n_words"),
        F.col("best.word").alias("label"),
        "best.probability",
    )


def suggest_as_logged(cells: DataFrame, requests: DataFrame) -> DataFrame:
    """Return ``suggest_batch``-style results for every request row, as of its ``logged_at``.

    Uses the same epochs and blocks as ``suggest_as_of``. Only epochs with requests are ranked.
    """
    logged_requests = requests.withColumn("requested_at", F.col("logged_at"))
    timeline = materialize(_assign_epochs(cells, logged_requests))
    request_epochs = timeline.filter(F.col("kind") == _REQUEST).select(
        "request_id", "prefix", "epoch"
    )
    versions = timeline.filter(F.col("kind") == _CELL).select(
        *CELL_KEY, "probability", "epoch"
    )

    ranges = with_running_aggregates(
        versions, CELL_KEY, ["epoch"], newer=max_before(F.col("epoch"))
    )
    version_blocks = _split_ranges_into_blocks(
        ranges, first=F.zeroifnull("newer") + 1, end=F.col("epoch") + 1
    )
    epoch_blocks = (
        request_epochs.select("prefix", "epoch")
        .distinct()
        .withColumn("level", _explode_levels(F.col("epoch")))
        .withColumn("index", _block_index(F.col("epoch")))
    )
    block_words = disable_broadcast(
        version_blocks.select(*_BLOCK_KEY, "word", "probability")
    )
    epoch_words = materialize_if_large(
        skew_join(epoch_blocks, block_words, _BLOCK_KEY, "inner")
    )
    rank_order = [F.desc("probability"), "word"]
    ranked = with_running_aggregates(
        epoch_words, ["prefix", "epoch"], rank_order, ahead=sum_before(F.lit(1))
    )
    request_rows = skew_join(
        requests.select("request_id"), request_epochs, ["request_id"]
    )
    status = (
        F.when(F.isnull("prefix"), "error")
        .when(F.isnull("word"), "miss")
        .otherwise("hit")
    )
    return skew_join(
        request_rows, disable_broadcast(ranked), ["prefix", "epoch"]
    ).select(
        "request_id",
        status.alias("status"),
        F.col("word").alias("label"),
        "probability",
        (F.col("ahead") + 1).cast("long").alias("rank"),
    )


def _assign_epochs(cells: DataFrame, requests: DataFrame) -> DataFrame:
    """Union requests and cell versions, adding ``epoch``: 1 + the prefix's later load count."""
    versions = cells.select(
        *CELL_KEY, "probability", F.col("written_at").alias("at")
    ).distinct()
    loads = versions.select("prefix", "at").distinct()
    unique_requests = deduplicate_requests(requests, "requested_at").select(
        "request_id", F.col("typed").alias("prefix"), F.col("requested_at").alias("at")
    )
    events = (
        unique_requests.withColumn("kind", F.lit(_REQUEST))
        .unionByName(
            versions.withColumn("kind", F.lit(_CELL)), allowMissingColumns=True
        )
        .unionByName(loads.withColumn("kind", F.lit(_LOAD)), allowMissingColumns=True)
    )
    is_load = F.col("kind") == _LOAD
    newest_first = [F.desc("at"), "kind", "request_id", "word"]
    n_later_loads = sum_before(is_load.cast("int"))
    counted = with_running_aggregates(
        materialize_if_large(events), ["prefix"], newest_first, later=n_later_loads
    )
    return (
        counted.filter(~is_load)
        .withColumn("epoch", F.col("later") + 1)
        .drop("later", "at")
    )


def _split_ranges_into_blocks(
    ranges: DataFrame, first: Column, end: Column
) -> DataFrame:
    """Split each epoch range ``[first, end)`` into the fewest aligned blocks, one row per block."""
    low = _block_index(first - 1) + 1
    high = _block_index(end)
    # Pairs of full blocks merge into the next level, so emit only an unpaired block at either edge.
    unpaired = F.array(F.when(low % 2 == 1, low), F.when(high % 2 == 1, high - 1))
    return (
        ranges.withColumn("level", _explode_levels(end - first))
        .withColumn("index", F.explode(F.when(low < high, unpaired)))
        .filter(F.col("index").isNotNull())
    )


def _explode_levels(size: Column) -> Column:
    """Explode to one row per level whose block size is at most ``size``."""
    return F.explode(F.sequence(F.lit(0), F.length(F.bin(size)) - 1))


def _block_index(epoch: Column) -> Column:
    """Return the index of the block that contains ``epoch`` at the row's ``level``."""
    return F.call_function("shiftright", epoch, F.col("level"))
