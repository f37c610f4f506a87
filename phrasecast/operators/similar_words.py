"""Find words with similar next-word distributions without comparing all pairs."""

import logging
import math
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phrasecast.defaults import require_int
from phrasecast.functions.numbers import uniform_hash
from phrasecast.operators.ngrams import count_word_pairs
from phrasecast.operators.share_lists import ShareLists
from phrasecast.scaling.groups import top_per_group, with_rank
from phrasecast.scaling.joins import skew_join
from phrasecast.scaling.scratch import materialize, materialize_if_large

log = logging.getLogger(__name__)

_NUM_SIGNATURES = 16
_LEADERS_PER_BUCKET = 3
_MIN_PROBE_WORDS, _MAX_PROBE_WORDS = 100, 2000
_MAX_STALLED_PASSES = 5


class RecallNotReached(RuntimeError):
    """Raised when the search stops improving before it reaches the target recall."""


def find_similar_words(
    lines: DataFrame, k: int = 5, min_pairs: int = 50, target_recall: float = 0.97
) -> DataFrame:
    """Rank the ``k`` nearest neighbours of each ``word`` that starts at least ``min_pairs`` pairs.

    ``similarity`` is the Bhattacharyya coefficient of the next-word distributions of ``word`` and
    ``neighbour``. Its values are exact; the search is approximate. Weighted MinHash generates the
    initial candidates, and NN-Descent then checks neighbours of neighbours (Dong et al., 2011).

    Recall is estimated by exhaustive search on a sample of probe words that grows with the
    vocabulary. The search iterates, widening when it stalls, until the probes' neighbours reach
    ``target_recall`` of the best possible total similarity. Raises ``RecallNotReached`` if
    widening stops improving recall before then.
    """
    require_int("k", k, minimum=1)
    pairs = materialize(count_word_pairs(lines).toDF("word", "next_word", "cnt"))
    totals = pairs.groupBy("word").agg(F.sum("cnt").alias("total"))
    eligible = totals.filter(F.col("total") >= min_pairs)
    words = materialize(with_rank(eligible, [], [F.desc("total"), "word"], name="id"))
    neighbours = _search_neighbours(
        materialize(_compute_next_word_shares(pairs, words)), k, target_recall
    )
    named_neighbours = skew_join(
        neighbours, words.select("id", "word").toDF("other", "neighbour"), ["other"]
    )
    return named_neighbours.join(words, "id").select(
        "word", "rank", "neighbour", "similarity"
    )


def _compute_next_word_shares(pairs: DataFrame, words: DataFrame) -> DataFrame:
    """Compute the ``share`` of each ``next_word`` per ``id``.

    Next words that follow only one word are dropped. ``next_id`` is a surrogate key for the rest.
    """
    shares = skew_join(pairs, words, ["word"], "inner").select(
        "id", "next_word", (F.col("cnt") / F.col("total")).alias("share")
    )
    shares = materialize_if_large(shares)
    shared_next_words = shares.groupBy("next_word").count().filter(F.col("count") > 1)
    next_word_ids = shared_next_words.select(
        "next_word", F.monotonically_increasing_id().alias("next_id")
    )
    return skew_join(shares, materialize(next_word_ids), ["next_word"], "inner")


def _search_neighbours(shares: DataFrame, k: int, target_recall: float) -> DataFrame:
    """Return the approximate ``k`` nearest ``other`` words for each ``id``."""
    vectors = ShareLists.of(shares)
    ids = vectors.places.select("id")
    n_probes = min(max(_MIN_PROBE_WORDS, 2 * math.isqrt(ids.count())), _MAX_PROBE_WORDS)
    probes = ids.orderBy(F.xxhash64("id")).take(n_probes)
    is_probe = F.col("id").isin([probe.id for probe in probes])
    optimal_total = _total_similarity(
        _top_k_neighbours(vectors.nearest(is_probe, k), k)
    )

    top_predecessors = top_per_group(
        shares, ["next_id"], [F.desc("share"), "id"], _LEADERS_PER_BUCKET
    )
    top_predecessors = materialize(top_predecessors.select("next_word", "id"))
    scored_pairs = materialize(
        _compute_similarities(
            _generate_lsh_candidates(shares, top_predecessors, seed=0), vectors
        )
    )
    search_width = k
    previous_recall = 0.0
    passes_without_gain = 0
    for pass_number in count(1):
        recall = (
            _total_similarity(
                _top_k_neighbours(
                    _to_bidirectional_links(scored_pairs).filter(is_probe), k
                )
            )
            / optimal_total
            if probes
            else 1.0
        )
        recall = round(recall, 9)
        if recall >= target_recall:
            break
        passes_without_gain = 0 if recall > previous_recall else passes_without_gain + 1
        if passes_without_gain == _MAX_STALLED_PASSES:
            raise RecallNotReached(
                f"recall stays at {recall:.3f}, below {target_recall}"
            )
        is_stalled = recall - previous_recall < target_recall - recall
        search_width = search_width + k * is_stalled
        previous_recall = recall
        candidates = _generate_two_hop_candidates(
            materialize(
                _top_k_neighbours(_to_bidirectional_links(scored_pairs), search_width)
            )
        )
        if is_stalled:
            candidates = candidates.union(
                _generate_lsh_candidates(shares, top_predecessors, seed=pass_number)
            )
        new_candidates = candidates.subtract(scored_pairs.select("rarer", "commoner"))
        scored_pairs = scored_pairs.union(
            materialize(_compute_similarities(new_candidates, vectors))
        )
    log.info("estimated neighbour recall after %d passes: %.3f", pass_number, recall)
    return materialize(_top_k_neighbours(_to_bidirectional_links(scored_pairs), k))


def _generate_lsh_candidates(
    shares: DataFrame, top_predecessors: DataFrame, seed: int
) -> DataFrame:
    """Pair each word with the most frequent words in each of its LSH buckets.

    Each signature samples one next word in proportion to its share. All words use the same hash
    function, so similar words tend to collide. Pairing with only a few leaders keeps the number of
    candidates linear in the bucket size, even for skewed buckets.
    """

    def weighted_minhash(signature: int) -> Column:
        log_uniform = F.log(
            uniform_hash("next_word", F.lit(seed * _NUM_SIGNATURES + signature))
        )
        return F.max_by(F.xxhash64("next_word"), log_uniform / F.col("share"))

    bucket_key = ["signature", "drawn"]
    members = materialize(
        shares.groupBy("id")
        .agg(F.array(*map(weighted_minhash, range(_NUM_SIGNATURES))).alias("draws"))
        .select("id", F.posexplode("draws").alias(*bucket_key))
    )
    most_frequent = top_per_group(
        members, bucket_key, ["id"], _LEADERS_PER_BUCKET
    ).select(*bucket_key, "id")
    # A word may have no collisions in any bucket, so the first signature's buckets also include
    # the words with the highest share of the sampled next word.
    top_predecessors = top_predecessors.select(F.lit(0), F.xxhash64("next_word"), "id")
    leaders = most_frequent.union(top_predecessors).withColumnRenamed("id", "other")
    return _to_distinct_pairs(skew_join(members, leaders, bucket_key, "inner"))


def _generate_two_hop_candidates(neighbours: DataFrame) -> DataFrame:
    """Pair each word with the neighbours of its neighbours."""
    links = neighbours.select("id", "other")
    return _to_distinct_pairs(
        skew_join(links.toDF("id", "via"), links.toDF("via", "other"), ["via"], "inner")
    )


def _to_distinct_pairs(links: DataFrame) -> DataFrame:
    """Drop self-links and deduplicate as (``rarer``, ``commoner``). Rarer words have higher ids."""
    pair = [
        F.greatest("id", "other").alias("rarer"),
        F.least("id", "other").alias("commoner"),
    ]
    return links.filter(F.col("id") != F.col("other")).select(*pair).distinct()


def _to_bidirectional_links(scored_pairs: DataFrame) -> DataFrame:
    """Emit each scored pair in both directions, as ``id`` and ``other``."""
    both_directions = F.explode(F.create_map("rarer", "commoner", "commoner", "rarer"))
    return scored_pairs.select(both_directions.alias("id", "other"), "similarity")


def _compute_similarities(candidates: DataFrame, vectors: ShareLists) -> DataFrame:
    """Return exact positive similarities, shuffling the rarer word's shorter vector per pair."""
    scored_pairs = vectors.compare(materialize_if_large(candidates).toDF("id", "other"))
    return scored_pairs.toDF("rarer", "commoner", "similarity")


def _top_k_neighbours(links: DataFrame, k: int) -> DataFrame:
    return top_per_group(links, ["id"], [F.desc("similarity"), "other"], k)


def _total_similarity(links: DataFrame) -> float:
    return links.agg(F.sum("similarity")).first()[0] or 0.0
