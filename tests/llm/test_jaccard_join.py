import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from phrasecast.llm import jaccard_join, queries, shingles
from phrasecast.llm.components import find_connected_components
from phrasecast.llm.jaccard_join import find_near_duplicate_groups, find_similar_pairs
from phrasecast.llm.signature_trees import (
    SignatureTree,
    hashed_bitmap,
    merge_candidate_groups,
)
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    make_documents_df,
    collect_by_doc_id,
    prose,
    random_strings,
)
from tests.support import assert_same_rows, make_df, collect_sorted, sample_dir


def make_near_duplicates(seed, n_words, n_variants, max_edits):
    """Generate a base text plus variants that delete, insert or replace words of an earlier text."""
    rng = random.Random(seed)
    texts = [prose(seed, n_words).split()]
    for _ in range(n_variants):
        words = list(rng.choice(texts))
        for _ in range(rng.randint(0, max_edits)):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randint(0, 1)] = [
                f"w{rng.randrange(9)}"
            ] * rng.randint(0, 1)
        texts.append(words)
    return list(map(" ".join, texts))


CORPUS = [
    *EDGE_CASE_TEXTS,
    *EDGE_CASE_TEXTS[:5],
    EDGE_CASE_TEXTS[-1] + " and more",
    *["ONE", "a b", "A\tB", "a b c", "É", "é"],
    *make_near_duplicates(1, 150, 70, 3),
    *make_near_duplicates(2, 40, 30, 1),
    *[f"{prose(7, 60)} {prose(100 + i, i)}" for i in range(25)],
    *random_strings(3, ["a ", "b "], 60, 14),
]
random.Random(0).shuffle(CORPUS)


@pytest.mark.parametrize(
    "width, threshold, chunk_tokens",
    [(3, "0.9", 400_000), (5, "0.8", 1500), (2, "0.4", 4000)],
)
def test_groups_match_brute_force(spark, width, threshold, chunk_tokens):
    sets = {i: brute_force.shingle_set(text, width) for i, text in enumerate(CORPUS)}
    roots = brute_force.connected_components(
        sets, brute_force.similar_pairs(sets, threshold)
    )
    groups = find_near_duplicate_groups(
        make_documents_df(spark, CORPUS), width, float(threshold), chunk_tokens
    )
    assert_same_rows(groups, [(i, len(sets[i]), roots[i]) for i in sets])


@pytest.mark.usefixtures("as_if_large")
def test_pairs_match_brute_force_when_blocks_are_split(spark):
    sets = [brute_force.shingle_set(text, 3) for text in CORPUS]
    canonical_ids = [
        sets.index(shingle_set) if shingle_set else i
        for i, shingle_set in enumerate(sets)
    ]
    result = find_similar_pairs(
        make_documents_df(spark, CORPUS), 3, 0.9, chunk_tokens=4000
    )
    assert_same_rows(
        result.membership,
        [(i, len(shingle_set), canonical_ids[i]) for i, shingle_set in enumerate(sets)],
    )
    assert_same_rows(
        result.pairs,
        brute_force.similar_pairs({i: sets[i] for i in canonical_ids}, "0.9"),
    )


def test_similarity_threshold_is_inclusive(spark):
    texts = [
        " ".join(f"{prefix}{i}" for i in range(n))
        for prefix, n in zip("aabb", [100, 90, 100, 89])
    ]
    groups = find_near_duplicate_groups(
        make_documents_df(spark, texts), width=1, threshold=0.9
    )
    assert collect_by_doc_id(groups, "component_id") == [0, 0, 2, 3]


def test_prefilter_keeps_near_duplicates_but_not_partial_overlaps(spark):
    overlapping_texts = [f"{prose(i, 400)} {prose(99, 60)}" for i in range(30)]
    docs = make_documents_df(
        spark, [*overlapping_texts, overlapping_texts[0] + " extra"]
    )
    candidates_df = (
        shingles.prefilter_documents(docs, 5, Fraction(4, 5))
        .filter("may_link")
        .select("doc_id")
    )
    assert collect_sorted(candidates_df) == [(0,), (30,)]


@pytest.mark.parametrize("max_bits", [8, 64, 1 << 16])
def test_signature_tree_finds_same_pairs_at_any_bitmap_width(max_bits):
    sets = dict(
        enumerate(
            brute_force.shingle_set(text, 2)
            for text in make_near_duplicates(5, 90, 120, 4)
        )
    )
    tokens = [
        np.array([hash(shingle) for shingle in shingle_set])
        for shingle_set in sets.values()
    ]
    tree = SignatureTree(tokens, np.arange(len(tokens)), max_bits)
    actual = [pair for batch in tree.matches(Fraction(4, 5)) for pair in zip(*batch)]
    expected = brute_force.similar_pairs(sets, "0.8")
    assert sorted(actual) == expected
    tree.merge_matching_groups(Fraction(4, 5))
    assert tree.groups.tolist() == list(
        brute_force.connected_components(sets, expected).values()
    )


def test_connected_components_of_long_chains_and_stars(spark):
    rng = random.Random(6)
    chain = rng.sample(range(-100, 100), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(200, 260)),
        (7, 7),
        (500, 501),
    ]
    roots = brute_force.connected_components(
        {node for edge in edges for node in edge}, edges
    )
    result_df = find_connected_components(make_df(spark, "x BIGINT, y BIGINT", edges))
    assert_same_rows(
        result_df, [(node, root) for node, root in roots.items() if node != root]
    )


def test_query_matches_reference_sql(spark):
    result_df = queries.jaccard_components(spark, sample_dir("sf0.01"))
    assert_matches_sql(
        result_df, sample_dir("sf0.01"), "documents", queries.JACCARD_COMPONENTS_SQL
    )


def make_templated_texts(count, n_slots=66):
    """Generate texts from one template in which every sixth word takes one of two values."""
    choices = np.random.default_rng(0).integers(2, size=(count, n_slots)).tolist()
    slots = (
        [f"s{n}-{x} a{n} b{n} c{n} d{n} e{n}" for n, x in enumerate(row)]
        for row in choices
    )
    return [" ".join(segments) for segments in slots]


def test_bitmap_filter_has_no_false_negatives():
    rng = np.random.default_rng(1)
    pools = rng.integers(-(2**62), 2**62, (8, 80))
    sets = [
        pool[rng.integers(3) : size]
        for pool in pools
        for size in rng.integers(9, 80, 12)
    ]
    sizes = np.array([*map(len, sets)])
    bitmaps = [*map(hashed_bitmap, sets)]
    groups = merge_candidate_groups(
        bitmaps, sizes, np.arange(len(sets)), Fraction(4, 5)
    )
    for (i, left), (j, right) in combinations(enumerate(map(set, sets)), 2):
        assert groups[i] == groups[j] or 5 * len(left & right) < 4 * len(left | right)
    assert len(set(groups)) >= len(pools)


def test_templated_documents_are_not_replicated_per_chunk(spark, monkeypatch):
    texts = make_templated_texts(300)
    texts += [f"{text} yours" for text in texts[:10]]
    row_counts = []
    original_in_tiles = jaccard_join._Join.in_tiles

    def spy_in_tiles(join, tiles, *args):
        row_counts.append(tiles.count())
        return original_in_tiles(join, tiles, *args)

    monkeypatch.setattr(jaccard_join._Join, "in_tiles", spy_in_tiles)
    result_df = find_near_duplicate_groups(
        make_documents_df(spark, texts), 3, 0.9, chunk_tokens=4000
    )
    assert collect_by_doc_id(result_df, "component_id") == [*range(300), *range(10)]
    first_pass_rows, second_pass_rows = row_counts
    assert first_pass_rows <= 5 * len(texts) and second_pass_rows <= 60
