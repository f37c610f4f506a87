"""Naive Python reference implementations of the training-data operators."""

import math
import re
import string
from collections import Counter
from fractions import Fraction
from itertools import chain, combinations, groupby, pairwise

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def rule_counts(text: str | None) -> tuple:
    """Count words, word characters, symbols, duplicate lines and repeated words, and flag failure."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    window_counts = Counter(windows)
    repeated = {
        i + k
        for i, window in enumerate(windows)
        if window_counts[window] > 1
        for k in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 20 or 100 * len(repeated) > 30 * len(words),
    )


def shingle_set(text: str | None, width: int) -> frozenset:
    words = split_words((text or "").translate(_LOWER))
    starts = range(max(len(words) - width, 0) + 1) if words else ()
    return frozenset(tuple(words[i : i + width]) for i in starts)


def similar_pairs(
    sets: dict[int, frozenset], threshold: str
) -> list[tuple[int, int, float]]:
    return [
        (a, b, len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(sorted(sets.items()), 2)
        if x and len(x & y) >= Fraction(threshold) * len(x | y)
    ]


def connected_components(nodes, edges) -> dict[int, int]:
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b, *_ in edges:
        low, high = sorted((find_root(a), find_root(b)))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def mix_targets(sizes: dict, weights=(3, 1, 2), budget=1.5, epochs=2) -> dict:
    """Allocate the budget by weight, capping sources at ``epochs`` and redistributing the excess."""
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weight = {source: weights[i % len(weights)] for i, source in enumerate(sources)}
    capped = {}
    while True:
        remaining = budget * sum(sizes.values()) - sum(capped.values())
        uncapped = [source for source in sources if source not in capped]
        shares = {
            source: remaining * weight[source] / sum(map(weight.get, uncapped))
            for source in uncapped
        }
        over_cap = {
            s: float(epochs * sizes[s])
            for s in uncapped
            if shares[s] > epochs * sizes[s]
        }
        if not over_cap:
            return capped | shares
        capped |= over_cap


def nearest(vectors: dict[int, list | None], query_ids, k: int) -> list[tuple]:
    valid = {
        vec_id: vector
        for vec_id, vector in vectors.items()
        if vector
        and any(vector)
        and all(x is not None and math.isfinite(x) for x in vector)
    }

    def dot_product(left, right):
        total = 0.0
        for x, y in zip(left, right):
            total += x * y
        return total

    neighbors = []
    for query_id in valid.keys() & set(query_ids):
        candidates = [
            i for i in valid if i != query_id and len(valid[i]) == len(valid[query_id])
        ]
        top_k = sorted(
            (-dot_product(valid[query_id], valid[i]), i) for i in candidates
        )[:k]
        neighbors += [
            (query_id, rank, i, -neg_score)
            for rank, (neg_score, i) in enumerate(top_k, 1)
        ]
    return neighbors


def license_mentions(text: str | None) -> tuple:
    """Return word count, base phrase match count, first and last match positions, and labels."""
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
    )
    phrases = {
        "gpl": ["gnu", "general", "public", "license"],
        "apache": ["apache", "license"],
        "cc-by": ["cc", "by"],
        "mit": ["mit", "license"],
    }
    matches = [
        (start, label)
        for start, word in enumerate(words)
        for label, phrase in phrases.items()
        if word == phrase[0] and words[start : start + len(phrase)] == phrase
    ]
    first_and_last = (matches[0][0], matches[-1][0]) if matches else (None, None)
    return (
        len(words),
        len(matches),
        *first_and_last,
        sorted({label for _, label in matches}),
    )


def find_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    """Find email, IP address, card and phone number spans, ordered by kind and then start offset."""

    def extract_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def passes_luhn(value):
        reversed_digits = extract_digits(value)[::-1]
        doubled = [sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2]]
        return sum(reversed_digits[::2] + doubled) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda x: 13 <= len(extract_digits(x)) <= 19 and passes_luhn(x),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def periodic_runs(
    text: str | None, min_words: int, min_copies: int
) -> tuple[list[tuple], str]:
    """Return each periodic run as (start, length, period), and the text with repeats removed."""
    words, periods = split_words(text), {}
    for period in range(1, len(words) // 2 + 1):
        match_groups = groupby(
            range(len(words) - period), lambda i: words[i] == words[i + period]
        )
        for positions in (list(group) for is_match, group in match_groups if is_match):
            periods.setdefault((positions[0], len(positions) + period), period)
    runs = [
        (*run, q)
        for run, q in periods.items()
        if run[1] >= max(min_words, min_copies * q)
    ]
    dropped = {i for start, length, q in runs for i in range(start + q, start + length)}
    cleaned_text = " ".join(word for i, word in enumerate(words) if i not in dropped)
    return sorted(runs, key=lambda run: (run[0], run[2])), cleaned_text


def group_turns_by_conversation(rows: list[tuple]) -> dict[int, tuple]:
    """Group (id, turn, role, text) rows into ordered (role, text) pairs per conversation."""
    turns = [
        (c, t is not None, t or 0, r or "", x or "")
        for c, t, r, x in rows
        if c is not None
    ]
    return {
        c: tuple(x[3:] for x in group)
        for c, group in groupby(sorted(turns), lambda x: x[0])
    }


def trie_nodes(conversations: dict[int, tuple]) -> list[tuple]:
    """Return each node's min member, depth, parent, member/child/leaf counts and code points saved."""
    members: dict[tuple, list[int]] = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append(conv_id)
    child_counts = Counter(path[:-1] for path in members if path)

    def summarize_node(path: tuple) -> tuple:
        subtree = [other for other in members if other[: len(path)] == path]
        return (
            min(members[path]),
            len(path),
            min(members[path[:-1]]) if path else None,
            len(members[path]),
            child_counts[path],
            sum(child_counts[other] == 0 for other in subtree),
            sum(
                (len(members[other]) - 1) * len(other[-1][1])
                for other in subtree
                if other
            ),
        )

    return list(map(summarize_node, members))


def top_k_inner_products(
    queries: list[tuple], corpus: list[tuple], k: int, scale: float
) -> list[tuple]:
    """Return (query ID, rank, ID, score) for each query's top ``k`` quantized inner products."""

    def quantize(rows: list[tuple]) -> dict[int, list[int]]:
        non_null = [
            (i, v) for i, v in rows if i is not None and v is not None and None not in v
        ]
        finite = sorted((i, v) for i, v in non_null if all(map(math.isfinite, v)))
        return {i: [math.floor(scale * x) for x in v] for i, v in finite}

    neighbors, candidates = [], quantize(corpus)
    for query_id, query in quantize(queries).items():
        others = [(i, v) for i, v in candidates.items() if i != query_id]
        top_k = sorted((-sum(a * b for a, b in zip(query, v)), i) for i, v in others)[
            :k
        ]
        neighbors += [
            (query_id, rank, i, -neg_score)
            for rank, (neg_score, i) in enumerate(top_k, 1)
        ]
    return neighbors


def log_ratios(texts: list[str | None], n_trusted: int) -> list[float]:
    """Return each text's mean log ratio over unhashed n-grams, first ``n_trusted`` texts vs. all."""

    def extract_ngrams(text: str | None) -> list:
        words = split_words(text)
        suffixes = [(b"a" + word.encode())[-2:].decode("latin-1") for word in words]
        masks = [
            "".join(x if x in string.punctuation else "a" for x in suffix)
            for suffix in suffixes
        ]
        shapes = [(word.isupper(), mask) for word, mask in zip(words, masks)]
        return [*words, *pairwise(words), *shapes, *pairwise(shapes)]

    ngrams_per_text = list(map(extract_ngrams, texts))
    raw, trusted = (
        Counter(chain(*subset))
        for subset in (ngrams_per_text, ngrams_per_text[:n_trusted])
    )

    def log_ratio(ngram: object) -> float:
        raw_prob = raw[ngram] / raw.total()
        return math.log(
            (0.98 * trusted[ngram] / trusted.total() + 0.02 * raw_prob) / raw_prob
        )

    return [
        sum(map(log_ratio, ngrams)) / max(len(ngrams), 1) for ngrams in ngrams_per_text
    ]


def document_statistics(text: str | None) -> list[float]:
    """Return the quality classifier's input features, in the order it expects."""
    words = split_words(text)
    n_lines = (text or "").count("\n") + 1
    n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, _ = rule_counts(text)
    counts = [
        word_chars,
        n_symbols,
        *(
            sum(x in charset for x in text or "")
            for charset in (string.digits, "!?", ".", ",;")
        ),
        sum(map(str.isupper, words)),
        sum(map(str.isalpha, words)),
        sum(len(word) <= 3 for word in words),
        len(set(words)),
        max(Counter(words).values(), default=0),
        sum(a == b for a, b in pairwise(words)),
        n_repeat_words,
    ]
    per_word_ratios = [count / max(n_words, 1) for count in counts]
    return [n_words, n_words / n_lines, n_dup_lines / n_lines, *per_word_ratios]


def predict_forest_probability(forest: tuple, row: list[float]) -> float:
    """Return a forest's predicted probability for one row by traversing each tree in turn."""
    *arrays, margin = forest
    for features, thresholds, leaves in zip(*arrays):
        node = 0
        while node < len(features):
            node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
        margin += leaves[node - len(features)]
    return 1 / (1 + math.exp(-margin))
