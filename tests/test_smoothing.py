import math
import random
import re

import numpy as np
import pytest

from phrasecast.jobs import modeling
from phrasecast.plans import dataset
from tests import brute_force
from tests.support import read_part_files


class BackoffModel:
    """Backoff language model that scores n-grams from ARPA entries as a decoder would."""

    def __init__(self, entries):
        self.probability = {
            tuple(ngram.split()): 10**log_prob for ngram, log_prob, _ in entries
        }
        self.backoff = {
            tuple(ngram.split()): 10 ** (log_bow or 0) for ngram, _, log_bow in entries
        }
        self.vocabulary = [ngram[0] for ngram in self.probability if len(ngram) == 1]

    def score(self, ngram):
        if ngram in self.probability or len(ngram) == 1:
            return self.probability.get(ngram, self.probability[("<unk>",)])
        return self.backoff.get(ngram[:-1], 1) * self.score(ngram[1:])

    def perplexity(self, lines):
        sentences = [
            ("<s>", *words, "</s>")
            for words in map(brute_force.words_of, lines)
            if words
        ]
        ngrams = [
            s[max(0, end - 5) : end] for s in sentences for end in range(2, len(s) + 1)
        ]
        return math.exp(-np.mean([math.log(self.score(ngram)) for ngram in ngrams]))

    def assert_is_normalized(self):
        contexts = sorted(ngram for ngram in self.probability if len(ngram) < 5)
        for context in [(), ("<s>",), ("vu",), *random.Random(1).sample(contexts, 40)]:
            total = sum(self.score((*context, word)) for word in self.vocabulary)
            assert total == pytest.approx(1, abs=1e-4), context


def read_corpus_and_fresh_lines(data_dir):
    held_out = brute_force.split_lines(
        brute_force.read_column(data_dir, "fresh_texts", "body")
    )
    return brute_force.read_column(data_dir, "corpus_lines", "line"), held_out


def test_part_files_concatenate_into_valid_arpa_file(
    spark, tmp_path, odd_dir, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    modeling.export_katz_model(
        dataset.read_corpus(spark, odd_dir), str(tmp_path / "arpa")
    )
    parts = read_part_files(tmp_path / "arpa")
    header, *sections, footer = "\n".join(
        line for part in parts for line in part
    ).split("\n\n")
    assert len(parts) > 1
    assert header.startswith("\\data\\\n") and footer == "\\end\\"
    for (n, count), section in zip(
        re.findall(r"ngram (\d)=(\d+)", header), sections, strict=True
    ):
        title, *entries = section.split("\n")
        assert (title, len(entries)) == (f"\\{n}-grams:", int(count))
        entry_pattern = rf"-?\d+\.\d+\t\S+( \S+){{{int(n) - 1}}}(\t-?\d+\.\d+)?"
        assert all(re.fullmatch(entry_pattern, line) for line in entries)
