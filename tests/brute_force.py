"""Plain, slow Python versions of the basic rules, for checking the distributed ones."""

import re
import string
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping

import pyarrow.parquet as pq


def read_column(data_dir: str, table: str, name: str) -> list:
    return pq.read_table(f"{data_dir}/{table}.parquet")[name].to_pylist()


def read_records(data_dir: str, table: str, *names: str) -> list[tuple]:
    return list(zip(*[read_column(data_dir, table, name) for name in names]))


def words_of(line: str | None) -> list[str]:
    return [word.lower() for word in re.findall("[a-zA-Z]+", line or "")]


def split_lines(texts: Iterable[str | None]) -> list[str]:
    return [line for text in texts for line in re.split("\r\n|\r|\n", text or "")]


def runs(
    words: list[str], lengths: Iterable[int] = range(1, 6)
) -> Iterator[tuple[str, ...]]:
    for n in lengths:
        yield from (
            tuple(words[start : start + n]) for start in range(len(words) - n + 1)
        )


def count_runs(
    lines: Iterable[str | None], lengths: Iterable[int] = range(1, 6)
) -> Counter:
    return Counter(run for line in lines for run in runs(words_of(line), lengths))


def normalize_terms(terms: Iterable[str | None]) -> set[str]:
    lower = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    return {
        term.strip(" \t\n\r\0\x0b").translate(lower)
        for term in terms
        if term is not None
    }


def live_model(data_dir: str) -> dict[str, dict[str, float]]:
    model = defaultdict(dict)
    cells = read_records(
        data_dir, "model_cells", "written_at", "prefix", "word", "probability"
    )
    for _, prefix, word, probability in sorted(cells):
        model[prefix][word] = probability
    return dict(model)


def find_longest_context(text: str, model: Mapping[str, object]) -> str | None:
    endings = (" ".join(text.split(" ")[-n:]) for n in (4, 3, 2, 1))
    return next((ending for ending in endings if ending in model), None)
