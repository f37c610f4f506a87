"""Page templates as union-free regular expressions, inferred by aligning pages of one site.

The first page initialises the wrapper, and each further page generalises it at every mismatch.
Different texts at the same position become a slot. Consecutive repeats of a tag sequence become a
repeated group, and tags present on only one side become an optional group. Wrappers are merged in
the same way. All trees are traversed with explicit stacks, so pages may be nested to any depth.
"""

import json
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import cached_property
from itertools import cycle, islice
from typing import NamedTuple

import xxhash

from phrasecast.llm.html_tokens import ARTICLE, MAIN, NAMED, PLAIN, TEXT, Node, preorder

STORY_CHARS = 400
"""A single shorter text in an element named like boilerplate is indistinguishable from an ad."""

# A text is part of the template once it has appeared unchanged on this many pages.
_MIN_PAGES_FOR_CONSTANT = 3
# On a large site, a few variants must not turn template text into a slot on all its pages.
_MIN_VOTE_MARGIN_FOR_CONSTANT = 0.9
# A collapsed wrapper has at most about this many times the parts of an average page.
_RARE_PART_RATIO = 64


class Outline(NamedTuple):
    """A page or one of its nodes, with the statistics needed for alignment."""

    label: str
    children: list["Outline"]
    wording: str
    """The text itself if it is short, otherwise its hash."""
    prose: int
    """The number of non-link characters in this subtree."""
    role: str = PLAIN
    text: str = ""
    n_texts: int = 0
    """The number of non-link text nodes in this subtree."""
    is_marked: bool = False
    """Whether this subtree contains a headline, an article or the main element."""

    @staticmethod
    def of(page: Node) -> "Outline":
        """Build an outline, dropping named boilerplate only if it cannot be the main content."""
        stack: list[Outline] = []
        for label, role, child_nodes, text, is_link in reversed(list(preorder(page))):
            if label == TEXT:
                text_key = (
                    text
                    if len(text) <= 16
                    else f"#{xxhash.xxh3_64_hexdigest(text.encode())}"
                )
                n_chars = 0 if is_link else len(text)
                stack.append(
                    Outline(label, [], text_key, n_chars, role, text, int(not is_link))
                )
                continue
            children, n_chars, n_texts = [], 0, 0
            is_marked = role in (ARTICLE, MAIN) or label.startswith("h1")
            for _ in child_nodes:
                child = stack.pop()
                if child.role != NAMED or child.may_be_story:
                    children.append(child)
                    n_chars = n_chars + child.prose
                    n_texts = n_texts + child.n_texts
                    is_marked |= child.is_marked
            stack.append(
                Outline(label, children, "", n_chars, role, "", n_texts, is_marked)
            )
        return stack[0]

    @property
    def may_be_story(self) -> bool:
        return self.is_marked or self.n_texts > 1 or self.prose >= STORY_CHARS

    def to_json(self) -> str:
        """Serialise the fields needed to fit a wrapper, omitting the full texts."""
        records = [
            [x.label, len(x.children), x.wording, x.prose] for x in preorder(self)
        ]
        return json.dumps(records, separators=(",", ":"))

    @staticmethod
    def from_json(text: str) -> "Outline":
        stack: list[Outline] = []
        for label, n_children, text_key, n_chars in reversed(json.loads(text)):
            stack.append(
                Outline(
                    label, [stack.pop() for _ in range(n_children)], text_key, n_chars
                )
            )
        return stack[0]


@dataclass
class Group:
    """A sequence of parts that may be optional, repeated or both."""

    parts: list["Part"]
    optional: bool = False
    repeated: bool = False

    @cached_property
    def unit(self) -> tuple[str, ...]:
        return tuple(part.label for part in self.parts)

    @property
    def quantifier(self) -> str:
        return ["", "?", "+", "*"][self.optional + 2 * self.repeated]


@dataclass
class Part:
    """An element or text node of a template. The root part is the wrapper."""

    label: str
    groups: list[Group] = field(default_factory=list)
    pages: int = 0
    """The number of pages that contain this part."""
    copies: int = 0
    """The total number of occurrences across those pages."""
    prose: int = 0
    """The number of non-link characters in this subtree, summed over all occurrences."""
    wording: str = ""
    """The current Boyer-Moore majority vote candidate among the occurrences of a text."""
    lead: int = 0
    """The candidate's vote margin: its votes not cancelled by other texts."""

    @property
    def children(self) -> list["Part"]:
        return [child for group in self.groups for child in group.parts]

    @property
    def is_known(self) -> bool:
        return self.pages >= _MIN_PAGES_FOR_CONSTANT

    @property
    def is_slot(self) -> bool:
        return self.lead < _MIN_VOTE_MARGIN_FOR_CONSTANT * self.copies

    @property
    def is_constant(self) -> bool:
        return self.label == TEXT and not self.is_slot and self.is_known

    def __str__(self) -> str:
        def expand_item(item: Part | Group | str) -> list:
            if isinstance(item, str):
                return []
            if isinstance(item, Group):
                return (
                    ["(", *item.parts, f"){item.quantifier}"]
                    if item.quantifier
                    else item.parts
                )
            if item.label == TEXT:
                return [item.wording if item.wording and not item.is_slot else TEXT]
            return [f"<{item.label}>", *item.groups, "</>"]

        return "".join(
            item for item in preorder(self, expand_item) if isinstance(item, str)
        )

    def to_json(self) -> str:
        def to_record(part: Part) -> list:
            groups = [
                [len(x.parts), int(x.optional), int(x.repeated)] for x in part.groups
            ]
            stats = part.pages, part.copies, part.prose, part.wording, part.lead
            return [part.label, groups, *stats]

        return json.dumps([*map(to_record, preorder(self))], separators=(",", ":"))

    @staticmethod
    def from_json(text: str) -> "Part":
        stack: list[Part] = []
        for label, group_specs, *stats in reversed(json.loads(text)):
            groups = [
                Group(
                    [stack.pop() for _ in range(n_parts)],
                    bool(optional),
                    bool(repeated),
                )
                for n_parts, optional, repeated in group_specs
            ]
            stack.append(Part(label, groups, *stats))
        return stack[0]


def infer_wrapper(pages: Iterable[Node]) -> Part:
    """Infer a wrapper from parsed pages."""
    return fit_wrapper(map(Outline.of, pages))


def fit_wrapper(outlines: Iterable[Outline]) -> Part:
    """Fit a wrapper to page outlines."""
    wrapper = Part("html")
    for outline in outlines:
        stack, seen = [(wrapper, outline)], set()
        while stack:
            stack += reversed(_generalise(*stack.pop(), seen))
    return wrapper


def merge_wrappers(wrappers: Iterable[Part]) -> Part:
    """Merge wrappers into one. The inputs may be mutated and must not be reused."""
    merged = Part("html")
    for wrapper in wrappers:
        stack = [(merged, wrapper)]
        while stack:
            stack += _merge(*stack.pop())
    return merged


def collapse_rare_parts(wrapper: Part) -> Part:
    """Bound a wrapper's size by collapsing each element's rare children to distinct bare tags."""
    for part in preorder(wrapper):
        groups, collapsed = [], {}
        for group in part.groups:
            if group.parts[0].pages * _RARE_PART_RATIO > wrapper.pages:
                groups.append(group)
                continue
            for tag in (label.partition(".")[0] for label in group.unit):
                if tag in collapsed:
                    collapsed[tag].repeated = True
                else:
                    groups.append(
                        collapsed.setdefault(
                            tag, Group([Part(tag)], True, group.repeated)
                        )
                    )
        part.groups = groups
    return wrapper


def prune_page_specific_parts(wrapper: Part) -> Part:
    """Remove parts seen on at most one page, since those are read from the page itself."""
    for part in preorder(wrapper):
        part.groups = [group for group in part.groups if group.parts[0].pages > 1]
    return wrapper


def match_child_parts(part: Part | None, nodes: list[Outline]) -> list[Part | None]:
    """Return the matching child of ``part`` for each child node, or None if it has no match."""
    if part is None:
        return [None] * len(nodes)
    if _is_trivial_match(part.groups, nodes) and part.groups[0].parts[0].pages:
        return part.groups[0].parts
    matches: list[Part | None] = []
    for group, run in _align(part.groups, nodes):
        if run:
            is_match = group is not None and group.parts[0].pages > 0
            matches += islice(
                cycle(group.parts if is_match else [None]), len(run.nodes)
            )
    return matches


def _is_trivial_match(groups: list[Group], nodes: list[Outline]) -> bool:
    """Return whether a single node matches a single group, as in most paragraphs."""
    return len(nodes) == len(groups) == 1 and groups[0].unit == (nodes[0].label,)


class _Run(NamedTuple):
    """Consecutive nodes of a page that form one or more repeats of a label sequence."""

    unit: tuple[str, ...]
    nodes: list[Outline]


def _find_runs(nodes: list[Outline], groups: list[Group]) -> list[_Run]:
    """Group nodes into runs of tandem repeats of any period.

    A repeat unit extends up to the next occurrence of its first label. A unit that is already in
    the wrapper is recognised even if it occurs only once.
    """
    labels = tuple(node.label for node in nodes)
    periods, last_seen = [1] * len(labels), {}
    for index, label in enumerate(labels):
        if label in last_seen:
            periods[last_seen[label]] = index - last_seen[label]
        last_seen[label] = index
    known_units: dict[str, list[tuple[str, ...]]] = {}
    for unit in dict.fromkeys(group.unit for group in groups if len(group.parts) > 1):
        known_units.setdefault(unit[0], []).append(unit)

    runs, start = [], 0
    while start < len(labels):
        unit = labels[start : start + periods[start]]
        if unit != labels[start + len(unit) : start + 2 * len(unit)]:
            matches = (
                x
                for x in known_units.get(unit[0], ())
                if x == labels[start : start + len(x)]
            )
            unit = next(matches, unit[:1])
        stop = start + len(unit)
        while labels[stop : stop + len(unit)] == unit:
            stop += len(unit)
        runs.append(_Run(unit, nodes[start:stop]))
        start = stop
    return runs


def _align(
    groups: list[Group], nodes: list[Outline]
) -> Iterable[tuple[Group | None, _Run | None]]:
    """Align groups with the runs found in ``nodes``."""
    if _is_trivial_match(groups, nodes):
        return [(groups[0], _Run(groups[0].unit, nodes))]
    return _align_units(groups, _find_runs(nodes, groups))


def _align_units[T: (Group, _Run)](
    groups: list[Group], others: list[T]
) -> Iterator[tuple[Group | None, T | None]]:
    """Pair equal units. After a mismatch, skip the fewest items needed to realign both sides."""
    indices_by_unit: dict[tuple[str, ...], list[int]] = {}
    for index, group in enumerate(groups):
        indices_by_unit.setdefault(group.unit, []).append(index)
    i = j = 0
    while True:
        next_i, next_j = len(groups), len(others)
        for k in range(j, len(others)):
            if i + k > next_i + next_j:
                break
            indices = indices_by_unit.get(others[k].unit, [])
            pos = bisect_left(indices, i)
            if pos < len(indices) and indices[pos] + k <= next_i + next_j:
                next_i, next_j = indices[pos], k
        yield from ((group, None) for group in groups[i:next_i])
        yield from ((None, other) for other in others[j:next_j])
        if next_i == len(groups):
            return
        yield groups[next_i], others[next_j]
        i, j = next_i + 1, next_j + 1


def _generalise(
    part: Part, node: Outline, seen_on_page: set[int]
) -> list[tuple[Part, Outline]]:
    """Generalise ``part`` in place to match ``node``; return the child pairs to process next."""
    child_pairs = []
    if node.label == TEXT:
        _update_majority_vote(part, node.wording, 1)
    else:
        groups = []
        for group, run in _align(part.groups, node.children):
            group = group or Group([*map(Part, run.unit)], part.pages != 0)
            groups.append(group)
            if run is None:
                group.optional = True
                continue
            group.repeated |= len(run.nodes) > len(run.unit)
            child_pairs += zip(cycle(group.parts), run.nodes)
        part.groups = groups
    part.pages += id(part) not in seen_on_page
    part.copies += 1
    part.prose += node.prose
    seen_on_page.add(id(part))
    return child_pairs


def _merge(part: Part, other: Part) -> list[tuple[Part, Part]]:
    """Merge ``other`` into ``part`` in place; return the child pairs to merge next."""
    _update_majority_vote(part, other.wording, other.lead)
    groups, child_pairs = [], []
    for left, right in _align_units(part.groups, other.groups):
        group = left or right
        groups.append(group)
        if left is None or right is None:
            group.optional |= part.pages != 0
            continue
        group.optional |= right.optional
        group.repeated |= right.repeated
        child_pairs += zip(left.parts, right.parts)
    part.groups = groups
    part.pages += other.pages
    part.copies += other.copies
    part.prose += other.prose
    return child_pairs


def _update_majority_vote(part: Part, candidate: str, votes: int) -> None:
    part.lead += votes if candidate == part.wording else -votes
    if part.lead < 0:
        part.wording, part.lead = candidate, -part.lead
