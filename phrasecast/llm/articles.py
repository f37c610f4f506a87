"""Extract a page's article elements and text using the wrapper inferred for its host.

Each text node is weighted by the average prose length of its slot on the host; template text and
links have zero weight. Tags and names are treated as hints. An element named like boilerplate is
kept if it clearly contains the main content, and a declared article is skipped if the main content
is clearly elsewhere. When the wrapper has too few sample pages to decide, names take precedence
over everything except headlines and explicit content markup.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

from phrasecast.llm.html_tokens import (
    ARTICLE,
    DOUBTFUL,
    MAIN,
    NAMED,
    TEXT,
    Node,
    preorder,
)
from phrasecast.llm.wrappers import STORY_CHARS, Outline, Part, match_child_parts

# Content found on a smaller share of an element's pages is page-specific, even if it is identical.
_MIN_COMMON_PAGE_SHARE = 1 / 8
_MIN_ARTICLE_SHARE = 0.8
_MAX_TEASER_SHARE = 1 / 4
_LINE_CHARS = 150
_PROSE_TAGS = frozenset(
    "blockquote caption dd dl dt figcaption h1 h2 h3 h4 h5 h6 li ol p pre td th ul".split()
)
_HEADING_LEVELS = {f"h{level}": level for level in range(1, 7)}
# Main-content ranks, on the same scale as heading levels (lower is more likely to be main content).
_DECLARED = 1.5
_UNHEADED = 7
_ONE_TEXT = 8
_NO_TEXT = 9


@dataclass(eq=False, slots=True)
class _Element:
    """A page node and its matching wrapper part, if any."""

    node: Outline
    part: Part | None
    parent: "_Element | None"
    tag: str
    children: list["_Element"] = field(default_factory=list)
    weight: float = 0

    def texts(self) -> list["_Element"]:
        return [element for element in preorder(self) if element.tag == TEXT]

    def ancestors(self) -> Iterator["_Element"]:
        element = self
        while element := element.parent:
            yield element

    @property
    def is_known(self) -> bool:
        """Whether the wrapper has enough samples of this element to tell slots from template text."""
        return self.part is not None and self.part.is_known


def extract_blocks(wrapper: Part, page: Node) -> list[str]:
    """Return a page's article text blocks, retrying without the wrapper if it finds none."""
    outline = Outline.of(page)
    for template in (wrapper, None):
        elements = _match_elements(template, outline)
        blocks = _extract_article_texts(elements)
        for element in elements:
            element.parent = (
                None  # Break reference cycles to reduce garbage collection overhead
            )
        if blocks:
            break
    return blocks


def _extract_article_texts(elements: list[_Element]) -> list[str]:
    _assign_prose_weights(elements, slots_only=True)
    if any(element.node.role in (NAMED, DOUBTFUL) for element in elements):
        elements = _remove_elements(elements, _find_boilerplate(elements))
        _assign_prose_weights(elements, slots_only=True)
    if not (has_slots := elements[0].weight > 0):
        _assign_prose_weights(
            elements, slots_only=False
        )  # All pages have the same article
    article_parts = _find_declared_article_parts(elements) or [
        _infer_article_element(elements, has_slots)
    ]
    roots = [*_find_article_intro(elements, article_parts[0]), *article_parts]
    return [
        text.node.text
        for root in roots
        for text in _iter_content_texts(root, has_slots)
    ]


def _match_elements(wrapper: Part | None, outline: Outline) -> list[_Element]:
    """Match page nodes to wrapper parts and return all elements in document order."""
    elements = []
    stack = [_Element(outline, wrapper, None, outline.label)]
    while stack:
        elements.append(element := stack.pop())
        if child_nodes := element.node.children:
            element.children = [
                _Element(node, part, element, node.label.partition(".")[0])
                for node, part in zip(
                    child_nodes, match_child_parts(element.part, child_nodes)
                )
            ]
            stack += reversed(element.children)
    return elements


def _assign_prose_weights(elements: list[_Element], slots_only: bool) -> None:
    """Distribute each slot's average prose length over its text nodes and sum weights bottom-up."""
    texts = [
        element for element in elements if element.tag == TEXT and element.node.prose
    ]
    prose_by_part: Counter[int] = Counter()
    for text in texts:
        prose_by_part[id(text.part)] += text.node.prose
    for element in elements:
        element.weight = 0
    for text in texts:
        if (part := text.part) is None:
            text.weight = text.node.prose
        elif not (slots_only and part.is_constant):
            text.weight = (
                text.node.prose / prose_by_part[id(part)] * part.prose / part.pages
            )
    for element in elements[:0:-1]:
        element.parent.weight += element.weight


def _remove_elements(
    elements: list[_Element], to_remove: set[_Element]
) -> list[_Element]:
    for parent in {element.parent for element in to_remove}:
        parent.children = [child for child in parent.children if child not in to_remove]
    return list(preorder(elements[0]))


@dataclass(eq=False)
class _Region:
    """The subtree of the page root or a boilerplate candidate, excluding nested candidates."""

    top: _Element
    outer: "_Region | None"
    runs: Counter[_Element] = field(default_factory=Counter)
    """Total weight of sibling prose blocks, keyed by their container."""
    n_texts: int = 0
    heading: int = _UNHEADED
    n_articles: int = 0
    has_titled_article: bool = False
    has_main: bool = False

    @property
    def longest_run(self) -> float:
        return max(self.runs.values(), default=0)

    @property
    def level(self) -> float:
        """Main-content rank; lower is better.

        Multiple articles inside a boilerplate candidate are treated as a list, such as comments.
        """
        is_declared = self.n_articles == 1 or (
            self.n_articles > 1 and self.outer is None
        )
        if is_declared and self.has_titled_article:
            return 1
        if self.n_texts < 2:
            return _ONE_TEXT if self.n_texts else _NO_TEXT
        return min(self.heading, _DECLARED) if is_declared else self.heading

    def holds_story(self, root_region: "_Region") -> bool:
        """Whether this region is more likely than the root region to hold the main content."""
        run_weight = self.longest_run
        root_weight = root_region.runs.total()
        if not self.top.is_known:
            is_page_form = self.top.tag == "form" and run_weight >= STORY_CHARS
            is_plausible = self.level <= _DECLARED or is_page_form
            return (
                is_plausible
                and run_weight > root_weight
                and self.level < root_region.level
            )
        dominates = (
            run_weight >= _MIN_ARTICLE_SHARE * (run_weight + root_weight)
            and not root_region.n_articles
        )
        return run_weight > root_weight and (
            self.level < root_region.level
            or dominates
            and self.level == root_region.level
        )

    def belongs_to_story(self, main_region: "_Region") -> bool:
        """Whether this is a content section named like boilerplate, or wraps the only headline."""
        if self.top.node.role == DOUBTFUL and self.n_texts:
            return self.top.is_known or self.level < _UNHEADED
        if self.heading == 1 and main_region.heading > 1:
            return self.top.is_known or any(
                x.node.role == MAIN for x in self.top.ancestors()
            )
        return False


def _find_regions(elements: list[_Element]) -> list[_Region]:
    regions = [_Region(elements[0], None)]
    context_by_element = {elements[0]: (regions[0], elements[0], False)}
    for element in elements[1:]:
        (region, container, in_article), role = (
            context_by_element[element.parent],
            element.node.role,
        )
        if role in (NAMED, DOUBTFUL):
            regions.append(region := _Region(element, region))
        is_article = role == ARTICLE or element.tag == "article"
        region.n_articles += is_article
        region.has_titled_article |= in_article and element.tag == "h1"
        region.has_main |= role == MAIN
        if element.tag != TEXT:
            container = container if element.tag in _PROSE_TAGS else element
            context_by_element[element] = region, container, in_article or is_article
        elif element.weight:
            region.runs[container] += element.weight
            region.n_texts += 1
            region.heading = min(
                region.heading, _HEADING_LEVELS.get(element.parent.tag, _UNHEADED)
            )
    return regions


def _find_boilerplate(elements: list[_Element]) -> set[_Element]:
    """Return the boilerplate candidates that neither contain nor belong to the main content."""
    root_region, *candidates = _find_regions(elements)
    content_regions = [region for region in candidates if region.has_main]
    if not content_regions and (
        likely_content := [
            region for region in candidates if region.holds_story(root_region)
        ]
    ):
        content_regions = [
            min(likely_content, key=lambda region: (region.level, -region.longest_run))
        ]
    retained = set()
    for region in content_regions:
        while region and region not in retained:
            retained.add(region)
            region = region.outer
    main_region = content_regions[0] if content_regions else root_region
    return {
        x.top
        for x in candidates
        if x not in retained and not x.belongs_to_story(main_region)
    }


def _find_declared_article_parts(elements: list[_Element]) -> list[_Element]:
    """Return the top-weighted declared article and its continuations, if they are the main content."""
    articles = _find_outermost_by_role(elements[0], ARTICLE)
    if not articles:
        return []
    best = max(articles, key=lambda article: (article.weight, article.node.prose))

    def is_continuation(other: _Element) -> bool:
        is_matching_cousin = (
            other.part is best.part and other.parent.parent is best.parent.parent
        )
        return (other.parent is best.parent or is_matching_cousin) and not _is_teaser(
            other, best
        )

    parts = [
        article for article in articles if article is best or is_continuation(article)
    ]
    return parts if _is_main_content(parts, elements) else []


def _infer_article_element(elements: list[_Element], has_slots: bool) -> _Element:
    """Return the main element, or else descend while a single container holds nearly all prose.

    The path is chosen from this page's elements, so an outlier page does not change the path for
    other pages.
    """
    current = elements[0]
    elements = _remove_elements(
        elements,
        {
            x
            for x in _find_outermost_by_role(current, ARTICLE)
            if _is_teaser(x, current)
        },
    )
    _assign_prose_weights(elements, has_slots)
    main = max(
        _find_outermost_by_role(current, MAIN),
        key=lambda element: element.weight,
        default=None,
    )
    if main and _is_main_content([main], elements):
        return main
    while current.children and (
        container := _find_dominant_container(current.children, has_slots)
    ):
        current = container
    return current


def _find_outermost_by_role(root: _Element, role: str) -> list[_Element]:
    visited = preorder(
        root, lambda element: () if element.node.role == role else element.children
    )
    return [element for element in visited if element.node.role == role]


def _is_main_content(parts: list[_Element], elements: list[_Element]) -> bool:
    """Check whether the parts hold at least half the prose, or all headlines plus other text."""
    if 2 * sum(part.weight for part in parts) >= elements[0].weight:
        return True
    part_texts = {text for part in parts for text in part.texts() if text.weight}
    return set() < set(_find_headlines(elements)) < part_texts


def _is_teaser(article: _Element, main_content: _Element) -> bool:
    """Check whether an article is small next to the main content and is one line or has a link."""
    if article.weight >= _MAX_TEASER_SHARE * main_content.weight:
        return False
    return article.node.prose < _LINE_CHARS or any(
        not x.node.prose for x in article.texts()
    )


def _find_headlines(elements: list[_Element]) -> list[_Element]:
    return [x for x in elements if x.tag == TEXT and x.weight and x.parent.tag == "h1"]


def _find_article_intro(elements: list[_Element], article: _Element) -> list[_Element]:
    """For an article with no headline, return the preceding headline and the prose in between."""
    if any(element.tag == "h1" for element in preorder(article)):
        return []
    preceding = elements[: elements.index(article)]
    headline = next(reversed(_find_headlines(preceding)), None)
    if headline is None:
        return []
    containers = {
        article.parent,
        *(x for x in article.ancestors() if x.node.role == MAIN),
    } - {elements[0]}
    is_sibling = headline.parent.parent is article.parent
    if not (
        headline.is_known or is_sibling or containers.intersection(headline.ancestors())
    ):
        return []
    intro_elements = preceding[preceding.index(headline) :]
    return [
        x
        for x in intro_elements
        if x.tag == TEXT and x.weight and x.parent.tag in _PROSE_TAGS
    ]


def _find_dominant_container(
    children: list[_Element], has_slots: bool
) -> _Element | None:
    """Return the child with nearly all the prose weight, unless a sibling continues the article."""
    heaviest = max(children, key=lambda child: child.weight)
    if (
        not heaviest.children
        or heaviest.weight < _MIN_ARTICLE_SHARE * heaviest.parent.weight
    ):
        return None
    n_pages = heaviest.part.pages if heaviest.part else 1

    def continues_article(sibling: _Element) -> bool:
        is_rare = n_pages > 1 and not _is_common_element(sibling, n_pages)
        if not (
            is_rare
            or sibling.tag in _PROSE_TAGS
            or sibling.node.label == heaviest.node.label
        ):
            return False
        return any(
            x.node.prose and not (has_slots and _is_template_text(x, n_pages))
            for x in sibling.texts()
        )

    return (
        None
        if any(continues_article(x) for x in children if x is not heaviest)
        else heaviest
    )


def _is_common_element(element: _Element, n_pages: int) -> bool:
    return (
        element.part is not None
        and element.part.pages >= _MIN_COMMON_PAGE_SHARE * n_pages
    )


def _is_template_text(text: _Element, n_pages: int) -> bool:
    part = text.part
    return (
        _is_common_element(text, n_pages)
        and part.is_constant
        and part.wording == text.node.wording
    )


def _iter_content_texts(root: _Element, has_slots: bool) -> Iterator[_Element]:
    """Yield text nodes except template text and link lists; a declared article keeps all its prose."""
    n_pages = root.part.pages if root.part and root.weight and has_slots else None
    for text in root.texts():
        parent_tag = text.parent.tag
        if root.node.role == ARTICLE and parent_tag in _PROSE_TAGS:
            yield text
        elif text.node.prose or parent_tag not in ("li", "div", "td", "html"):
            if not (n_pages and _is_template_text(text, n_pages)):
                yield text
