"""Parse HTML, even if malformed, into a well-nested tree of block elements and text nodes."""

import html
import re
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from itertools import dropwhile
from operator import attrgetter
from typing import NamedTuple

TEXT = "#text"

# Element roles inferred from markup. NAMED marks boilerplate; DOUBTFUL marks possible boilerplate.
PLAIN, ARTICLE, MAIN, NAMED, DOUBTFUL, HIDDEN = (
    "plain article main named doubtful hidden".split()
)

_TOKEN_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(?P<raw>script|style|title|textarea)(?=[\s/>])[^>]*+
         (?:(?<=/)>|.*?(?:</(?P=raw)(?=[\s/>])[^>]*+>?|\Z))
      | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)
         (?P<attributes>(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)(?:>|\Z)
      | <[!?][^>]*+(?:>|\Z)
      | (?P<text>.[^<]*+)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]++)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_RELEVANT_ATTRIBUTE_PATTERN = re.compile(
    r"(?:class|id|itemprop|role|style)\s*=|hidden", re.IGNORECASE
)

# Tag categories, based on the HTML standard.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p "
    "pre section summary table tbody td tfoot th thead tr ul".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BREAK_TAGS = frozenset("body br head hr html".split())
_VOID_TAGS = frozenset(
    "area base col embed img input link meta param source track wbr".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header iframe label menu nav noscript object "
    "select svg template video".split()
)
# Open elements that each start tag implicitly closes. Every block tag also closes an open <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Words in classes, ids and ARIA roles that indicate boilerplate.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts breadcrumb breadcrumbs comment comments consent "
    "contentinfo cookie cookies disqus footer masthead nav navbar newsletter pagination popup "
    "promo sidebar sponsored subscribe".split()
)
# Words that may indicate boilerplate but could also be an article's topic.
_AMBIGUOUS_BOILERPLATE_WORDS = frozenset(
    "alert banner complementary dialog header menu navigation notice related replies reply search "
    "share social sponsor widget".split()
)
# Words that only describe position or presentation.
_LAYOUT_WORDS = frozenset(
    "area articles bar block bottom box button buttons container content form gdpr global icons "
    "inner item items left legal links list main media mobile news page panel posts primary "
    "privacy right section site stories this tools top wrap wrapper".split()
)
_CONTENT_NAMES = frozenset("article body content entry main post story text".split())
# Words common in boilerplate headings, such as "Leave a comment" and "Our weekly newsletter".
_CALL_TO_ACTION_WORDS = frozenset(
    "a add all daily for get join latest leave now our policy reader readers recent settings sign "
    "signup the to up user visitor weekly write your".split()
)
_NON_TOPIC_WORDS = (
    _BOILERPLATE_WORDS
    | _AMBIGUOUS_BOILERPLATE_WORDS
    | _LAYOUT_WORDS
    | _CONTENT_NAMES
    | _CALL_TO_ACTION_WORDS
)
# Classes containing these words describe the page, such as "has-sidebar" and "comments-open".
_QUALIFIER_WORDS = frozenset(
    "category closed disabled enabled has is layout no open tag with without".split()
)
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


class Node(NamedTuple):
    """A block element or, if labelled ``TEXT``, the text between two block tags."""

    label: str
    role: str
    children: list["Node"]
    text: str = ""
    is_link: bool = False


def preorder[T](
    root: T, children: Callable[[T], Sequence[T]] = attrgetter("children")
) -> Iterator[T]:
    """Yield a tree's nodes in document order, iteratively so that any depth is supported."""
    stack = [root]
    while stack:
        yield (node := stack.pop())
        stack += reversed(children(node))


def parse(page: str) -> Node:
    """Parse a page into a block tree, flattening inline markup and dropping hidden content."""
    builder = _TreeBuilder()
    for _, end_slash, tag, attributes, text in (
        match.groups() for match in _TOKEN_PATTERN.finditer(page)
    ):
        if text:
            builder.add_text(text)
        elif end_slash:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), attributes)
    return builder.finish()


class _OpenElement(NamedTuple):
    tag: str
    children: list[Node]
    pieces: list[tuple[str, bool]]
    """Text buffered since the last block tag, as ``(fragment, in_link)`` pairs."""
    role: str = PLAIN
    attributes: str = ""


class _TreeBuilder:
    def __init__(self) -> None:
        self._open = [_OpenElement("", [], [])]
        self._n_open: Counter[str] = Counter()
        self._in_link = False
        self._in_code = False

    def add_text(self, text: str) -> None:
        self._open[-1].pieces.append((_decode_char_refs(text), self._in_link))

    def start(self, tag: str, attributes: str) -> None:
        self._in_link |= tag == "a"
        self._in_code = tag in ("code", "pre") or (
            self._in_code and tag not in _BLOCK_TAGS
        )
        if tag in _BREAK_TAGS:
            self._end_text()
        elif tag in _BLOCK_TAGS:
            if self._is_left_open_in(tag):
                self._close()
            while self._open[-1].tag in {"p", *_IMPLIED_END_TAGS.get(tag, ())}:
                self._close()
            self._end_text()
            node = Node(
                *_get_label_and_role(tag, attributes, self._n_open["article"] > 0), []
            )
            if node.role != HIDDEN:
                self._open[-1].children.append(node)
            self._enter(_OpenElement(tag, node.children, [], node.role, attributes))
        elif tag not in _VOID_TAGS and not attributes.endswith("/"):
            # Drop the content of inline boilerplate without splitting the surrounding text.
            # In code listings, a class such as "comment" is only for syntax highlighting.
            _, role = _get_label_and_role(tag, "" if self._in_code else attributes)
            if role in (NAMED, HIDDEN):
                self._enter(_OpenElement(tag, [], [], role))
            elif self._n_open[
                tag
            ]:  # Tracked only so its end tag does not close the outer element
                self._enter(
                    _OpenElement(tag, self._open[-1].children, self._open[-1].pieces)
                )

    def end(self, tag: str) -> None:
        self._in_link &= tag != "a" and tag not in _BLOCK_TAGS
        self._in_code &= tag != "code" and tag not in _BLOCK_TAGS
        if self._n_open[tag]:
            while self._close(end_tag=tag) != tag:
                pass
        elif tag in _BLOCK_TAGS or tag in _BREAK_TAGS:
            self._end_text()

    def finish(self) -> Node:
        children = self._open[0].children
        while self._open:
            self._close()
        return Node("html", PLAIN, children)

    def _is_left_open_in(self, tag: str) -> bool:
        """Return whether this start tag closes a paragraph or item with unclosed inline markup."""
        current_tag = self._open[-1].tag
        is_inline = (
            current_tag != ""
            and current_tag not in _BLOCK_TAGS
            and current_tag not in _BOILERPLATE_TAGS
        )
        return (
            is_inline and tag in ("p", *_IMPLIED_END_TAGS) and self._open[-2].tag == tag
        )

    def _enter(self, element: _OpenElement) -> None:
        self._open.append(element)
        self._n_open[element.tag] += 1

    def _close(self, end_tag: str | None = None) -> str:
        tag, children, _, role, attributes = self._open[-1]
        if tag in _BLOCK_TAGS or role != PLAIN or not tag:
            self._end_text()
        self._open.pop()
        self._n_open[tag] -= 1
        if role == NAMED and tag in _BLOCK_TAGS:
            if _is_content_section(tag, attributes, children):
                siblings = self._open[-1].children
                siblings[-1] = siblings[-1]._replace(role=PLAIN)
        elif role == NAMED and tag != end_tag:
            self._release_blocks(tag, children)
        return tag

    def _release_blocks(self, tag: str, children: list[Node]) -> None:
        """Recover blocks from unclosed inline boilerplate, assuming it ends before the first."""
        if blocks := list(dropwhile(lambda node: node.label == TEXT, children)):
            self._end_text()
            self._open[-1].children.append(Node(tag, PLAIN, blocks))

    def _end_text(self) -> None:
        _, children, fragments, _, _ = self._open[-1]
        if not fragments:
            return
        texts, link_flags = zip(*fragments)
        if text := " ".join("".join(texts).split()):
            non_link_chars = (
                char
                for fragment, in_link in fragments
                if not in_link
                for char in fragment
            )
            is_link = any(link_flags) and not any(map(str.isalnum, non_link_chars))
            children.append(Node(TEXT, PLAIN, [], text, is_link))
        fragments.clear()


def _decode_char_refs(text: str) -> str:
    """Decode character references, truncating numbers that could exceed Python's digit limit."""
    if "&#" in text:
        text = re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", text)
    return html.unescape(text)


def _parse_attributes(attributes: str) -> dict[str, str]:
    return {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }


def _is_hidden(attribute_map: dict[str, str]) -> bool:
    style = attribute_map.get("style", "").lower().replace(" ", "")
    return (
        "hidden" in attribute_map
        or "display:none" in style
        or "visibility:hidden" in style
    )


def _get_label_and_role(
    tag: str, attributes: str, in_article: bool = False
) -> tuple[str, str]:
    """Return an element's label (its tag plus its first class or id) and its role.

    Digits are stripped from the class or id because they vary by page. A heading's id is ignored
    because it only repeats the heading text, as in "related-work". A header inside an article holds
    the headline and lead, so it is not treated as boilerplate.
    """
    is_boilerplate = tag in _BOILERPLATE_TAGS and not (in_article and tag == "header")
    role = NAMED if is_boilerplate else tag if tag in (ARTICLE, MAIN) else PLAIN
    if not _RELEVANT_ATTRIBUTE_PATTERN.search(attributes):
        return tag, role
    attribute_map = _parse_attributes(attributes)
    keys = ("class", "role") if tag in _HEADING_TAGS else ("class", "id", "role")
    names = " ".join(attribute_map.get(key, "") for key in keys).split()
    label = f"{tag}.{re.sub('[0-9]+', '', names[0].lower())}" if names else tag
    name_roles = {_classify_name(name, in_article) for name in names}
    if _is_hidden(attribute_map):
        return label, HIDDEN
    if MAIN in (tag, attribute_map.get("role", "").lower()):
        return label, MAIN
    # If the first name is e.g. "content", later ones like "sidebar-right" only describe the layout.
    if role == NAMED or (
        NAMED in name_roles and names[0].lower() not in _CONTENT_NAMES
    ):
        return label, NAMED
    if role == ARTICLE or attribute_map.get("itemprop", "").lower() == "articlebody":
        return label, ARTICLE
    return label, PLAIN if name_roles <= {PLAIN} or tag == "section" else DOUBTFUL


def _is_content_section(tag: str, attributes: str, children: list[Node]) -> bool:
    """Return whether a section is named only by a slug of its heading topic, e.g. http-cookies."""
    if not children or children[0].label.partition(".")[0] not in _HEADING_TAGS:
        return False
    attribute_map = _parse_attributes(attributes)
    if (
        attribute_map.get("class", tag) != "section"
        or "role" in attribute_map
        or tag in _BOILERPLATE_TAGS
    ):
        return False
    id_words = _split_name(attribute_map.get("id", "").lower())
    heading_words = _split_name(
        " ".join(node.text for node in preorder(children[0])).lower()
    )
    return id_words == heading_words and not _NON_TOPIC_WORDS.issuperset(id_words)


def _split_name(name: str) -> list[str]:
    return [word.lower() for word in _NAME_WORD_PATTERN.findall(name)]


def _classify_name(name: str, in_article: bool) -> str:
    """Classify a name by its first word, last word or joined words: ad-slot, mainNav, SideBar.

    An ambiguous word is conclusive only among layout words: related-posts, but not related-work.
    """
    words = _split_name(name)
    keywords = {*words[:1], *words[-1:], "".join(words)} - {
        "header" if in_article else None
    }
    if not _QUALIFIER_WORDS.isdisjoint(words):
        return PLAIN
    if keywords & _BOILERPLATE_WORDS:
        return NAMED
    if keywords & _AMBIGUOUS_BOILERPLATE_WORDS:
        return (
            DOUBTFUL
            if set(words)
            - _AMBIGUOUS_BOILERPLATE_WORDS
            - _LAYOUT_WORDS
            - _CONTENT_NAMES
            else NAMED
        )
    return PLAIN
