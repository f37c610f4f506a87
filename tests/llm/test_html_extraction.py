"""Tests for HTML wrapper induction and main text extraction. All pages are synthetic."""

import html
import re

import pytest
from pyspark.sql import functions as F

from phrasecast.llm import queries
from phrasecast.llm.articles import extract_blocks
from phrasecast.llm.html_extraction import extract_main_text, infer_wrappers
from phrasecast.llm.html_tokens import parse
from phrasecast.llm.wrappers import (
    Part,
    collapse_rare_parts,
    infer_wrapper,
    merge_wrappers,
)
from tests.llm.support import prose, random_strings
from tests.support import make_df, collect_sorted, sample_dir

PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"


def make_story(n):
    return [
        f"Story {n}",
        *(" ".join(prose(10 * n + i, 30).split()) for i in range(1 + n % 4)),
    ]


def unmarked_page(n):
    """Build a page with no semantic markup to identify the article."""
    title, *paragraphs = make_story(n)
    links = "".join(
        f'<div class=b><a href="/">Topic {n}{i}</a></div>' for i in range(n % 3 + 1)
    )
    offer = '<div class="o">Buy one and get one free, this week only.</div>' * (n % 2)
    return (
        f'<body><div class="a">{links}</div>{offer}<div id="x{n}"><h2>{title}</h2>'
        f"{''.join(f'<p>{text}' for text in paragraphs)}<div>Thanks for reading!</div></div>"
        f'<div class="z">{"We are not liable for anything at all. " * 40}</div>'
    )


def extract_single_page(page):
    return extract_blocks(infer_wrapper([parse(page)]), parse(page))


def test_mismatches_generalize_to_fields_optionals_and_repeats():
    pages = [
        "<h1>Books</h1><dl><dt>A<dd>1<dt>B<dd>2</dl><p>new</p>",
        "<h1>Books</h1><h2>Sale</h2><dl><dt>C<dd>3</dl>",
    ]
    wrapper = infer_wrapper(map(parse, pages))
    expected = "<html><h1>Books</>(<h2>Sale</>)?<dl>(<dt>#text</><dd>#text</>)+</>(<p>new</>)?</>"
    assert str(wrapper) == expected
    assert Part.from_json(wrapper.to_json()) == wrapper


@pytest.mark.usefixtures("at_both_scales")
def test_host_wrapper_extracts_article_without_semantic_markup(spark):
    rows = [(n, f"https://Site.example:80/{n}", unmarked_page(n)) for n in range(40)]
    rows.append(
        (40, "site.example/other", "<nav>Home</nav><article>Another template</article>")
    )
    pages = make_df(spark, PAGES_SCHEMA, rows)
    wrappers = infer_wrappers(pages, pages_per_host=8)
    assert collect_sorted(wrappers.select("host")) == [("site.example",)]
    actual = dict(
        collect_sorted(extract_main_text(pages, wrappers).select("page_id", "text"))
    )
    assert actual == {n: "\n".join(make_story(n)) for n in range(40)} | {
        40: "Another template"
    }


def test_removes_boilerplate_around_and_between_article_blocks():
    page = """<!DOCTYPE html><head><title>T</title><style>p{}</style></head>
        <header><h1>Site</h1></header><div class="cookie-notice">We use cookies</div>
        <main class="has-sidebar"><ARTICLE data-x="a>b"><h1> Caf&eacute;  &amp;\n bar&nbsp;</h1>
        <script>write("</p><p>no")</script><!-- <p>no</p> -->
        <p>One<b>two</b> <a href=x>three</a><span class="ad">no <span>no</span></span> 1 < 2
        <div class="advert"><p>no</div><form><label>no</label><input></form>
        <ul><li>&lt;p&gt; &#x1F600;<li>last<br>line</ul><p hidden>no</p><p> </p>
        <section id="comments"><article><p>First!</p></article></section></ARTICLE>
        <aside>More</aside></main><footer>&copy;</footer>"""
    assert extract_single_page(page) == [
        "Café & bar",
        "Onetwo three 1 < 2",
        "<p> 😀",
        "last",
        "line",
    ]


def test_article_shared_by_all_sampled_pages_is_not_template_text():
    pages = [
        parse(f"<nav>{n}</nav><article><h1>Same</h1><div>Same too</div>")
        for n in range(6)
    ]
    assert extract_blocks(infer_wrapper(pages), pages[0]) == ["Same", "Same too"]


def test_keeps_unseen_text_in_place_of_template_text():
    wrapper = infer_wrapper(parse(unmarked_page(n)) for n in range(8))
    corrected_page = unmarked_page(9).replace(
        "Thanks for reading!", "Correction: it was Tuesday."
    )
    assert extract_blocks(wrapper, parse(corrected_page)) == [
        *make_story(9),
        "Correction: it was Tuesday.",
    ]


@pytest.mark.parametrize(
    "layout",
    [
        "<form id=page><div><nav>Home</nav><article>{}</article></div></form>",
        '<div class="sidebar-left"><aside>More</aside><main>{}</main></div>',
        '<div class="layout-sidebar"><article class="post comments-open">{}</article></div>',
        '<main class="sidebar-right">{}<form><p>Sign up</p></form></main>',
        "<div hidden><main><p>A view that is not shown just now</p></main></div><main>{}</main>",
    ],
)
def test_layout_container_around_article_is_not_boilerplate(layout):
    assert extract_single_page(layout.format("<h1>Title</h1><p>Body</p>")) == [
        "Title",
        "Body",
    ]


@pytest.mark.parametrize(
    "opening",
    [
        "<!-->",
        "<!--->",
        "<!-- no --!>",
        '<script src="a.js" />',
        "<script>no</script defer>",
        "<script>'</scripts>no'</SCRIPT\n>",
        "<svg><title/></svg>",
    ],
)
def test_recognizes_comment_and_script_terminator_variants(opening):
    assert extract_single_page(
        f"{opening}<p>Body</p><!-- no --><script>no</script>"
    ) == ["Body"]


def test_heading_anchors_and_highlighted_code_are_not_boilerplate():
    page = """<article><h2 id="related-work">Related work</h2>
        <pre><span class="hljs-comment"># why</span> x = 1</pre>
        <p><code><i class="comment">// so</i></code> it is<i class="ad">no</i></p></article>"""
    assert extract_single_page(page) == ["Related work", "# why x = 1", "// so it is"]


def test_unclosed_ad_ends_with_enclosing_paragraph_or_list_item():
    page = "<article><p>a <span class=ad>no<p>b<ul><li>c <b class=promo>no<li>d</ul></article>"
    assert extract_single_page(page) == ["a", "b", "c", "d"]


def test_boilerplate_names_match_in_any_case_style():
    names = ["cookieBanner", "mainNav", "SideBar", "TOP-AD", "GDPRNotice"]
    boilerplate = "".join(f'<div ID="{name}">no</div>' for name in names)
    hidden = '<p style="Visibility: Hidden">no</p>'
    assert extract_single_page(
        f'{boilerplate}{hidden}<p class="hasSidebar loadMore">Body</p>'
    ) == ["Body"]


def test_handles_large_deeply_nested_and_malformed_pages():
    tags = ["p", "h2", "pre", "p", "blockquote", "h3", "div"]
    large_body = "".join(
        f"<{tags[i * i % 7]}>{i}</{tags[i * i % 7]}>" for i in range(20_000)
    )
    assert extract_single_page(f"<article>{large_body}") == list(
        map(str, range(20_000))
    )
    assert extract_single_page("<div>" * 20_000 + "deep<nav>no</nav>") == ["deep"]
    assert extract_single_page("&#" + "9" * 5000 + "; <p" + " <a" * 50_000) == ["�"]
    fragments = [
        *'<>/ a&"=',
        *"<p> </p> <div> </div> <li> <article> <!-- <nav>".split(),
    ]
    pages = list(map(parse, random_strings(9, fragments, 300, 40)))
    wrapper = infer_wrapper(pages[:16])
    assert all(
        block == block.strip() != ""
        for page in pages
        for block in extract_blocks(wrapper, page)
    )


def test_handles_edge_case_rows_conflicting_columns_and_empty_input(spark):
    rows = [
        (1, None, "plain"),
        (1, None, "plain"),
        (None, "::", None),
        (2, "http://a", ""),
    ]
    pages = make_df(spark, PAGES_SCHEMA, rows).withColumns(
        dict.fromkeys(["host", "row", "text"], F.lit(0))
    )
    for wrappers in (infer_wrappers(pages), infer_wrappers(pages.limit(0))):
        result_df = extract_main_text(pages, wrappers).select("page_id", "host", "text")
        assert collect_sorted(result_df) == [
            (1, 0, "plain"),
            (1, 0, "plain"),
            (2, 0, ""),
            (None, 0, ""),
        ]
    assert extract_main_text(pages.limit(0), wrappers).isEmpty()


def test_main_text_of_sample_pages_matches_article_element(spark):
    def get_article_text(page):
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1].replace(
            "<b>", ""
        )
        texts = [
            " ".join(html.unescape(text).split())
            for text in re.split("<[^>]*>", article)
        ]
        return "\n".join(filter(None, texts))

    pages = collect_sorted(spark.read.parquet(f"{sample_dir('sf0.01')}/pages.parquet"))
    expected = [
        (page_id, url, get_article_text(page), len(get_article_text(page)))
        for page_id, url, page in pages
    ]
    assert collect_sorted(queries.main_text(spark, sample_dir("sf0.01"))) == expected


@pytest.mark.parametrize(
    "layout", ["<article>{}</article>", "<div class=story>{}</div>"]
)
@pytest.mark.parametrize("kind", ["modal", "widget"])
def test_finds_article_after_many_distinct_siblings(layout, kind):
    siblings = "".join(f'<div class="{kind}-{"x" * n}"></div>' for n in range(1, 61))
    article = layout.format("".join(f"<p>{text}</p>" for text in make_story(3)))
    assert extract_single_page(
        f"<div class=intro><p>Welcome</p></div>{siblings}{article}"
    ) == make_story(3)


def make_story_page(n, before="", after=""):
    text = "".join(f"<p>{block}</p>" for block in make_story(n))
    return (
        f"<div class=date>Day {n}</div>"
        f"<div class=story>{before}<div class=text>{text}</div>{after}</div>"
    )


EDGE_CASE_STORIES = [
    (make_story_page(3, before="<p>Lead</p>"), ["Lead", *make_story(3)]),
    (
        make_story_page(3, after="<ul><li>One<li>Two</ul>"),
        [*make_story(3), "One", "Two"],
    ),
    (
        make_story_page(3, after="<blockquote>Quote</blockquote>"),
        [*make_story(3), "Quote"],
    ),
    (
        make_story_page(3, after="<div class=text><p>Part two</p></div>"),
        [*make_story(3), "Part two"],
    ),
    (
        make_story_page(3, after="<div class=update><p>Later</p></div>"),
        [*make_story(3), "Later"],
    ),
]


@pytest.mark.parametrize(
    "page, blocks", EDGE_CASE_STORIES, ids=range(len(EDGE_CASE_STORIES))
)
def test_keeps_extra_text_next_to_article_on_unseen_page(page, blocks):
    wrapper = infer_wrapper(parse(make_story_page(n)) for n in range(16))
    assert extract_blocks(wrapper, parse(page)) == blocks


def test_fits_and_fully_extracts_every_page_of_large_host(spark):
    cases = [
        *((make_story_page(n), make_story(n)) for n in range(600)),
        *EDGE_CASE_STORIES,
    ]
    rows = [(n, f"http://site.example/{n}", page) for n, (page, _) in enumerate(cases)]
    pages = make_df(spark, PAGES_SCHEMA, rows)
    wrappers = infer_wrappers(pages)
    actual = dict(
        collect_sorted(extract_main_text(pages, wrappers).select("page_id", "text"))
    )
    assert actual == {n: "\n".join(blocks) for n, (_, blocks) in enumerate(cases)}
    ((_, wrapper_json, expression),) = collect_sorted(wrappers)
    assert (
        Part.from_json(wrapper_json).pages == len(cases)
        and "<blockquote>" in expression
    )
    assert collect_sorted(
        infer_wrappers(pages.union(pages).repartition(5))
    ) == collect_sorted(wrappers)


def test_template_text_detection_is_robust_to_outlier_pages():
    pages_with_quote = [
        unmarked_page(n).replace("<div>T", "<pre>Quote</pre><div>T") for n in (1, 2, 3)
    ]
    reworded_page = (
        unmarked_page(4).replace("liable", "sorry").replace("Thanks", "Cheers")
    )
    wrapper = infer_wrapper(
        map(
            parse,
            [reworded_page, *map(unmarked_page, range(5, 100)), *pages_with_quote],
        )
    )
    assert extract_blocks(wrapper, parse(pages_with_quote[0])) == [
        *make_story(1),
        "Quote",
    ]
    assert extract_blocks(wrapper, parse(unmarked_page(5))) == make_story(5)


def long_story(n):
    return [
        f"Story {n}",
        *(" ".join(prose(100 * n + i, 30).split()) for i in range(10)),
    ]


def filled(layout, n):
    """Render ``layout`` with story ``n``: its ``title`` and ``first``, ``second`` and ``third`` parts."""
    title, *blocks = long_story(n)
    first, second, third = (
        "".join(f"<p>{text}</p>" for text in part)
        for part in (blocks[:1], blocks[1:6], blocks[6:])
    )
    comments = [prose(-100 * n - i, 90) for i in range(12)]
    return layout.format(
        title=title,
        first=first,
        second=second,
        third=third,
        body=first + second + third,
        story=f"<h1>{title}</h1>{first}{second}{third}",
        line=f"Read on about case {n}",
        chatter="".join(f"<p>{text}</p>" for text in comments),
        posts="".join(
            f"<article><h4>Reader {n}</h4><p>{text}</p></article>" for text in comments
        ),
    )


MISLEADING_LAYOUTS = [
    '<main><article class="post topic-social">{story}</article></main>',
    '<div class="content sidebar-right"><article>{story}</article></div>',
    '<div class="sidebar-right"><article>{story}</article><div class=ad>{line}</div></div>',
    "<form id=aspnetForm><div id=content>{story}</div></form>",
    "<form id=aspnetForm><div id=content><h2>{title}</h2>{body}</div></form>",
    "<div>{story}</div><article><p>{line}</p></article>",
    "<main><article><h1>{line}</h1></article><div class=x><h2>{title}</h2>{body}</div></main>",
    "<article><h1>{title}</h1><section id=binary-search>{first}</section>"
    "<section id=related-work>{second}</section><section id=social-history>{third}</section>"
    "<section id=related-posts><p>{line}</p></section></article>",
    "<article><header class=entry-header><h1>{title}</h1>{first}</header>{second}{third}</article>",
    "<main><h1>{title}</h1>{first}<article>{second}{third}</article></main>",
    "<main><header><h1>{title}</h1></header><article>{body}</article></main>",
    "<main><article><h1>{title}</h1>{first}{second}</article><article>{third}</article>"
    "<article><h2><a href=/>Next</a></h2><p>{line}</p></article></main>",
    "<nav><a href=/>Home</a><div>{story}</div>",
    "<article>{story}</article><div class=comments><h2>{line}</h2>{chatter}</div>",
    "<article>{story}</article><div class=voices>{chatter}</div>",
    "<div class=x><h2>{title}</h2>{body}</div><section id=comments>{posts}</section>",
    "<article>{story}<div id=disqus_thread>{chatter}</div></article>",
    "<label>Search<div>{story}</div>",
    "<div><a class=nav-link href=x>Home<div>{story}</div></div>",
    "<article><h1>{title}</h1>{first}<button>Share{second}{third}</article>",
    "<article>{story}<a class=promo href=x><h3>Offer</h3><p>{line}</p></a></article>",
    "<article>{story}<span hidden><p>{line}</p></article>",
    *(
        "<div>" * n + "<form><article>{story}</article><p>{line}</p></form>"
        for n in (59, 70, 500)
    ),
]


def assert_extracts_all_stories(layout):
    site_template = (
        "<header><h1>Site</h1><p>All the news</p></header>{}<footer>Imprint</footer>"
    )
    pages = [parse(site_template.format(filled(layout, n))) for n in range(40)]
    wrapper = infer_wrapper(pages)
    assert [extract_blocks(wrapper, page) for page in pages] == [
        *map(long_story, range(40))
    ]


@pytest.mark.parametrize(
    "layout", MISLEADING_LAYOUTS, ids=range(len(MISLEADING_LAYOUTS))
)
def test_misleading_tags_and_names_do_not_drop_article_text(layout):
    assert extract_single_page(filled(layout, 1)) == long_story(1)
    assert_extracts_all_stories(layout)


@pytest.mark.parametrize(
    "layout",
    [
        "<div class=content><p>Welcome!</p></div><div class=sidebar><h2>{title}</h2>{body}</div>",
        "<div class=story>{line}</div><div id=comments><p>{title}</p>{body}</div>",
        "<aside><div class=promo><h3>{title}</h3>{body}<div class=ad>{line}</div></div></aside>",
        "<article><h1>{title}</h1>{first}<div id=binary-search>{second}</div>{third}</article>",
        "<div class=page-header><h1>{title}</h1></div><div class=x>{body}</div>",
    ],
)
def test_only_multi_page_wrapper_finds_article_marked_as_boilerplate(layout):
    assert extract_single_page(filled(layout, 1)) != long_story(1)
    assert_extracts_all_stories(layout)


def test_unclosed_icon_does_not_drop_text_of_later_element_with_same_tag():
    page = "<i class=icon-nav>Menu<article><h1>Title</h1><p>An <i>emphatic</i> line</p></article>"
    assert extract_single_page(page) == ["Title", "An emphatic line"]


@pytest.mark.parametrize(
    "element, heading, is_chapter",
    [
        ("section id=http-cookies", "2. HTTP cookies", True),
        ("section id=ad-hoc-networks", "Ad hoc networks", True),
        ("div class=section id=comments-in-javascript", "Comments in JavaScript", True),
        ("section id=comments", "Comments", False),
        ("section id=reader-comments", "Reader comments", False),
        ("section id=leave-a-comment", "Leave a comment", False),
        ("section id=forum-comments", "What you say", False),
        ("section class=promo id=summer-sale", "Summer sale", False),
    ],
)
def test_keeps_section_whose_id_names_its_topic(element, heading, is_chapter):
    section = f"<{element}><h2>{heading}</h2><p>More</p></{element.split()[0]}>"
    actual = extract_single_page(
        f"<article><h1>Title</h1>{section}<p>End</p></article>"
    )
    assert actual == ["Title", *([heading, "More"] if is_chapter else []), "End"]


def test_collapses_repeated_patterns_of_any_length():
    record = "<h3>a{0}</h3><p>b{0}</p><pre>c{0}</pre><h4>d{0}</h4><div>e{0}</div>"
    wrapper = infer_wrapper([parse("".join(map(record.format, range(3))))])
    pattern = "".join(f"<{tag}>#text</>" for tag in ("h3", "p", "pre", "h4", "div"))
    assert str(wrapper) == f"<html>({pattern})+</>"


def sectioned_page(n):
    names = random_strings(n, ["ka", "lo", "mi", "ne", "ru"], 3, 12)
    sections = "".join(
        f"<section id={name}><p>Part {n}{name}</p></section>" for name in names
    )
    return f"<article><h1>Story {n}</h1>{sections}</article>"


def test_collapsed_wrapper_size_stays_bounded_as_host_grows():
    batches = [
        map(sectioned_page, range(start, start + 256)) for start in range(0, 2048, 256)
    ]
    wrappers = [
        collapse_rare_parts(infer_wrapper(map(parse, batch))) for batch in batches
    ]
    assert max(len(wrapper.to_json()) for wrapper in wrappers) < 3000
    assert len(collapse_rare_parts(merge_wrappers(wrappers)).to_json()) < 3000


@pytest.mark.usefixtures("as_if_large")
def test_tree_merge_of_hot_host_handles_deep_nesting_and_map_column(spark):
    html_pages = [
        *map(unmarked_page, range(60)),
        "<div>" * 5000 + "<article><p>Deep</p></article>No",
    ]
    rows = [(n, "http://site.example/", page) for n, page in enumerate(html_pages)]
    pages = make_df(spark, PAGES_SCHEMA, rows).withColumn(
        "headers", F.expr("map('etag', page_id)")
    )
    wrappers = infer_wrappers(pages, pages_per_host=6, fan_in=3)
    assert Part.from_json(wrappers.first().wrapper).pages == 61
    result_df = extract_main_text(pages, wrappers).select("headers.etag", "text")
    assert dict(collect_sorted(result_df)) == {
        n: "\n".join(make_story(n)) for n in range(60)
    } | {60: "Deep"}
