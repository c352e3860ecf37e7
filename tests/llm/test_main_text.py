"""All HTML pages in these tests are synthetic."""

from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from natledger.llm.html_blocks import extract_text_blocks
from natledger.llm.main_text import (
    BlockClassifier,
    extract_main_text,
    fit_block_classifier,
)
from natledger.llm.min_cut import find_source_side
from tests.llm.corpus import (
    BLANK_TEXTS,
    collect_and_check,
    prose,
    with_colliding_columns,
)

MENU = "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(6))
LAYOUTS = [
    """<html><head><title>Site</title><style>p{{}}</style><script>a="</p><p>no"</script></head>
    <body class="has-sidebar"><header><h1>Site</h1></header><nav><ul>{menu}</ul></nav>
    <div>{other}</div><main><article><header><h1>{title}</h1></header><p>{first}</p>
    <div class="ad-slot">{other}</div><p>{short}<p>{second}</p><form><p>{other}</p></form>
    <section id="comments"><article><p>{other}</p></article></section></article></main>
    <aside><p>{other}</p></aside><footer>&copy; Site</footer>""",
    """<form><div id="topBar"><ul>{menu}</ul></div><div class="cookie-notice">{other}</div>
    <div class="post tag-social"><h2>{title}</h2><div>{first}</div><div>{short}</div>
    <div hidden>{other}</div><div>{second}</div></div>
    <div class="sidebar"><p>{other}</div></form>""",
]
NON_SEMANTIC_LAYOUT = """<div><ul>{menu}</ul></div><div><h1>{title}</h1><p>{first}<p>{short}<p>{second}</div>
    <div><ul>{menu}</ul><div>&copy; 2020 Site</div></div>"""
BODY = "<h1>{title}</h1><p>{first}</p><p>{short}</p><p>{second}</p>"
BODY_WITHOUT_H1 = BODY.replace("h1", "h2")
# Layouts with misleading tag, class or ID names, held out from classifier training.
MISLEADING_LAYOUTS = [
    f'<div class="content-sidebar-wrap"><article>{BODY}</article><aside>{{other}}</aside></div>',
    f'<main><div class="layout sidebar-right"><article>{BODY_WITHOUT_H1}</article></div></main>',
    f'<article class="post comments-open">{BODY_WITHOUT_H1}</article>',
    f'<div class="site header-fixed"><ul>{{menu}}</ul><div class="content">{BODY}</div></div>',
    f'<div class="menu-closed"><div class="sidebar">{{other}}</div><div>{BODY}</div></div>',
    "<article><header><h1>{title}</h1><p>By A. Writer<p>{first}</header><p>{short}<p>{second}",
    f'<article>{BODY}<ol class="commentlist"><li><p>{{other}}</p></ol></article>',
    f'<main>{BODY}<div id="disqus_thread"><p>{{other}}</p></div></main>',
    f"<main><article>{BODY_WITHOUT_H1}</article><article><p>{{other}}</p></article></main>",
    f'<article>{BODY_WITHOUT_H1}</article><div id="comments">{"<article><p>{other}</article>" * 20}</div>',
    f'<div class="widget"><article><p>{{other}}</p></article></div><article>{BODY_WITHOUT_H1}</article>',
    '<article class="comments-open"><h2>{title}</h2><article><p>{first}<p>{short}<p>{second}',
    f'<article><span class="cookie-notice">{{other}}</span>{BODY}</article>',
]


def make_page_and_text(layout: str, seed: int) -> tuple[str, str]:
    sizes = {"title": 5, "first": 50, "short": 1, "second": 70}
    parts = {name: prose(f"{name}{seed}", size) + "." for name, size in sizes.items()}
    return layout.format(menu=MENU, other=prose(seed, 40) + ".", **parts), "\n".join(
        parts.values()
    )


def make_pages_df(spark, pages):
    rows = [(html, "old") for html in pages]
    return with_colliding_columns(
        spark.createDataFrame(rows, "html string, text string")
    )


def collect_extracted_texts(spark, classifier, pages, **kwargs) -> list[str]:
    rows = collect_and_check(
        extract_main_text(make_pages_df(spark, pages), classifier, **kwargs)
    )
    return [row["text"] for row in rows]


@pytest.fixture(scope="module")
def classifier(spark):
    pages = [
        make_page_and_text(layout, seed)[0] for layout in LAYOUTS for seed in range(20)
    ]
    return fit_block_classifier(make_pages_df(spark, pages + BLANK_TEXTS))


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.integers(-9, 9), min_size=7, max_size=7),
    st.lists(
        st.tuples(st.integers(0, 6), st.integers(0, 6), st.integers(0, 6)), max_size=14
    ),
)
def test_min_cut_returns_smallest_optimal_source_side(gains, edges):
    def objective(labels):
        cut_weight = sum(weight for a, b, weight in edges if labels[a] != labels[b])
        return sum(
            gain for gain, label in zip(gains, labels) if label
        ) - cut_weight, -sum(labels)

    assert tuple(find_source_side(gains, edges)) == max(
        product([False, True], repeat=7), key=objective
    )


@pytest.mark.parametrize(
    "page, texts",
    [
        ("<P>a&amp;b &lt;p&gt; &#233;\n&nbsp;<B>c</B>d<br>e", ["a&b <p> é cd", "e"]),
        ('<p title="a>b">1 < 2</div> <!-- <p>no --> x<!-- open', ["1 < 2", "x"]),
        (
            '<p>a <span class="inline-ad">b <span>c</span> d</span>e<img hidden> f',
            ["a e f"],
        ),
        (
            '<p>a<span style="display: none">b<p>c <span class="lead">d</span>',
            ["a", "c d"],
        ),
        (
            '<div><ins class="ads"><div>a</div>b</ins>c<span class="ad"/> d</div>',
            ["c d"],
        ),
        ("<svg/>a<script>if (a<b) '</p>'", ["a"]),
    ],
)
def test_parses_html_like_a_browser(page, texts):
    assert [block.text for block in extract_text_blocks(page)] == texts


def test_removes_boilerplate_from_unseen_pages(spark, classifier):
    cases = [
        make_page_and_text(layout, seed)
        for layout in [*LAYOUTS, NON_SEMANTIC_LAYOUT]
        for seed in (50, 51)
    ]
    assert classifier != BlockClassifier()
    assert collect_extracted_texts(spark, classifier, [page for page, _ in cases]) == [
        text for _, text in cases
    ]


def test_keeps_article_and_drops_comments_despite_misleading_names(spark, classifier):
    cases = [
        make_page_and_text(layout, seed)
        for seed, layout in enumerate(MISLEADING_LAYOUTS)
    ]
    for heading in ("Related work", "Social history"):
        section = f'<section id="{heading.replace(" ", "-")}"><h2>{heading}</h2><p>Short.</section>'
        page, text = make_page_and_text(f"<article>{BODY}{section}</article>", 1)
        cases.append((page, f"{text}\n{heading}\nShort."))
    assert collect_extracted_texts(spark, classifier, [page for page, _ in cases]) == [
        text for _, text in cases
    ]


def test_smoothing_keeps_low_scoring_block_between_content_blocks(spark):
    page = f'<div><p>{prose(1)}<p><a href="/">see this</a><p>{prose(2)}</div>'
    assert "see this" in collect_extracted_texts(spark, BlockClassifier(), [page])[0]
    assert (
        "see this"
        not in collect_extracted_texts(spark, BlockClassifier(), [page], smoothness=0)[
            0
        ]
    )


def test_handles_edge_case_rows(spark, classifier):
    deeply_nested_page = "<article>" + "<div>Deep down." * 20_000
    pages = [
        *BLANK_TEXTS,
        "<nav>Home</nav>",
        *["<main>Twice</main>"] * 2,
        deeply_nested_page,
    ]
    expected = [""] * 4 + ["Twice"] * 2 + ["\n".join(["Deep down."] * 20_000)]
    assert collect_extracted_texts(spark, classifier, pages) == expected
    assert collect_extracted_texts(spark, classifier, []) == []
    assert fit_block_classifier(make_pages_df(spark, [])) == BlockClassifier()
