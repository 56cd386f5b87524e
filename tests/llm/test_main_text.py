"""Tests for the minimum cut against brute-force search, and for main text extraction from synthetic pages."""

from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stackquarry.llm.main_text import (
    PRIOR_WEIGHTS,
    extract_main_text,
    fit_block_weights,
    main_text,
)
from stackquarry.llm.min_cut import source_side

FIRST_PARAGRAPH = (
    "The river rose through the night and by morning it had covered the lower fields."
)
SECOND_PARAGRAPH = (
    "Farmers moved their animals uphill, and the school stayed closed until Monday."
)
BODY = f"<p>{FIRST_PARAGRAPH}</p><p>Ok</p><p>{SECOND_PARAGRAPH}</p>"
TEXT = f"{FIRST_PARAGRAPH}\nOk\n{SECOND_PARAGRAPH}"
NAV_LINKS_HTML = '<ul><li><a href="/">Home</a><li><a href="/b">Latest news</a></ul>'
SIDEBAR_AND_COMMENTS_HTML = (
    f"<div class='sidebar'>{BODY}</div><div id='comments'>{BODY * 3}</div>"
)
MAP_LINK_HTML = "<p><a href='/m'>The map</a></p>"
CONTEXT_DEPENDENT_CASES = {
    **{
        f"<{start_tag}><p>{FIRST_PARAGRAPH}</p>{MAP_LINK_HTML}<p>{SECOND_PARAGRAPH}</p>": f"{FIRST_PARAGRAPH}\nThe map\n{SECOND_PARAGRAPH}"
        for start_tag in (
            "article",
            "main",
            "div",
            "div class='entry-content'",
            "table><tr><td",
        )
    },
    f"<main>{BODY}<ul><li><a href='/1'>Earlier</a><li>Page 2<li><a href='/3'>Later</a></ul></main>": TEXT,
    f"<div class='a'>{BODY * 4}</div><div class='b'>{MAP_LINK_HTML}<p>{FIRST_PARAGRAPH * 6}</p>{MAP_LINK_HTML}</div>": "\n".join(
        [TEXT] * 4
    ),
}
EXTRACTION_CASES = {
    f"<html><head><title>T</title><script>var a='</p>x'</script><style>p{{}}</style></head><body><header>Site</header>"
    f"<nav>{NAV_LINKS_HTML}</nav><div class='ad'>{SECOND_PARAGRAPH}</div><article><header><h1>Flood</h1></header>{BODY}</article>"
    f"<aside><article><p>{FIRST_PARAGRAPH}</p></article></aside><footer>{FIRST_PARAGRAPH}</footer>": f"Flood\n{TEXT}",
    f"<article><p>{FIRST_PARAGRAPH}</p><div class='inline-ad'>{SECOND_PARAGRAPH}</div><p>Ok<form><label>Mail</label></form><p>{SECOND_PARAGRAPH}"
    f"<section id='userComments'>{BODY * 5}</section></article>": TEXT,
    f"<div>{NAV_LINKS_HTML}</div><div><div><h2>Flood</h2>{BODY}</div></div>"
    "<div>© Site <a href='/i'>Imprint</a></div>": f"Flood\n{TEXT}",
    f"<form><div class='has-sidebar'><main><h1>Flood</h1>{BODY}</main>"
    f"<div class='sidebar'>{FIRST_PARAGRAPH}</div>": f"Flood\n{TEXT}",
    f"<table><tr><td>{NAV_LINKS_HTML}<td>{BODY}<tr><td>Contact</table>": TEXT,
    f"<article><h1>A</h1><p><b>B<br><p>C</p></article><div><p>{FIRST_PARAGRAPH}</p></div>": "A\nB\nC",
    "<article><p> a&amp;b&#33;&nbsp;\n<i>c</i>d<br>e &lt;p&gt; "
    "<!-- no --><span hidden>no</span><![x]></article>": "a&b! cd e <p>",
    f"<article></article><div class='cookie-notice'>{FIRST_PARAGRAPH}</div>": "",
    f"<h1 class='post-title'>Flood</h1><div class='post-content'>{BODY}</div>{SIDEBAR_AND_COMMENTS_HTML}": f"Flood\n{TEXT}",
    f"<div class='entry-header'><h1>Flood</h1></div><div class='entry-content'>{BODY}</div>{SIDEBAR_AND_COMMENTS_HTML}": f"Flood\n{TEXT}",
    f"<main>{BODY.replace('<p>', '<p class=story-text>')}</main>{SIDEBAR_AND_COMMENTS_HTML}": TEXT,
    f"<h1>Flood</h1><div class='article-body'>{BODY}</div><div class='ad'>{FIRST_PARAGRAPH}</div>"
    f"<div class='article-body'>{BODY}</div>{SIDEBAR_AND_COMMENTS_HTML}": f"Flood\n{TEXT}\n{TEXT}",
    f"<main><h1>Flood</h1><section>{BODY}</section><section>{BODY}</section></main>{SIDEBAR_AND_COMMENTS_HTML}": f"Flood\n{TEXT}\n{TEXT}",
    f"<article>{BODY}<section id='related-work'>{BODY}</section><h2 id='search-and-rescue'>Rescue</h2>"
    f"<section id='related-posts'>{BODY}</section></article>{SIDEBAR_AND_COMMENTS_HTML}": f"{TEXT}\n{TEXT}\nRescue",
    f"<h1>Site</h1><div class='post category-social'>{BODY}</div>{SIDEBAR_AND_COMMENTS_HTML}": TEXT,
    f"<h1>Flood</h1><div class='row'><div class='c'>{BODY}</div></div><div class='row'><div class='c'><p>{FIRST_PARAGRAPH}</p>"
    f"<ul><li>Eggs<li>Milk</ul></div></div><div>Contact us</div>": f"Flood\n{TEXT}\n{FIRST_PARAGRAPH}\nEggs\nMilk",
    **CONTEXT_DEPENDENT_CASES,
    "<div>" * 5000 + FIRST_PARAGRAPH + "</span>" * 5000: FIRST_PARAGRAPH,
    "<article>" + BODY * 3000: "\n".join([TEXT] * 3000),
    FIRST_PARAGRAPH + "<a " * 50_000: FIRST_PARAGRAPH,
    FIRST_PARAGRAPH + "<!-- a" * 50_000: FIRST_PARAGRAPH,
    FIRST_PARAGRAPH: FIRST_PARAGRAPH,
    "": "",
}
TAGS = "p a li td tr h1 article nav html body script title svg button br hr".split()
BROKEN_MARKUP = [f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")]
BROKEN_MARKUP += [
    "<",
    "<!",
    "<![",
    "<!--",
    "<?",
    "<a href",
    "<p class>",
    "&#",
    "&#xd800;",
    "&#" + "9" * 5000,
    FIRST_PARAGRAPH,
]


def best_labelling(preferences, edges) -> set[int]:
    edges, nodes = list(edges), range(len(preferences))

    def objective(selected: set[int]) -> int:
        return sum(preferences[node] for node in selected) - sum(
            w for a, b, w in edges if (a in selected) != (b in selected)
        )

    return max(
        (
            set(selected)
            for size in range(len(nodes) + 1)
            for selected in combinations(nodes, size)
        ),
        key=objective,
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.integers(-9, 9), min_size=7, max_size=7),
    st.lists(
        st.tuples(st.integers(0, 6), st.integers(0, 6), st.integers(0, 6)), max_size=14
    ),
)
def test_min_cut_matches_brute_force_labelling(preferences, edges):
    assert source_side(preferences, edges) == best_labelling(preferences, edges)


@pytest.mark.parametrize("html", EXTRACTION_CASES, ids=range(len(EXTRACTION_CASES)))
def test_extracts_only_article_text(html):
    assert main_text(html, list(PRIOR_WEIGHTS.values())) == EXTRACTION_CASES[html]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(BROKEN_MARKUP) | st.text(max_size=3)).map("".join))
def test_malformed_html_yields_whitespace_normalized_blocks(html):
    blocks = main_text(html, list(PRIOR_WEIGHTS.values())).split("\n")
    assert all(block == " ".join(block.split()) for block in blocks)


def test_keeps_ambiguous_block_between_content_blocks():
    ambiguous_block = "<p>See the <a href='/m'>map</a></p>"
    weights = list(PRIOR_WEIGHTS.values())
    assert main_text(f"<main>{ambiguous_block}</main>", weights) == ""
    assert (
        main_text(
            f"<main><p>{FIRST_PARAGRAPH}</p>{ambiguous_block}<p>{SECOND_PARAGRAPH}</p></main>",
            weights,
        )
        == f"{FIRST_PARAGRAPH}\nSee the map\n{SECOND_PARAGRAPH}"
    )


@pytest.mark.parametrize(
    "html", CONTEXT_DEPENDENT_CASES, ids=range(len(CONTEXT_DEPENDENT_CASES))
)
def test_context_dependent_pages_require_smoothness_edges(html, monkeypatch):
    monkeypatch.setattr(
        "stackquarry.llm.main_text._smoothness_edges", lambda blocks: ()
    )
    assert main_text(html, list(PRIOR_WEIGHTS.values())) != EXTRACTION_CASES[html]


@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.sampled_from(
            [
                FIRST_PARAGRAPH,
                "<p>Ok",
                MAP_LINK_HTML,
                "<li>Page",
                "<h1>A",
                "<div>",
                "</div>",
                "<nav>",
            ]
        ),
        max_size=9,
    )
)
def test_extraction_matches_brute_force_labelling(fragments):
    weights = list(PRIOR_WEIGHTS.values())
    actual = main_text("".join(fragments), weights)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("stackquarry.llm.main_text.source_side", best_labelling)
        assert actual == main_text("".join(fragments), weights)


def test_fitted_weights_handle_edge_case_rows_and_column_name_collisions(spark):
    html_pages = [*EXTRACTION_CASES, FIRST_PARAGRAPH, None]
    pages_df = spark.createDataFrame(
        [(None, html, 1) for html in html_pages],
        "page_id bigint, html string, text int",
    )
    weights = fit_block_weights(pages_df)
    assert weights != tuple(PRIOR_WEIGHTS.values())
    assert [row.text for row in extract_main_text(pages_df, weights).collect()] == [
        *EXTRACTION_CASES.values(),
        FIRST_PARAGRAPH,
        "",
    ]


def test_handles_empty_input(spark):
    pages_df = spark.createDataFrame([], "html string")
    assert fit_block_weights(pages_df) == tuple(PRIOR_WEIGHTS.values())
    assert extract_main_text(pages_df).collect() == []
