from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from credlens.llm import html_extraction as extraction
from credlens.llm.dom import DomForest
from credlens.llm.page_layouts import generate_synthetic_pages
from tests.llm.support import table

# All pages and text in this module are synthetic test data.
TITLE = "Harbour reopens after the storm"
FIRST_PARAGRAPH = (
    "The harbour opened again on Monday after crews spent a week clearing the channel."
)
SECOND_PARAGRAPH = (
    "Ferries will run on the winter timetable until the second pier has been inspected."
)
COMMENT = (
    "I have lived here for forty years and never seen anything like it, believe me. "
    * 6
)
MENU = "<ul><li><a href=/>Home</a><li><a href=/n>News</a><li><a href=/s>Sport</a></ul>"

LAYOUTS = {
    "semantic": f"""<header><h1>Coast Post</h1><nav>{MENU}</nav></header><main><article><header>
        <h1>{TITLE}</h1></header><p>{FIRST_PARAGRAPH}<div class="ad-slot">Cheap boots, today only</div>
        <p>{SECOND_PARAGRAPH}</p><footer>Filed under weather</footer></article><section id=comments>
        <article><p>{COMMENT}</p></article></section></main><aside><p>{COMMENT}</p></aside>""",
    "named": f"""<div class=cookieNotice>We use cookies to improve your visit.</div>
        <div class="page has-sidebar"><div id=nav>{MENU}</div><div class=post><h1>{TITLE}</h1>
        <div class=entry-content>{FIRST_PARAGRAPH}<br><br>{SECOND_PARAGRAPH}</div><div class=comment-list>
        <div class=comment-body><p>{COMMENT}</div></div></div><div class=sidebar>{MENU}</div></div>
        <form><label>Your address</label><input></form><div id=footer>All rights reserved</div>""",
    "anonymous": f"""<table><tr><td>{MENU}<td><div><h2>{TITLE}</h2><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</div>
        </table><div><a href=/a>About</a> | <a href=/c>Contact</a></div>""",
    "unnamed comments": f"""<div class=c7>{MENU}</div><div class=c2><h1>{TITLE}</h1><p>{FIRST_PARAGRAPH}
        <p>{SECOND_PARAGRAPH}</div><div class=c9><h3>Two replies</h3><div><b>Kim</b><p>{COMMENT}</div>
        <div><b>Sam</b><p>So true.</div></div><div class=c4>All rights reserved</div>""",
    "bare": f"<h1>{TITLE}</h1><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_handwritten_layouts(layout):
    (text,) = (
        extraction.default_extractor()
        .main_texts(pa.array([LAYOUTS[layout]]))
        .to_pylist()
    )
    assert text == f"{TITLE}\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"


def test_extraction_accuracy_on_held_out_pages():
    pages, expected = zip(*generate_synthetic_pages(300, seed=99))
    texts = extraction.default_extractor().main_texts(pa.array(pages)).to_pylist()
    assert (
        sum(set(a.split("\n")) == set(b.split("\n")) for a, b in zip(texts, expected))
        >= 285
    )


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        ("<p> a\n <b>b</b>c&nbsp;&amp;lt; &#233;&#x41; </p>", ["a bc &lt; éA"]),
        ("<p><b>a<br><p>b</b></div></p>c</p>d", ["a", "b", "c", "d"]),
        (
            '<title>t</title><script>"</p>"</script><style>p{}</style><!-- <p>x -->a',
            ["a"],
        ),
        (
            '<div hidden><p>x</div><span style="display: none">y</span>a<select><option>z</select>',
            ["a"],
        ),
        ("<![bogus]>a &#" + "9" * 5000 + "; 1 < 2", ["a � 1 < 2"]),
        ("<p>a" + "<a " * 50_000, ["a"]),
        ("<p>a" + "<!--" * 50_000, ["a"]),
    ],
    ids=[
        "references",
        "nesting",
        "scripts",
        "hidden",
        "bogus",
        "open tag",
        "open comment",
    ],
)
def test_parses_markup_into_normalized_text_blocks(markup, blocks):
    assert [text for text in DomForest([markup]).texts if text] == blocks


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(0, 99), st.integers(-9, 9)), min_size=1, max_size=8)
)
def test_select_content_nodes_finds_optimal_consistent_selection(nodes):
    parents = [choice % max(node, 1) for node, (choice, _) in enumerate(nodes)]
    margins = [margin for _, margin in nodes]
    children = [
        [c for c in range(1, len(nodes)) if parents[c] == node]
        for node in range(len(nodes))
    ]

    def score_selection(mask):
        selected = [node for node, is_selected in enumerate(mask) if is_selected]
        is_consistent = all(
            mask[parents[n]] and (not children[n] or any(mask[c] for c in children[n]))
            for n in selected
        )
        return sum(margins[node] for node in selected) if is_consistent else -999

    selection = extraction.select_content_nodes(
        parents, [not child_ids for child_ids in children], margins
    )
    assert score_selection(selection) == max(
        map(score_selection, product([False, True], repeat=len(nodes)))
    )


def test_with_main_text_preserves_rows_for_edge_case_pages(spark):
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{MENU}</nav>", ""),
        (FIRST_PARAGRAPH, FIRST_PARAGRAPH),
        (FIRST_PARAGRAPH, FIRST_PARAGRAPH),
    ]
    cases += [("<article>" + "<div>" * 5000 + f"<p>{FIRST_PARAGRAPH}", FIRST_PARAGRAPH)]
    cases += [
        (
            f"<nav>{MENU}</nav><article>" + f"<p>{FIRST_PARAGRAPH}" * 20_000,
            "\n".join([FIRST_PARAGRAPH] * 20_000),
        )
    ]
    pages = table(
        spark,
        [(None, html, "old") for html, _ in cases],
        "page_id long, html string, text string",
    )
    result = extraction.with_main_text(pages)
    assert result.columns == pages.columns
    assert [row.text for row in result.collect()] == [text for _, text in cases]
    assert extraction.with_main_text(pages.limit(0)).isEmpty()


def test_fit_extractor_learns_from_custom_labels(spark):
    schema = "html string, main_text string"
    rows = [
        (f"<article><p>story {n}</article><aside>note {n}</aside>", f"note {n}")
        for n in range(40)
    ]
    extractor = extraction.fit_extractor(
        table(spark, [*rows[1:], (None, "x")], schema), max_pages=30
    )
    assert extractor.main_texts(pa.array([rows[0][0]])).to_pylist() == ["note 0"]
    with pytest.raises(ValueError, match="no labelled pages"):
        extraction.fit_extractor(table(spark, [], schema))
