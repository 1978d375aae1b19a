"""Tests for HTML leaf block parsing and CRF main text extraction on synthetic pages."""

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from fleetlens.llm.html_blocks import extract_leaf_blocks
from fleetlens.llm.html_extraction import (
    block_features,
    extract_main_text,
    train_extractor,
)
from tests.llm.corpus import collect_by_id, make_df, get_physical_plan, generate_text

LABELLED_SCHEMA = "html string, main_blocks array<string>"
PAGES_SCHEMA = "page_id long, html string"
HTML_FRAGMENTS = (
    "< > </ <p> <li> <a </a> </b> <b> <![ <!-- &# 9 x ' = <svg> <td> <script>".split()
)


def labelled_page(seed: int) -> tuple[str, list[str]]:
    rng = random.Random(seed)

    def make_sentence(max_words: int) -> str:
        return generate_text(rng.randint(2, max_words), rng.getrandbits(32)) + "."

    main_blocks = [
        make_sentence(8),
        *(make_sentence(60) for _ in range(rng.randint(1, 5))),
    ]
    body = [f"<p>{paragraph}" for paragraph in main_blocks[1:]]
    body.insert(
        rng.randrange(len(body)), f"<div class='ad-slot'>{make_sentence(20)}</div>"
    )
    start_tag, end_tag = rng.choice(
        [("<article>", "</article>"), ("<div id=story>", "</div>")]
    )
    return (
        f"<nav><li><a href=/>{make_sentence(3)}</a></nav>{start_tag}<h1>{main_blocks[0]}</h1>{''.join(body)}{end_tag}"
        f"<section class=readerComments><p>{make_sentence(60)}</p></section><footer>{make_sentence(9)}</footer>",
        main_blocks,
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [*map(labelled_page, range(80)), (None, []), ("<p>x", None), ("", [])]
    return train_extractor(make_df(spark, rows, LABELLED_SCHEMA), max_pages=60)


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        (
            "<title>t</title><style>p{}</style><script>x='</p>'</script><!-- c -->a",
            ["a"],
        ),
        ("<p>a<b>b</b> <i>c<br>d\n\t e&nbsp;f<p>g", ["ab c d e f", "g"]),
        ("<p>&amp;lt; &#233;&#xE9;&eacute; &bogus; 1 < 2", ["&lt; ééé &bogus; 1 < 2"]),
        ("<div>a<div>b</div>c</div></div></p>d", ["a", "b", "c", "d"]),
        (
            "<p hidden>a<p>b<span style='display: none'>c</span><button>d</button>",
            ["b"],
        ),
        ("<table><tr><td>a<td>b<tr><td>c</table>", ["a", "b", "c"]),
        ("<div>" * 20_000 + "deep", ["deep"]),
    ],
    ids=["no prose", "inline", "references", "nested", "hidden", "table", "deep"],
)
def test_leaf_blocks(html, texts):
    assert [block.text for block in extract_leaf_blocks(html)] == texts


def test_tracks_block_ancestry_with_missing_end_tags():
    html = "<article><ul><li class=share><a>one</a><li><b>two</ul><p><b>three</article>four"
    actual = [
        (b.ancestry.tag, b.ancestry.roles, b.link_share)
        for b in extract_leaf_blocks(html)
    ]
    assert actual == [
        ("li", ("article", "related"), 1),
        ("li", ("article",), 0),
        ("p", ("article",), 0),
        ("body", (), 0),
    ]


@pytest.mark.parametrize(
    ("html", "role_of_last"),
    [
        (
            "<div class=right-sidebar><h1>a</h1><p>long text<div class=sidebar>b</div>",
            "sidebar",
        ),
        (
            "<article class=comments-open><h1>a</h1><p>text</article><p id=comments>b",
            "comments",
        ),
        (
            "<article><h1>a</h1><p>text</p><article>a longer text</article></article>",
            "related",
        ),
        ("<main><h1>a</h1><p>long text</main><article>b</article>", "related"),
        ("<main><h1>a</h1><p>lead</p><article>the longer body</article></main>", None),
        (
            "<div class=margin-top><h2>a</h2><p>text</div><cookie-notice>b</cookie-notice>",
            "notice",
        ),
        (
            "<h1>a</h1><p aria-label='How to share'>text<p aria-label=Comments>b",
            "comments",
        ),
        ("<h1>a</h1><p itemprop=articleBody>text<p itemprop=comment>b", "comments"),
    ],
    ids=[
        "wrapper",
        "state",
        "nested",
        "teaser",
        "body",
        "custom",
        "label",
        "microdata",
    ],
)
def test_role_features_apply_to_boilerplate_but_not_main_content(html, role_of_last):
    features = block_features(extract_leaf_blocks(html))
    roles = [[name for name in names if name.startswith("role=")] for names in features]
    assert roles == [[], [], [f"role={role_of_last}"] if role_of_last else []]


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_parses_without_empty_blocks(fragments):
    assert all(block.text for block in extract_leaf_blocks("".join(fragments)))


def test_extracts_main_text_from_held_out_pages(spark, model):
    held_out = {seed: labelled_page(seed) for seed in range(1000, 1050)}
    pages_df = make_df(
        spark, [(seed, html) for seed, (html, _) in held_out.items()], PAGES_SCHEMA
    )
    extracted_df = extract_main_text(pages_df, model)
    assert "Exchange" not in get_physical_plan(extracted_df)
    assert collect_by_id(extracted_df, "text") == {
        n: " ".join(main_blocks) for n, (_, main_blocks) in held_out.items()
    }


def test_edge_case_pages_and_empty_tables(spark, model):
    line = generate_text(20, 0) + "."
    rows = [(1, None), (2, ""), (2, ""), (None, "<article>" + f"<p>{line}" * 10_000)]
    pages_df = make_df(spark, rows, PAGES_SCHEMA).selectExpr(
        "*", "7 AS text", "7 AS _result"
    )
    actual = sorted(
        (row.text, row["_result"])
        for row in extract_main_text(pages_df, model).collect()
    )
    assert actual == [("", 7)] * 3 + [(" ".join([line] * 10_000), 7)]
    assert extract_main_text(make_df(spark, [], PAGES_SCHEMA), model).collect() == []
    untrained_model = train_extractor(make_df(spark, [], LABELLED_SCHEMA))
    assert {
        row.text for row in extract_main_text(pages_df, untrained_model).collect()
    } == {""}
