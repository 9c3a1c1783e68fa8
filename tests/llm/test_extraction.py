"""Tests for main-content extraction. All pages, adverts and reader comments are synthetic."""

import html
import random
import re

import pytest

from tests.llm.corpus import (
    random_prose,
    sample_corpus,
    sample_database,
    with_conflicting_columns,
)
from tests.support import row_multiset, create_df
from tillhouse.llm import queries
from tillhouse.llm.extraction import (
    WORD,
    Weights,
    best_region,
    fit_weights,
    main_text,
    maximum_subsequence,
    label_from_markup,
)
from tillhouse.llm.markup import parse_page

PAGE_SCHEMA = "page_id long, url string, html string"


def extract_blocks(markup: str, weights: Weights | None = None) -> list[str]:
    page = parse_page(markup)
    return [page.blocks[index].text for index in best_region(page, weights or {})]


def generate_page(rng: random.Random, container: str) -> tuple[str, str]:
    """Return the HTML and main text of a random page with non-semantic class names."""
    blocks = [
        random_prose(rng, 4),
        *(random_prose(rng, rng.randint(15, 70)) for _ in range(4)),
        "End.",
    ]
    menu = "".join(f'<li><a href="/{n}">{random_prose(rng, 2)}</a>' for n in range(6))
    replies = "".join(
        f"<div><span>{random_prose(rng, 1)}</span><div>{random_prose(rng, 12)}</div></div>"
        for _ in range(4)
    )
    body = f"<h1>{blocks[0]}</h1>" + "".join(f"<p>{block}</p>" for block in blocks[1:])
    markup = (
        f"<body><div class=a1>{random_prose(rng, 10)}</div><ul>{menu}</ul><{container}>{body}"
        f"</{container}><div class=a2>{replies}</div><div>{random_prose(rng, 8)}</div>"
    )
    return markup, "\n\n".join(blocks)


def test_maximum_subsequence_matches_brute_force():
    rng = random.Random(1)
    for _ in range(300):
        scores = [
            (-rng.randrange(6), rng.randint(-4, 6)) for _ in range(rng.randrange(9))
        ]

        def score_region(region: range) -> int:
            return sum(scores[n][1] for n in region) + sum(
                scores[n][0] for n in region[1:]
            )

        regions = [
            range(start, end)
            for end in range(len(scores) + 1)
            for start in range(end + 1)
        ]
        assert score_region(maximum_subsequence(scores)) == max(
            map(score_region, regions)
        )


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        ("<p> a\n\t b&amp;c &#233;&#x41; &lt;p&gt; 1 < 2 </p>", ["a b&c éA <p> 1 < 2"]),
        (
            "<main><P>un<b>closed<br>line<p>next<br> <br>last",
            ["unclosed line", "next", "last"],
        ),
        (
            '<title>t</title><script>s="</p><p>x"</script><style>p{}</style><!-- <p>c -->ok',
            ["ok"],
        ),
        (
            '<p title="a > b">text</p><p hidden>no</p><p style="display: none">no</p>',
            ["text"],
        ),
        (
            "<article><ul><li>one<li>two</ul><table><tr><td>3<td>4</table>",
            ["one", "two", "3", "4"],
        ),
        ("<nav>menu</nav><footer>legal</footer><form>Sign up<input></form>", []),
        (
            "<form>Search<article><p>inside a form</p></article></form>",
            ["inside a form"],
        ),
        (
            '<div class="has-sidebar"><p>stays</p><div id="sideBar">goes</div></div>',
            ["stays"],
        ),
        ("<p>cut off <a href='x", ["cut off"]),
        ("<!--><p>kept<!-- c --!> too<!-- c -->", ["kept too"]),
        ("<svg><title>icon</svg><p>text", ["text"]),
        ('<script src=/a/>var x;</script><script src="b"/><p>text', ["text"]),
        ("<main><ul><li class=ad><div>Buy<li>one<ol><li>two</ol></ul>", ["one", "two"]),
        ("<main><table><tr><td class=ad><div>Buy<tr><td>cell</table>", ["cell"]),
        ('<main><a class="ad"><div>Buy</a></div><p>text', ["text"]),
    ],
)
def test_extracts_expected_blocks(markup, blocks):
    assert extract_blocks(markup) == blocks


def test_decodes_character_references_of_any_length():
    assert extract_blocks(f"<p>&#{'0' * 5_000}65; &#{'9' * 5_000}; &#0;") == [
        "A \ufffd \ufffd"
    ]


@pytest.mark.parametrize(
    "wrapper",
    [
        '<div class="content-sidebar-wrap"><article>',
        '<article class="post comments-open">',
        '<div class="fixed-header"><div class="nav-left">',
        "<form><div>",
    ],
)
def test_extracts_article_inside_boilerplate_like_wrapper(wrapper):
    title = "A title of several words"
    body = random_prose(random.Random(3), 80)
    markup = (
        f"<header><h1>Site</h1></header>{wrapper}<h1>{title}</h1><p>{body}</p>"
        f'<div id="comments">{body}</div><div class="sidebar">{body}</div>'
    )
    assert extract_blocks(markup) == [title, body]


def test_excludes_boilerplate_with_heading_when_article_is_short_or_missing():
    comments = f'<div id="comments"><h1>Comments</h1><p>{"A long comment. " * 90}</div>'
    assert extract_blocks(f"<main><h1>Title</h1><p>Short.</p>{comments}") == [
        "Title",
        "Short.",
    ]
    assert extract_blocks('<div class="masthead"><h1>Site</h1><p>Our motto</div>') == []
    assert (
        extract_blocks(f'<aside><h1>Also</h1><p>{"A long aside. " * 90}</aside>') == []
    )


@pytest.mark.parametrize(("sentences", "outweighs_its_tags"), [(1, False), (90, True)])
def test_removes_nested_boilerplate_and_keeps_short_boundary_blocks(
    sentences, outweighs_its_tags
):
    trailing = " ".join(["Unnamed trailing text."] * sentences)
    markup = f"""
        <header><h1>Site</h1></header><div class="cookie-notice">{"We use cookies. " * 40}</div>
        <main><article><header><h1>Title</h1><span>By someone</span></header>
          <p>First <a href="/x">linked</a> part.</p><div class="ad-slot"><p>Buy!</p></div>
          <ul><li><a href="/1">Read also</a></ul><aside>Aside</aside><p>Bye.</p>
          <section id="comments"><article><p>{"A long comment. " * 90}</p></article></section>
        </article><div>{trailing}</div></main>"""
    article = ["Title", "First linked part.", "Bye."]
    assert extract_blocks(markup) == (
        [*article, trailing] if outweighs_its_tags else article
    )


@pytest.mark.parametrize(
    ("first", "later", "parts"),
    [
        ("div class=post-intro", "div class=post-body", 1),
        ("div class=post-intro", "div", 1),
        ("article", "article", 2),
        ("article", "section", 2),
        ("div class=entry", "div class=entry", 8),
    ],
)
def test_extracts_full_article_across_sibling_containers(first, later, parts):
    rng = random.Random(5)

    def generate_split_page() -> tuple[str, str]:
        texts = [random_prose(rng, 2_000 // parts) for _ in range(parts)]
        intro = f"<{first}><h1>T</h1><p>By X</p></{first.split()[0]}>"
        body = "".join(f"<{later}><p>{text}</p></{later.split()[0]}>" for text in texts)
        menu = "<li><a href=/>Home</a></li>" * 6
        markup = f"<main>{intro}{body}</main><ul>{menu}</ul><div>Small print</div>"
        return markup, "\n\n".join(["T", "By X", *texts])

    held_out = [generate_split_page() for _ in range(10)]
    for examples in (
        [],
        [generate_page(rng, "article")] * 20,
        [generate_split_page()] * 20,
    ):
        pages_df = create_df(
            PAGE_SCHEMA, *((n, "", markup) for n, (markup, _) in enumerate(examples))
        )
        weights = fit_weights(label_from_markup(pages_df)) if examples else {}
        for markup, expected in held_out:
            assert "\n\n".join(extract_blocks(markup, weights)) == expected


def test_region_scores_can_override_semantic_tags():
    body = random_prose(random.Random(6), 200)
    menu = "<li><a href=/>Home</a></li>" * 20
    assert extract_blocks(
        f"<article><h1>Teaser</h1><p>More</article><ul>{menu}</ul>{body}"
    ) == [body]
    assert extract_blocks(
        f"<main><p>{body}</p><ul>{menu}</ul><p>Small print</main>"
    ) == [body]


def test_large_widget_does_not_split_article():
    rng = random.Random(7)
    widget = "<div><a href=/><img></a></div>" * 200
    paragraphs = [random_prose(rng, 40), random_prose(rng, 60)]
    assert (
        extract_blocks(
            f"<article><p>{paragraphs[0]}<aside>{widget}</aside><p>{paragraphs[1]}"
        )
        == paragraphs
    )


@pytest.mark.parametrize(
    "piece",
    [
        "<div>",
        "</p>",
        "<b><p>",
        "<a href='",
        "<",
        "<!--",
        '<p a="',
        "&",
        "<h1>",
        "<ul><li>",
    ],
)
def test_parses_long_malformed_markup_in_single_pass(piece):
    assert parse_page("<p>start</p>" + piece * 50_000).blocks[0].text == "start"


@pytest.mark.parametrize("labels", ["by hand", "by markup"])
def test_trained_weights_extract_held_out_articles_without_semantic_tags(labels):
    rng = random.Random(2)
    if labels == "by hand":
        examples = [generate_page(rng, "div") for _ in range(100)]
        labelled_df = create_df(
            "html string, main_text string", *examples, (None, "x"), ("<p>x", None)
        )
    else:
        pages = [(n, "", generate_page(rng, "article")[0]) for n in range(100)]
        labelled_df = label_from_markup(create_df(PAGE_SCHEMA, *pages))
    weights = fit_weights(labelled_df)
    assert all((weight > 0) == (token == WORD) for token, weight in weights.items())

    held_out_df = create_df(
        "html string, wanted string", *(generate_page(rng, "div") for _ in range(50))
    )
    trained_matches_df, untrained_matches_df = (
        held_out_df.filter(main_text(w) == held_out_df.wanted) for w in (weights, {})
    )
    assert trained_matches_df.count() >= 48 > untrained_matches_df.count()


def test_handles_null_empty_long_and_duplicate_pages():
    long_html = "<article>" + "<p>some words</p>" * 30_000
    rows = [
        (1, None, None),
        (2, "", ""),
        (None, "u", long_html),
        (3, "u", "x"),
        (3, "u", "x"),
    ]
    pages_df = with_conflicting_columns(create_df(PAGE_SCHEMA, *rows))
    extracted_df = pages_df.select(
        "page_id", main_text(fit_weights(label_from_markup(pages_df)))
    )
    long_text = "\n\n".join(["some words"] * 30_000)
    assert row_multiset(extracted_df) == row_multiset(
        [(1, ""), (2, ""), (None, long_text), (3, "x"), (3, "x")]
    )
    assert fit_weights(label_from_markup(create_df(PAGE_SCHEMA))) == {}


def test_extracts_articles_from_sample_pages(spark):
    expected = []
    for page_id, url, markup in sample_database().sql("FROM pages").fetchall():
        parts = re.split(
            "<[^>]*>", markup.partition("<article>")[2].partition("</article>")[0]
        )
        text = "\n\n".join(
            filter(None, (" ".join(html.unescape(p).split()) for p in parts))
        )
        expected.append((page_id, url, text, len(text)))
    assert row_multiset(
        queries.page_main_texts(spark, sample_corpus())
    ) == row_multiset(expected)
