"""Tests for main-text extraction on synthetic sites with known article text."""

import random

import pytest

from newsloom.llm.html_extraction import extract_main_text
from newsloom.llm.html_page import Page
from tests.llm.corpus import (
    PAGES_SCHEMA,
    create_df_with_conflicting_columns,
    generate_prose,
)
from tests.support import assert_same_rows, create_df, collect_sorted_rows

NON_SEMANTIC_TEMPLATE = "<div><div>Daily Example</div><div data-page='{0}'>We use biscuits.</div></div>{1}<p>Imprint</p>"
SEMANTIC_TEMPLATE = "<nav>Menu {0}</nav><article>{1}<div>Tell your friends!</div></article><footer>Page {0}</footer>"


def test_removes_subtrees_only_when_repeated_across_pages_of_a_host(spark):
    rng, pages, expected = random.Random(10), [], []

    def add_page(
        url: str | None, html: str | None, text: str, page_id: int | None = 0
    ) -> None:
        page_id = len(pages) if page_id == 0 else page_id
        pages.append((page_id, url, html))
        expected.append((page_id, url, text))

    def generate_article(n_words: int = 40) -> str:
        return " ".join(generate_prose(rng, n_words).split())

    for n in range(12):
        text, common_quote = generate_article(), " A line that many quote." * (n < 5)
        body = f"<p>{text}</p><p>{common_quote}</p>"
        add_page(
            f"https://{'One' if n % 2 else 'one'}.example:8{n}/x",
            NON_SEMANTIC_TEMPLATE.format(n, body),
            text + common_quote,
        )
        add_page(
            f"http://two.example/{n}",
            SEMANTIC_TEMPLATE.format(n, body),
            text + common_quote,
        )
    for url in ("https://lonely.example/", None, None, None, "no address"):
        text = generate_article()
        add_page(
            url,
            NON_SEMANTIC_TEMPLATE.format(0, text),
            f"Daily Example We use biscuits. {text} Imprint",
        )
    duplicate_text = generate_article()
    long_text = generate_article(100_000)
    for n in range(9):
        add_page(
            f"https://copies.example/{n}",
            f"<div>{duplicate_text}</div>",
            duplicate_text,
            page_id=500,
        )
        add_page(
            f"https://edits.example/{n}",
            f"<article><p>{duplicate_text}</p><p>v{n}</p></article>",
            f"{duplicate_text} v{n}",
        )
    add_page(
        "https://one.example/long",
        NON_SEMANTIC_TEMPLATE.format(0, f"<p>{long_text}"),
        long_text,
        page_id=None,
    )
    add_page("https://one.example/bare", NON_SEMANTIC_TEMPLATE.format(0, ""), "")
    add_page("https://one.example/null", None, "")

    assert_same_rows(
        collect_sorted_rows(
            extract_main_text(
                create_df_with_conflicting_columns(spark, PAGES_SCHEMA, pages)
            )
        ),
        expected,
    )


def assert_extracted_texts_for_host(spark, cases: list[tuple[str, str]]) -> None:
    pages = [(n, f"https://hot.example/{n}", html) for n, (html, _) in enumerate(cases)]
    texts = (
        extract_main_text(create_df(spark, PAGES_SCHEMA, pages))
        .select("page_id", "text")
        .collect()
    )
    assert sorted(map(tuple, texts)) == [(n, text) for n, (_, text) in enumerate(cases)]


def test_removes_all_templates_of_a_hot_host_and_preserves_article_text(spark):
    rng, cases = random.Random(16), []
    templates = (
        "<div>We use biscuits.</div>{}<p>Imprint</p>",
        "<div><div>Sports</div><div>Biscuits are in use.</div></div>{}",
        "{}<span>Mind the biscuits.</span>",
    )
    for template, n_pages in zip(templates, (45, 45, 8)):
        for _ in range(n_pages):
            text = " ".join(generate_prose(rng, 40).split())
            name = "<b>Ann</b>" if len(cases) % 4 == 0 else "Ann"
            cases.append(
                (template.format(f"<p>{name} said {text}</p>"), f"Ann said {text}")
            )
        cases += [(template.format(""), ""), (template.format("<p>Hi</p>"), "Hi")]
    duplicate_text = " ".join(generate_prose(rng, 40).split())
    cases += [
        (
            templates[2].format(f"<p>{duplicate_text}</p><p>v{n}</p>"),
            f"{duplicate_text} v{n}",
        )
        for n in range(12)
    ]
    assert_extracted_texts_for_host(spark, cases)


def test_removes_in_article_promo_on_a_large_host_but_keeps_common_quotes(spark):
    cases = []
    for n in range(400):
        text = f"This is the whole story of day {n}."
        common_quote = " A line that many quote." * (n % 4 == 0)
        promo = "<div>Tell your friends!</div>" * (n % 100 < 89)
        cases.append(
            (
                f"<article><p>{text}</p><p>{common_quote}</p>{promo}</article>",
                text + common_quote,
            )
        )
    assert_extracted_texts_for_host(spark, cases)


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(create_df(spark, PAGES_SCHEMA, [])).collect() == []


@pytest.mark.parametrize(
    "html, text",
    [
        (
            "<title>T</title><style>p{}</style><script>x='</p>'</script><p>a<!-- no --></p>",
            "a",
        ),
        ("<p>a &amp; b&#33; &lt;i&gt;\n\t c&nbsp;d</p>", "a & b! <i> c d"),
        (
            "<h1>a</h1><p><b>un</b>bro<i>ken<br>b<p>c<ul><li>d<li>e</ul>f",
            "a unbroken b c d e f",
        ),
        ("<table><tr><td class=sidebar>no<td>a<tr><td>b</table>", "a b"),
        (
            "<header><h1>Site</h1></header><div class='top-ad'>no</div><aside>no</aside><p>a</p>",
            "a",
        ),
        (
            "<div>no</div><article><header><h1>a</h1>by no one</header>b<form>no</form></article>",
            "a b",
        ),
        (
            "<article>a</article><section id=comments><article>no</article></section>",
            "a",
        ),
        (
            "<div>no</div><main>a<div class='cookieNotice'>no</div><p hidden>no</p>b</main>",
            "a b",
        ),
        ("<body class=sidebar><div class='has-sidebar shadow reader'>a</div>", "a"),
        ("<form><h1>a</h1><p>all of the page</p></form>", "a all of the page"),
        (
            "<div><a>Home</a> | <a>World news</a></div><p>See <a>this</a> too</p>",
            "See this too",
        ),
        ("<article>a</p></div>b<![odd]>c <a href='cut", "a bc"),
        ("AT&T", "AT&T"),
        pytest.param("<div>" * 20_000 + "deep", "deep", id="deep"),
        pytest.param(
            f"a&#{'9' * 5000};", "a\N{REPLACEMENT CHARACTER}", id="overlong reference"
        ),
        ("", ""),
    ],
)
def test_parses_html_like_a_browser(html, text):
    assert Page(html).main_text(template=()) == text
