"""The sites and pages in these tests are synthetic."""

import html
import re
from functools import reduce

import pyarrow.parquet as pq
import pytest

from candlemill.llm.html_extraction import extract_main_text, infer_wrappers
from candlemill.llm.main_text import main_text
from candlemill.llm.page_tokens import parse_page
from candlemill.llm.queries import page_texts
from candlemill.llm.wrappers import Pattern
from candlemill.sources.tables import table_path
from tests.llm.support import collect_by_id, generate_text
from tests.support.spark import frame, collect_sorted_tuples

PAGES_SCHEMA = "page_id long, url string, html string"


def build_wrapper(*pages):
    return reduce(Pattern.absorb, [parse_page(page)[0] for page in pages])


def make_article(seed):
    return [
        f"Headline {seed}",
        *[generate_text(10 * seed + n, 30) for n in range(1 + seed % 3)],
    ]


def make_unmarked_page(seed):
    """Build a page with no semantic markup identifying the article."""
    headline, *paragraphs = make_article(seed)
    return f"""<div class=a><a href=/1>Home</a> <a href=/2>{generate_text(seed, 2)}</a></div>
        <div class="b post-{seed}"><h1>{headline}</h1><div class=c>Print this page</div>
        <p>{"<p>".join(paragraphs)}</div>{"<div class=d>Sale ends soon</div>" * (seed % 2)}
        <div class=e>{generate_text(99, 300)}</div>"""


@pytest.fixture(scope="module")
def site(spark):
    return frame(
        spark,
        [(n, f"https://example.org/{n}", make_unmarked_page(n)) for n in range(12)],
        PAGES_SCHEMA,
    )


def test_extracts_articles_from_sample_pages(spark, corpus):
    expected = []
    for page in (
        pq.read_table(table_path(corpus, "pages")).sort_by("page_id").to_pylist()
    ):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = [
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        ]
        text = "\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert collect_sorted_tuples(page_texts(spark, corpus)) == expected


@pytest.mark.parametrize(
    ("pages", "expression"),
    [
        (["<h1>a</h1><p>b", "<h1>c</h1><p>d<p>e"], "<h1>#text</h1>(<p>#text</p>)+"),
        (
            ["<h1>a</h1><p>b", "<h1>a</h1><h2>x</h2><p>b"],
            "<h1>#text</h1>(<h2>#text</h2>)?<p>#text</p>",
        ),
        (["<h1>a</h1><li>b<li>c", "<h1>a</h1>"], "<h1>#text</h1>(<li>#text</li>)*"),
        (
            ["<dt>a<dd>b", "<dt>a<dd>b<dt>c<dd>d<dt>e<dd>f"],
            "(<dt>#text</dt><dd>#text</dd>)+",
        ),
    ],
)
def test_mismatches_become_optional_or_repeated_groups(pages, expression):
    for wrapper in (build_wrapper(*pages), build_wrapper(*reversed(pages))):
        assert str(Pattern.from_json(wrapper.to_json())) == f"<html>{expression}</html>"


def test_unmarked_pages_require_wrapper_to_remove_template(site):
    expected = ["\n".join(make_article(n)) for n in range(12)]
    assert main_text(make_unmarked_page(0), None) != expected[0]
    assert collect_by_id(extract_main_text(site), "text", "page_id") == expected
    assert (
        collect_by_id(extract_main_text(site, broadcast_bytes=0), "text", "page_id")
        == expected
    )


def test_wrappers_do_not_depend_on_partitioning(site):
    assert collect_sorted_tuples(
        infer_wrappers(site.repartition(7))
    ) == collect_sorted_tuples(infer_wrappers(site.coalesce(1)))


def test_preserves_text_of_pages_exceeding_max_wrapper_size(site):
    texts = collect_by_id(
        extract_main_text(site, wrappers=infer_wrappers(site, max_size=3)),
        "text",
        "page_id",
    )
    for page_id, text in enumerate(texts):
        assert [
            block for block in text.split("\n") if block in make_article(page_id)
        ] == make_article(page_id)


def make_page_with_menu(seed, layout, items):
    """Build a page with a menu in which each item adds two nodes unique to ``layout``."""
    class_names = (
        f"{layout}-{n}".translate(str.maketrans("0123456789", "klmnopqrst"))
        for n in items
    )
    menu = "".join(f"<li class={name}><a href=/>Go</a>" for name in class_names)
    return f"<ul>{menu}</ul>{make_unmarked_page(seed)}"


@pytest.mark.parametrize(
    ("layouts", "items", "several"),
    [(1, 1_100, False), (1, 2_100, None), (12, 1_100, True), (12, 400, True)],
    ids=["alike", "oversized", "a-wrapper-each", "varied"],
)
def test_counts_and_matches_all_pages_with_large_templates(
    spark, layouts, items, several
):
    rows = [
        (
            n,
            f"https://example.org/{n}",
            make_page_with_menu(n, n % layouts, range(items)),
        )
        for n in range(12)
    ]
    rows += [
        (n, f"https://example.net/{n}", make_unmarked_page(n)) for n in range(12, 24)
    ]
    rows += [(24, "https://example.org/", None), (25, None, "<p>alone")]
    pages = frame(spark, rows, PAGES_SCHEMA)
    expected = [*("\n".join(make_article(n)) for n in range(24)), "", "alone"]
    assert collect_by_id(extract_main_text(pages), "text", "page_id") == expected

    wrappers = collect_sorted_tuples(infer_wrappers(pages), "host", "wrapper")
    large_wrappers = [
        Pattern.from_json(wrapper)
        for host, wrapper in wrappers
        if host == "example.org"
    ]
    assert {list(wrapper.leaves())[-1].slot.pages for wrapper in large_wrappers} == {12}
    assert several is None or several == (len(large_wrappers) > 1)


def test_matches_each_page_to_wrapper_for_its_layout(spark):
    def make_page(seed):
        return make_unmarked_page(seed).replace("class=e", f"class={'wxyz'[seed % 4]}")

    pages = frame(
        spark,
        [(n, f"https://example.org/{n}", make_page(n)) for n in range(12)],
        PAGES_SCHEMA,
    )
    wrappers = infer_wrappers(pages.repartition(7), max_size=3)
    assert collect_sorted_tuples(wrappers) == collect_sorted_tuples(
        infer_wrappers(pages.coalesce(1), max_size=3)
    )
    for threshold in (0, 1 << 20):
        texts = extract_main_text(pages, wrappers=wrappers, broadcast_bytes=threshold)
        assert collect_by_id(texts, "text", "page_id") == [
            "\n".join(make_article(n)) for n in range(12)
        ]


def test_duplicate_articles_are_not_treated_as_template():
    pages = [
        f"<div class=ad>{generate_text(n, 99)}</div><div><h1>Title</h1><p>The same story.</div>"
        for n in range(9)
    ]
    assert main_text(pages[0], build_wrapper(*pages)) == "Title\nThe same story."


def test_strips_boilerplate_and_markup_and_preserves_article():
    page = """<!DOCTYPE html><title>No</title><script>if (a<b) x="</p>no"</script><!-- <p>no -->
        <form id=all><header><h1>No</h1></header><nav><ul><li>No</ul></nav>
        <div class="cookie-notice">No</div><main><article class="tag-comments" title="a>b">
        <header><h1>Fish &amp;amp; chips</h1></header>
        <P>One  <b>bo</b>ld\n<a href=x>link</a>.<br>Two
        <aside>No</aside><div id=ad_1>No</div><p hidden>No</p><ul><li>1 < 2<li>&#x1F99C;&nbsp;x</ul>
        <svg/><form><p>No</form><section class=comments><article><p>No</article></section></article>
        </main><footer>No</footer></form>"""
    assert main_text(page, None) == "Fish &amp; chips\nOne bold link.\nTwo\n1 < 2\n🦜 x"


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("plain text", "plain text"),
        ("<nav>menu</nav>", ""),
        ("</div></p>kept<p>cut off <a href='", "kept\ncut off"),
        ("<div>" * 5000 + "deep", "deep"),
        ("x" + "<a " * 200_000, "x"),
        ("<p>&#" + "9" * 5000 + ";", "\ufffd"),
        ("<p>line" * 50_000, "\n".join(["line"] * 50_000)),
    ],
    ids=["plain", "menu", "broken", "deep", "unclosed", "reference", "long"],
)
def test_handles_edge_case_markup(page, text):
    assert main_text(page, Pattern.from_json(build_wrapper(page).to_json())) == text


def test_pages_without_html_or_url(spark):
    rows = [
        (0, "http://a.org/", None),
        (1, "http://a.org/", ""),
        (2, None, "<p>é"),
        (3, None, None),
    ]
    result = extract_main_text(frame(spark, rows, PAGES_SCHEMA))
    assert collect_sorted_tuples(result, "page_id", "text", "n_chars") == [
        (0, "", 0),
        (1, "", 0),
        (2, "é", 1),
        (3, "", 0),
    ]
