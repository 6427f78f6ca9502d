"""All pages, sites and reader comments in these tests are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import make_pages_df, random_text, read_table_rows
from tests.support.spark import collect_rows
from tillstar.llm.html_blocks import extract_text_blocks
from tillstar.llm.jobs import page_main_texts
from tillstar.llm.site_templates import extract_main_text


def extract_texts(spark, rows):
    return [
        text
        for _, text in collect_rows(
            extract_main_text(make_pages_df(spark, rows)), "page_id", "text"
        )
    ]


def test_extracts_article_text_from_sample_pages(spark, sample):
    expected = []
    for page_id, url, page in sorted(
        read_table_rows(sample, "pages", "page_id", "url", "html")
    ):
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    assert (
        collect_rows(
            page_main_texts(spark, sample), "page_id", "url", "text", "n_chars"
        )
        == expected
    )


def test_unmarked_subtrees_are_removed_only_when_repeated_on_same_host(
    spark, no_broadcasts
):
    def make_page(story):
        return (
            f"<div><div>Welcome</div><p>Our motto</div><div><p>{story}</div><p>Imprint"
        )

    stories = [random_text(seed, 12) for seed in range(6)]
    urls = ["https://a.example/", "http://user@A.EXAMPLE:80/x"] * 3
    rows = [(n, urls[n], make_page(story)) for n, story in enumerate(stories)]
    rows += [(6, "https://b.example/", make_page("alone"))]
    rows += [
        (7 + n, f"https://c.example/{n}", make_page("copied") + f"<nav>{n}")
        for n in range(5)
    ]
    rows += [(12 + n, None, make_page(story)) for n, story in enumerate(stories)]
    full_texts = [
        f"Welcome\nOur motto\n{s}\nImprint"
        for s in ["alone", *["copied"] * 5, *stories]
    ]
    assert extract_texts(spark, rows) == stories + full_texts


def test_removes_article_boilerplate_but_keeps_frequent_quote(spark):
    stories = [f"story {n}" + "<p>A quote" * (n < 6) for n in range(10)]
    rows = [
        (n, "//a.example", f"<article><p>{s}<p>Sign up!") for n, s in enumerate(stories)
    ]
    assert extract_texts(spark, rows) == [
        story.replace("<p>", "\n") for story in stories
    ]


CASES = {
    None: "",
    "": "",
    "<nav>only a menu</nav>": "",
    "plain &amp;lt; text&nbsp;&#x1F43E;\n here": "plain &lt; text \U0001f43e here",
    "<title>t</title><style>p{}</style><script>a='</p>'</script><p>a<b>b</b> <i>c<br>d": "ab c\nd",
    "<p>a<!-- note --><![odd]><span hidden>x</span><span class='ad'>y</span>b <a href='": "ab",
    "<ul><li>a<li>b<ul><li>c</ul></ul><table><tr><td>d<td>e</table>": "a\nb\nc\nd\ne",
    """<body class="has-sidebar"><header><h1>Site</h1></header><div id="cookieBar">OK?</div>
    <div><a href="/">Home</a> | <a href="/b">About</a></div><h1>Title</h1><div class="shadow">
    <p>See <a href="/c">this</a> now.</div><form>Search<button>Go</button></form>""": (
        "Title\nSee this now."
    ),
    """<div>stray</div><main><h1>Title</h1><article><header>Lead</header><h2 id="comments">Part</h2>
    <aside>More</aside><p><a href="/s">Source</a></article><section class="comment-list">
    <article>First!</article></section></main><footer>(c)</footer>""": "Title\nLead\nPart\nSource",
    "<div><div><div><h1>Title</h1>By me</div><p>A story</div><div>Well put</div>": (
        "Title\nBy me\nA story"
    ),
    "<div>" * 20_000 + "deep": "deep",
    "<p>word " * 30_000: "\n".join(["word"] * 30_000),
}


def test_extracts_text_from_varied_markup(spark):
    rows = [(n, f"https://site{n}.example/", page) for n, page in enumerate(CASES)]
    assert extract_texts(spark, rows) == list(CASES.values())


def test_preserves_null_ids_and_duplicate_rows(spark):
    rows = [(None, "https://a.example/", "<p>a")] + [
        (1, "https://a.example/", "<p>b")
    ] * 5
    assert extract_texts(spark, rows) == ["a", *"bbbbb"]


@pytest.mark.parametrize(
    ("other", "is_same"),
    [
        ("<div class=x>a <p>b</p></div>", True),
        ("<div>a<p>c</div>", False),
        ("<li>a<p>b", False),
    ],
)
def test_subtree_hash_depends_on_tag_and_descendant_text(other, is_same):
    assert (
        extract_text_blocks("<div>a<p>b</div>")[0].subtree
        == extract_text_blocks(other)[0].subtree
    ) == is_same


HTML_FRAGMENTS = "< > </ <p> </p> <a> <li> </div> <div <![ <!-- --> <script> &# & ; x 9 = ' / \0".split(
    " "
)


@settings(database=None, deadline=None)
@given(st.lists(st.sampled_from([*HTML_FRAGMENTS, " "])).map("".join))
def test_malformed_html_yields_trimmed_nonempty_blocks(markup):
    assert all(
        block.text == " ".join(block.text.split()) != ""
        for block in extract_text_blocks(markup)
    )
