# The pages in this file are synthetic test data, and some are intentionally malformed.
import html
import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from earshot.llm import jobs
from earshot.llm.markup import ParsedPage
from earshot.llm.site_templates import (
    extract_articles,
    extract_host,
    extract_main_text,
    site_templates,
)
from tests.llm.samples import (
    collect_by_id,
    make_dataframe,
    prose,
    with_conflicting_columns,
)
from tests.support.tables import read_rows

STORY = "<h1>Title</h1><p>The first paragraph of the story.</p><p>And the second one, which ends it.</p>"
STORY_TEXT = (
    "Title\n\nThe first paragraph of the story.\n\nAnd the second one, which ends it."
)


def extract_page_text(page: str) -> str:
    return extract_main_text(ParsedPage(page))


def make_paragraph(seed: int) -> str:
    return " ".join(prose(seed, 30).split())


def make_unmarked_page(*paragraphs: str, box: str = "") -> str:
    """Build a page with no semantic markup to distinguish boilerplate from content."""
    article_html = "".join(f"<p>{text}</p>" for text in paragraphs)
    return f"<div>Welcome to our site</div><div>{article_html}<p>Tell your friends</p></div>{box}<div>Since 1901</div>"


@pytest.mark.parametrize(
    "page, expected",
    [
        (
            "<p> a \n b&nbsp;&amp;&#x41;&eacute; &lt;i&gt;</p><p> </p><p>c<b>d</b><br>e",
            "a b &Aé <i>\n\ncd e",
        ),
        (
            "<title>t</title><script>x='</p><p>no'</script><style>p{}</style><!-- <p>no --><p>yes",
            "yes",
        ),
        (
            "<ul><li>one<li>two</ul><table><tr><td>a<td>b<tr><td>c</table>",
            "one\n\ntwo\n\na\n\nb\n\nc",
        ),
        ("<P TITLE='a > b'>1 < 2</p></div></span>3<p class=\"cut", "1 < 2\n\n3"),
        (
            "<p>shown<span hidden>no</span><button>no</button><span style='display: none'>no</span>!",
            "shown!",
        ),
        (
            "<pre><code><span class=comment>kept</span></code></pre><h2 id=search>Search</h2>",
            "kept\n\nSearch",
        ),
        (
            "<article><header><h1><a href=/a>Title</a></h1></header><p>Text<footer>Tags</footer>",
            "Title\n\nText",
        ),
        ("<p>&#" + "9" * 5000 + ";", "�"),
        ("<div>" * 20_000 + "deep", "deep"),
        ("<nav><a href=/>Home</a></nav><footer>Imprint</footer>", ""),
    ],
    ids=range(10),
)
def test_blocks_are_decoded_trimmed_and_joined(page, expected):
    assert extract_page_text(page) == expected


@pytest.mark.parametrize(
    "page",
    [
        f"<header><h1>Site</h1></header><nav>Home</nav><article>{STORY}</article><aside>More</aside>",
        f"<article>{STORY}<div class='ad-slot'>Buy</div><div id=comments><article>Nice!</article></div></article>",
        f"<div class=has-sidebar><div>{STORY}</div><div class=sideBar2 role=complementary>More</div></div>",
        f"<form><div>Sale today</div><div>{STORY}</div></form><form>Your name</form>",
        f"<div role=main>{STORY}<ul><li><a href=/a>Other story</a><li><a href=/b>Yet another</a></ul></div>Imprint",
        f"<article><h2>Teaser</h2></article><article>{STORY}</article><div>{'A long reply. ' * 30}</div>",
        f"<div>{STORY}</div><div><h3>2 comments</h3><p>{'A long reply. ' * 30}</div>",
        STORY.replace(
            "<p>",
            "<div class='body has-ads comments-open'><div><p>Anzeige<p>Buy</div><p>",
            1,
        ),
        f"<main><div class=x1>{STORY}</div><div class=x2>A short reply.</div></main>",
        f"<table><tr><td><a href=/>Home</a> | Since 1901<td>{STORY.replace('h1', 'h2')}</table>",
        f"<div><section>{STORY.replace('</p>', '</p></section><section>', 1)}</section></div><div>Imprint</div>",
    ],
    ids=range(11),
)
def test_removes_boilerplate_from_single_page_using_markup(page):
    assert extract_page_text(page) == STORY_TEXT


@pytest.mark.parametrize(
    "part, expected",
    [
        (
            "<p>Open the <span class=menu-item>File</span> <span class=menu>menu</span>",
            "Open the File menu",
        ),
        (
            "<section id=related-work>Others</section><section id=binary-search>Halve</section>",
            "Others\n\nHalve",
        ),
        (
            "<div class=topic-social-policy>Pensions</div><div class=share-buttons>Post it</div>",
            "Pensions",
        ),
        (
            "<ul><li><a href=/a>A source</a><li><a href=/b>Another</a></ul>",
            "A source\n\nAnother",
        ),
        (
            "</article><article><h1>Two</h1>End</article><article><h1><a href=/c>Next</a></h1>Ooh",
            "Two\n\nEnd",
        ),
    ],
    ids=range(5),
)
def test_preserves_article_content_that_resembles_boilerplate(part, expected):
    assert (
        extract_page_text(f"<nav>Home</nav><article>{STORY}{part}</article>")
        == f"{STORY_TEXT}\n\n{expected}"
    )


def test_templates_match_brute_force_counts_per_host(spark):
    rng = random.Random(0)
    probabilities = {
        "Always": 1,
        "Mostly": 0.85,
        "Often": 0.4,
        "Sometimes": 0.15,
        "Rarely": 0.04,
    }
    hosts = ["a"] * 40 + ["b"] * 20 + ["c"] * 4 + ["marked"] * 20
    blocks_by_page = [
        [
            block
            for block, probability in probabilities.items()
            if rng.random() < probability
        ]
        for _ in hosts
    ]
    block_counts = Counter(
        (host, block)
        for host, blocks in zip(hosts, blocks_by_page, strict=True)
        for block in blocks
    )
    rows, expected = [], {}
    for page_id, (host, blocks) in enumerate(zip(hosts, blocks_by_page, strict=True)):
        tag, min_pages, min_fraction = (
            ("article", 5, 0.7) if host == "marked" else ("div", 3, 0.1)
        )
        body = f"<h1>Story {page_id}</h1><p>{make_paragraph(page_id)}</p>" + "".join(
            f"<div>{block}</div>" for block in blocks
        )
        rows.append((page_id, f"http://{host}/{page_id}", f"<{tag}>{body}</{tag}>"))
        content_blocks = [
            block
            for block in blocks
            if block_counts[host, block]
            < max(min_pages, min_fraction * hosts.count(host))
        ]
        expected[page_id] = "\n\n".join(
            [f"Story {page_id}", make_paragraph(page_id), *content_blocks]
        )
    assert {
        row.page_id: row.text
        for row in extract_articles(make_dataframe(spark, rows, "pages")).collect()
    } == expected


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <b> </b> <li> <td> <nav> </nav> <h1> < > <!-- <svg/> <a = ' & x".split()
        )
    )
)
def test_handles_arbitrary_malformed_html(fragments):
    text = extract_page_text(" ".join(fragments))
    assert all(block == " ".join(block.split()) for block in text.split("\n\n"))


@pytest.mark.parametrize("large", [False, True])
def test_removes_subtrees_only_on_hosts_where_they_repeat(spark, request, large):
    if large:
        request.getfixturevalue("tight_limits")
    articles = {
        page_id: [make_paragraph(page_id), *["A much quoted line"] * (page_id < 6)]
        for page_id in range(12)
    }
    banners = {
        page_id: "<div>Offer of the week</div>" * (page_id % 3 == 0)
        for page_id in articles
    }
    rows = [
        (
            n,
            f"https://Big.example:8/{n}",
            make_unmarked_page(*paragraphs, box=banners[n]),
        )
        for n, paragraphs in articles.items()
    ]
    rows += [
        (20 + n, "http://big.example/copy", make_unmarked_page(*articles[11]))
        for n in range(40)
    ]
    rows += [(99, "https://small.example/", make_unmarked_page("Hello"))]
    texts = {
        page_id: row.text
        for page_id, row in collect_by_id(
            extract_articles(make_dataframe(spark, rows, "pages"))
        ).items()
    }
    assert (
        texts.pop(99)
        == "Welcome to our site\n\nHello\n\nTell your friends\n\nSince 1901"
    )
    assert texts == {
        page_id: "\n\n".join(articles[min(page_id, 11)]) for page_id, *_ in rows[:-1]
    }


def test_applies_precomputed_templates_to_new_pages(spark):
    crawled_pages = make_dataframe(
        spark,
        [
            (n, "http://a.example/", make_unmarked_page(make_paragraph(n)))
            for n in range(5)
        ],
        "pages",
    )
    new_pages = make_dataframe(
        spark, [(9, "http://a.example/new", make_unmarked_page("News"))], "pages"
    )
    assert (
        extract_articles(new_pages, site_templates(crawled_pages)).first().text
        == "News"
    )


def test_handles_nulls_duplicates_and_conflicting_columns(spark):
    rows = [
        (None, None, None),
        (1, "", ""),
        (2, None, STORY),
        (2, None, STORY),
        (None, "no url", STORY * 2000),
    ]
    result = extract_articles(
        with_conflicting_columns(make_dataframe(spark, rows, "pages"))
    ).collect()
    assert sorted(row.text for row in result) == [
        "",
        "",
        STORY_TEXT,
        STORY_TEXT,
        "\n\n".join([STORY_TEXT] * 2000),
    ]
    assert (
        {row["host"] for row in result} == {row["a.b"] for row in result} == {"extra"}
    )


def test_extracts_normalized_host_from_url(spark):
    urls = [
        "HTTPS://me@A.example:80/x?y=//b",
        "a.example/x@y",
        "//a.example#z",
        "http://[::1]/",
        "/path",
        None,
    ]
    hosts = (
        make_dataframe(spark, [(0, url, "") for url in urls], "pages")
        .select(extract_host("url"))
        .collect()
    )
    assert [host for (host,) in hosts] == ["a.example"] * 3 + ["[::1]", "", ""]


def test_extracts_exact_article_text_from_sample_pages(spark, medium_dir):
    articles = collect_by_id(jobs.page_articles(spark, medium_dir))
    for page_id, url, page in read_rows(medium_dir, "pages"):
        parts = re.split(
            "<[^>]*>", page.partition("<article>")[2].partition("</article>")[0]
        )
        expected = "\n\n".join(
            " ".join(html.unescape(part).split()) for part in parts if part.strip()
        )
        assert articles.pop(page_id) == (page_id, url, expected, len(expected))
    assert not articles
