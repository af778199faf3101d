"""Test main-text extraction on sample and hand-written pages, and the minimum cut against brute force."""

import html
import itertools
import random
import re

import pytest

from svframes.llm import jobs
from svframes.llm.extraction import (
    BlockClassifier,
    extract_main_text,
    fit_block_classifier,
    extract_page_text,
)
from svframes.llm.min_cut import find_source_side
from svframes.llm.tables import read_table
from tests.llm.corpus import frame, read_input_rows, collect_sorted, sort_rows

PAGE_SCHEMA = "page_id long, url string, html string"
LONG_PARAGRAPH = (
    "This sentence is long enough to be taken for the running text of an article by any reader. "
    * 2
    + "It ends."
)
MENU_HTML = "<div><div><a href=a>Home</a></div><div><a href=b>News</a></div><div>|</div><div><a href=c>Shop</a></div></div>"

# (HTML, expected main text) pairs. The pages are synthetic and some are deliberately malformed.
CASES = [
    ("", ""),
    ("plain  text", "plain text"),
    ("<p>Hi</p>", "Hi"),
    ("<nav>menu</nav><footer>legal</footer>", ""),
    (
        "<p>1 < 2 &amp;&nbsp;&lt;b&gt; &#233;&#xE9; &amp &am a<b>b</b>c<br>d",
        "1 < 2 & <b> éé & &am abc d",
    ),
    (f"<p>&#{'0' * 5000}65; &#{'9' * 5000};", "A �"),
    (
        "<title>t</title><style>p{}</style><SCRIPT>x='</p>'</SCRIPT><!-- <p>no --><p title='a>b'>yes<!-- open",
        "yes",
    ),
    (
        "<article><header><h1>Title</h1></header><p><b>One<p>Two</article><p>Outside</p>",
        "Title One Two",
    ),
    (
        "<article><p>A</p><div class='ad-slot'>buy</div><aside>more</aside><form>Name<button>Go</button></form>"
        "<p hidden>x</p><p style='display: none'>y</p><p><a href=x>B</a></p><footer>tags</footer></article>",
        "A B",
    ),
    (
        f"<article>Story</article><section id=userComments><article><p>{LONG_PARAGRAPH}</p></article></section>",
        "Story",
    ),
    (
        f"<body class=sidebar><form><div class=has-sidebar><main><p>{LONG_PARAGRAPH}</p></main></div></form>",
        LONG_PARAGRAPH,
    ),
    (
        "<div class='page sidebar-left'><article class='post comments-open'><h1>Title</h1><p>Story</p>"
        f"<div class=comments><p>{LONG_PARAGRAPH}</p></div></article><div class=sidebar><p>{LONG_PARAGRAPH}</p></div></div>",
        "Title Story",
    ),
    (
        "<div class=related><article><h1>Teaser</h1></article></div><article><p>Story</p></article>",
        "Story",
    ),
    (
        "<div class=related><article><h1>Teaser</h1></article></div><main><p>Story</p></main>",
        "Story",
    ),
    (
        "<aside><article><h1>Teaser</h1></article></aside><div id=comments><article>First!</article></div>",
        "",
    ),
    (
        "<article><pre>x <span class=comment># why</span></pre><h2 id=menu>Menu</h2></article>",
        "x # why Menu",
    ),
    (
        "<article><ul><li class=share>x<li>one<li>two</ul><table><tr><td>a<td>b</table></i></article>",
        "one two a b",
    ),
    (
        f"{MENU_HTML}<div><div>{LONG_PARAGRAPH}</div><div>A short line here</div><div>{LONG_PARAGRAPH}</div></div>{MENU_HTML}",
        f"{LONG_PARAGRAPH} A short line here {LONG_PARAGRAPH}",
    ),
    ("<div>" * 20_000 + "deep", "deep"),
    ("<article>" + "<p>line" * 20_000, " ".join(["line"] * 20_000)),
]


@pytest.fixture(scope="module")
def learned(spark, small):
    return fit_block_classifier(
        read_table(spark, small, "pages"), max_training_pages=150
    )


def test_extracts_article_text_from_sample_pages(spark, small):
    def extract_article_text(page):
        markup = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", markup)).split())

    expected = [
        (page_id, url, extract_article_text(page))
        for page_id, url, page in read_input_rows(
            small, "pages", "page_id", "url", "html"
        )
    ]
    assert collect_sorted(jobs.page_texts(spark, small)) == sort_rows(
        (*row, len(row[2])) for row in expected
    )


def test_fitted_classifier_favours_long_blocks_with_low_link_density(learned):
    assert learned != BlockClassifier()
    assert learned.log_length > 0 > learned.link_share


@pytest.mark.parametrize("case", range(len(CASES)))
def test_extracts_main_text_from_handwritten_pages(learned, case):
    page, expected = CASES[case]
    assert extract_page_text(page, BlockClassifier()) == expected
    assert extract_page_text(page, learned) == expected


def test_handles_nulls_duplicates_column_collisions_and_empty_tables(spark):
    pages = frame(
        spark,
        [(1, "u", None), (None, None, "<p>x"), (2, "u", "<p>y"), (2, "u", "<p>y")],
        PAGE_SCHEMA,
    )
    pages = pages.withColumn("text", pages.url)
    result_df = extract_main_text(pages, fit_block_classifier(pages))
    assert collect_sorted(result_df) == [
        (1, "u", ""),
        (2, "u", "y"),
        (2, "u", "y"),
        (None, None, "x"),
    ]
    assert extract_main_text(
        frame(spark, [], PAGE_SCHEMA),
        fit_block_classifier(frame(spark, [], PAGE_SCHEMA)),
    ).isEmpty()


@pytest.mark.parametrize("seed", range(5))
def test_min_cut_returns_lowest_cost_labelling_with_smallest_source_side(seed):
    rng = random.Random(seed)
    for _ in range(40):
        preferences = [rng.randint(-6, 6) for _ in range(8)]
        edges = [(*rng.sample(range(8), 2), rng.randint(1, 4)) for _ in range(10)]
        costs = {
            labels: sum(cost for a, b, cost in edges if labels[a] != labels[b])
            - sum(itertools.compress(preferences, labels))
            for labels in itertools.product([False, True], repeat=8)
        }
        optimal_labels = min(
            (cost, sum(labels), labels) for labels, cost in costs.items()
        )[2]
        assert tuple(find_source_side(preferences, edges)) == optimal_labels
