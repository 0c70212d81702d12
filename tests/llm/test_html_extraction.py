"""Tests for HTML main text extraction. All pages defined here are synthetic."""

from itertools import pairwise, product

import numpy as np
import pytest

from grantlake.llm.chain_crf import ChainCrf, forward_backward
from grantlake.llm.html_blocks import extract_leaf_blocks
from grantlake.llm.html_extraction import (
    bootstrap_extractor,
    extract_main_text,
    fit_extractor,
)
from tests.llm.corpus import prose
from tests.support.tables import assert_rows_equal, make_df

HEADLINE = "Ferry service resumes"
PARAGRAPHS = [
    prose(n, num_words) + "." for n, num_words in enumerate([70, 45, 3, 90, 25])
]
STORY = f"<h1>{HEADLINE}</h1>" + "".join(f"<p>{text}</p>" for text in PARAGRAPHS)
MAIN_TEXT = "\n".join([HEADLINE, *PARAGRAPHS])
NAV_LINKS = '<ul><li><a href="/">Home</a><li><a href="/n">News</a><li><a href="/w">Weather</a></ul>'
COMMENT_TEXT = prose("remark", 80) + "."
COMMENTS_HTML = f"<p>{COMMENT_TEXT}</p>" * 8

LAYOUTS = [
    f"""<header><h2>The Harbour Post</h2><nav>{NAV_LINKS}</nav></header><main><article>{STORY}
    <section id="comments"><h3>2 replies</h3><p>{COMMENT_TEXT}</p><p>{COMMENT_TEXT}</p></section></article>
    <aside><p>{COMMENT_TEXT}</p></aside></main><footer><p>All rights reserved.</p></footer>""",
    f"""<body class="has-sidebar"><div class="cookieBanner">We use cookies on this site.</div>
    <div class="content-sidebar-wrap"><div class="top_menu">{NAV_LINKS}</div><div class="entry">
    {STORY.replace("</p>", '</p><div class="ad-slot"><p>Buy boats now, and save.</p></div>', 2)}
    </div><div id="sidebar"><p>{COMMENT_TEXT}</p></div></div><div class="site-footer">Imprint</div>""",
    f"""<table><tr><td>{NAV_LINKS}<td>{STORY}<td><a href="/x">Ten more stories</a></table>
    <div>&copy; The Harbour Post</div>""",
    f"""<form action="/page"><div>{NAV_LINKS}</div><div>{STORY}</div></form>
    <form><p>Get our letter every week.</p><label>Mail</label><button>Send</button></form>""",
    f"""<div id="masthead"><h1>The Harbour Post</h1></div><div class="main-menu">{NAV_LINKS}</div>
    <div class="post">{STORY}</div><div class="post-comments"><p>{COMMENT_TEXT}</p></div>""",
    STORY,
    # Wrappers with boilerplate-like class names, followed by comments much longer than the article.
    f'<article class="post tag-social has-comments">{STORY}</article><div id=comments>{COMMENTS_HTML}',
    f'<div class="with-sidebar"><article>{STORY}</article></div><div id=comments>{COMMENTS_HTML}',
    # Boilerplate that is unmarked, or marked by something other than a block's class or id.
    f'<article>{STORY}<span class="ad">Buy boats now, and save a lot.</span></article>',
    f"<article>{STORY}</article><comment-list>{COMMENTS_HTML}</comment-list>",
    f'<main>{STORY}<section aria-label="Comments">{COMMENTS_HTML}</section></main>',
    f'<main>{STORY}<div itemprop="comment"><p>{COMMENT_TEXT}</p></div></main><footer>Imprint</footer>',
    f"<article>{STORY}{f'<article><p>{COMMENT_TEXT}</p></article>' * 3}</article>",
    f"<div><p>{COMMENT_TEXT}</p></div><article>{STORY}</article><div>{COMMENTS_HTML}</div>",
    # An unclosed link, and an article body split across divs with no class or id.
    f'<div><a href="/">Home</div><div>{STORY}</div><footer>Imprint</footer>',
    "<div><h1>{}</h1><div><p>{}<p>{}</div><div><p>{}<p>{}<p>{}</div>".format(
        HEADLINE, *PARAGRAPHS
    ),
]


def make_pages(spark, rows):
    return make_df(
        spark, "page_id bigint, url string, html string, text string, lot int", rows
    )


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return bootstrap_extractor(spark.read.parquet(f"{sample_dir}/pages.parquet"))


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        ("<p> a\n <b>b</b>c<br>d &amp;lt; &#233;&copy;<p>e", ["a bc d &lt; é©", "e"]),
        (
            "<title>t</title><script>x='</p>'</script><style>p{}</style><!-- c -->a",
            ["a"],
        ),
        ("<div>a<p>b</div>c</span></li>", ["a", "b", "c"]),
        (
            "a<span hidden>b<span>c</span>d</span>e<p style='display: none'>f</p>",
            ["ae"],
        ),
        ("<![odd]>a < b", ["a < b"]),
        ("a <video>Cannot play this.</video>b", ["a b"]),
        ("<p>a <span class=share>b</span> c<ad-slot>d</ad-slot>", ["a b c", "d"]),
        ("<div>" * 20_000 + "deep", ["deep"]),
    ],
    ids=range(8),
)
def test_extracts_leaf_blocks(html, texts):
    assert [block.text for block in extract_leaf_blocks(html)] == texts


def test_viterbi_and_forward_backward_match_brute_force():
    rng = np.random.default_rng(8)
    for length in range(1, 8):
        scores, transitions = rng.normal(size=length), rng.normal(size=(2, 2))
        labellings = list(product((0, 1), repeat=length))
        path_scores = [
            scores @ y + sum(transitions[pair] for pair in pairwise(y))
            for y in labellings
        ]
        path_probs = np.exp(path_scores) / np.exp(path_scores).sum()
        viterbi_path = ChainCrf({}, transitions.tolist()).best_labels(scores.tolist())
        assert tuple(viterbi_path) == labellings[np.argmax(path_scores)]

        marginals, expected_transitions = forward_backward(
            scores, transitions, list(np.arange(1, length)[:, None])
        )
        assert marginals == pytest.approx(path_probs @ labellings)
        transition_counts = [list(pairwise(y)).count((0, 1)) for y in labellings]
        assert expected_transitions[0, 1] == pytest.approx(
            path_probs @ transition_counts
        )


def test_extracts_only_article_text_from_unseen_layouts(spark, model):
    rows = [(n, "u", html) for n, html in enumerate(LAYOUTS)]
    assert_rows_equal(
        extract_main_text(make_pages(spark, rows), model),
        [(*r[:2], MAIN_TEXT) for r in rows],
    )


def test_handles_null_empty_and_very_long_pages(spark, model):
    long_page = f"<article>{STORY}{f'<p>{COMMENT_TEXT}' * 5000}</article>"
    rows = [
        (None, None, None),
        *[(1, "u", "")] * 2,
        (2, "u", "<div><img>"),
        (3, "u", long_page),
    ]
    texts = ["", "", "", "", "\n".join([MAIN_TEXT, *[COMMENT_TEXT] * 5000])]
    expected = [(*row[:2], text) for row, text in zip(rows, texts)]
    assert_rows_equal(extract_main_text(make_pages(spark, rows), model), expected)


def test_fit_extractor_learns_from_labelled_pages(spark):
    def make_example(n):
        return f"<p>{prose(n)}</p><pre>{prose(-n - 1)}</pre>", prose(-n - 1)

    labelled_df = make_df(
        spark,
        "html string, main_text string",
        [*map(make_example, range(30)), (None, None)],
    )
    extracted_df = extract_main_text(
        make_pages(spark, [(1, "u", make_example(99)[0])]), fit_extractor(labelled_df)
    )
    assert extracted_df.first().text == make_example(99)[1]


def test_bootstrap_on_empty_crawl_returns_usable_model(spark):
    model = bootstrap_extractor(make_pages(spark, []))
    assert extract_main_text(make_pages(spark, []), model).isEmpty()
    assert (
        extract_main_text(make_pages(spark, [(1, "u", LAYOUTS[0])]), model).first().text
        == MAIN_TEXT
    )
