"""Test main text extraction and URL classification on synthetic pages that are not in the seed tables."""

import math
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from foldwise.llm.html_blocks import extract_text_blocks
from foldwise.llm.jobs import URL_RULES
from foldwise.llm.main_text import (
    extract_main_text,
    fit_block_classifier,
    html_to_main_text,
    load_seed_pages,
)
from foldwise.llm.url_filter import (
    ALLOW,
    BLOCK,
    GRAM_SIZES,
    Rule,
    fit_url_model,
    classify_urls,
    load_seed_urls,
)
from foldwise.sources.outputs import create_summary_df
from tests.llm.plain import random_text

BLOCKS = [
    "A short title",
    random_text(1, 60),
    "Yes.",
    random_text(2, 25),
    random_text(3, 40),
]
ARTICLE = f"<h1>{BLOCKS[0]}</h1>" + "".join(f"<p>{block}</p>" for block in BLOCKS[1:])
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{i}">{random_text(i, 2)}</a>' for i in range(5))
    + "</ul>"
)
BOILERPLATE = f"<p>{random_text(9, 30)}</p>"
LAYOUTS = {
    "elements": f"<header>{BOILERPLATE}{LINKS}</header><main>{ARTICLE}<aside>{BOILERPLATE}</aside></main><footer>{BOILERPLATE}",
    "classes": f'<div class="cookieBar">{BOILERPLATE}</div><div id=story>{ARTICLE}</div><div id="comments">{BOILERPLATE * 9}',
    "no hints": f"<div>{BOILERPLATE}</div>{LINKS}<div>{ARTICLE}</div><div>{LINKS}</div><div><div>{BOILERPLATE}</div></div>",
    "table": f"<table><tr><td>{LINKS}<td>{ARTICLE}<tr><td>Small print</table>",
    "all in a form": f"<form>{LINKS}<article>{ARTICLE}<form>{BOILERPLATE}</form>{LINKS}</article></form>",
    "bare": ARTICLE,
}


@pytest.fixture(scope="module")
def tree(spark):
    return fit_block_classifier(load_seed_pages(spark))


@pytest.fixture(scope="module")
def url_model(spark):
    return fit_url_model(load_seed_urls(spark))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(tree, layout):
    assert html_to_main_text(LAYOUTS[layout], tree).split("\n\n") == BLOCKS


@pytest.mark.parametrize(
    "wrapped",
    [
        f'<div class="widget Blog">{ARTICLE}{LINKS}</div>',
        f'<div class="elementor-widget-container">{ARTICLE}</div>',
        f'<article class="post paywall">{ARTICLE}<div class="share">{BOILERPLATE}</div></article>',
        f'<div class="widget"><article>{ARTICLE}</article></div><div class="widget">{BOILERPLATE}</div>',
    ],
    ids=range(4),
)
@pytest.mark.parametrize("comments", [0, 20])
def test_extracts_article_despite_boilerplate_wrapper_class(tree, wrapped, comments):
    page = f'{LINKS}{wrapped}<div class="sidebar">{BOILERPLATE}</div><div id="comments">{BOILERPLATE * comments}</div>'
    assert html_to_main_text(page, tree).split("\n\n") == BLOCKS


@pytest.mark.parametrize(
    "sizes", [[300], [200, 90, 60], [8, 400], [40, 2, 1, 40], [200_000, 5]], ids=str
)
@pytest.mark.parametrize(
    "wrapper", ["<p>{}</p>", "<section><p>{}</p></section>", "<div><div>{}</div></div>"]
)
def test_keeps_article_blocks_of_any_size_without_semantic_markup(tree, sizes, wrapper):
    blocks = [random_text(i, size) for i, size in enumerate(sizes)]
    page = "<div><h1>Title</h1>" + "".join(map(wrapper.format, blocks)) + "</div>"
    assert html_to_main_text(page, tree).split("\n\n") == ["Title", *blocks]


@pytest.mark.parametrize(("name", "words"), [("gdpr modal", 120), ("newsletter", 40)])
def test_notice_with_heading_does_not_change_main_text(tree, tables, name, words):
    notice = f'<div class="{name}"><h2>Please read</h2><p>{random_text(5, words)}</p></div><article>'
    for page in [
        *tables.read("pages").html.dropna(),
        "<article><h1>Brief</h1><p>Yes.</p></article>",
    ]:
        assert html_to_main_text(
            page.replace("<article>", notice), tree
        ) == html_to_main_text(page, tree)


def test_page_with_only_menu_and_form_has_no_main_text(tree):
    assert (
        html_to_main_text(
            f"{LINKS}<form><h2>Sign in</h2><label>Name</label><input></form>", tree
        )
        == ""
    )


def test_block_classifier_generalizes_to_unseen_layouts(tree):
    precision, recall = block_precision_and_recall(tree)
    assert precision > 0.97 and recall > 0.99


def block_precision_and_recall(tree) -> tuple[float, float]:
    """Return block-level precision and recall on randomly generated pages.

    Half of the pages have no semantic markup, so only links separate their boilerplate from the article.
    """
    rng = random.Random(1)
    extracted = set()
    expected = set()

    def make_text(min_words: int, max_words: int) -> str:
        return f"{random_text(rng.getrandbits(40), rng.randint(min_words, max_words))}{rng.getrandbits(40)}"

    for page_index in range(400):
        blocks = [
            make_text(1, 9),
            *(
                make_text(*rng.choice([(1, 6), (15, 120)]))
                for _ in range(rng.randint(1, 9))
            ),
        ]
        wrapper = rng.choice(
            [
                "<p>{}",
                "<section><p>{}</section>",
                "<div>{}</div>",
                "<table><td>{}</table>",
            ]
        )
        article = f"<h1>{blocks[0]}</h1>" + "".join(map(wrapper.format, blocks[1:]))
        if page_index % 2:
            page = f"<div>{make_text(2, 30)}</div>{LINKS}<div>{article}</div>{LINKS}<div>{make_text(2, 30)}</div>"
        else:
            class_names = rng.sample(
                ["cookie-bar", "promo", "sidebar", "comments", "site-footer", "modal"],
                3,
            )
            boilerplate = [
                f'<div class="{name}"><h3>{make_text(1, 3)}</h3><p>{make_text(5, 300)}</div>'
                for name in class_names
            ]
            tag = rng.choice(["article", "main", "div id=post", "div"])
            page = f"{boilerplate[0]}{LINKS}<{tag}>{article}</{tag.split()[0]}>{boilerplate[1]}{boilerplate[2]}"
        extracted.update(html_to_main_text(page, tree).split("\n\n"))
        expected.update(blocks)
    return len(extracted & expected) / len(extracted), len(extracted & expected) / len(
        expected
    )


def test_boilerplate_only_page_has_no_main_text(tree):
    assert (
        html_to_main_text(
            f'<div class="promo">{BOILERPLATE}</div>{LINKS}<footer>{BOILERPLATE * 3}</footer>',
            tree,
        )
        == ""
    )


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        ("<P>a<b>b</b>\n c<br>d<p>e", ["ab c d", "e"]),
        ("&lt;p&gt; &amp;amp; &#233;&#x20AC; 1 < 2 &am", ["<p> &amp; é€ 1 < 2 &am"]),
        (
            '<script>"</p>"</script><style>p{}</style>a<!-- <p>no -->b<p title="1>2">c',
            ["ab", "c"],
        ),
        (
            '<p hidden>no<p>a <span style="display: none">no</span>b <svg><text>no</text></svg>c',
            ["a b c"],
        ),
        ("a</div></b>b<script>never closed", ["a", "b"]),
        ("a<!-- never closed", ["a"]),
        (f"a &#{'9' * 5_000};", ["a \N{REPLACEMENT CHARACTER}"]),
        ("<div><b>" * 30_000 + "deep", ["deep"]),
    ],
    ids=range(8),
)
def test_extracts_blocks_from_malformed_html(html, expected):
    assert [block.text for block in extract_text_blocks(html)] == expected


def test_link_density_is_fraction_of_linked_words():
    (block,) = extract_text_blocks(
        '<a name="x">one</a> two <a href="/">three <b>four</b></a>'
    )
    assert (block.words, block.link_density) == (4, 0.5)


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/=\"' &#;x\xa0",
                "<a href",
                "<p",
                "</p>",
                "<li>",
                "<!--",
                "<svg>",
                "<script",
            ]
        )
    )
)
def test_extraction_handles_arbitrary_markup(tree, parts):
    text = html_to_main_text("".join(parts), tree)
    assert text == text.strip() and "  " not in text


def test_handles_edge_case_pages_and_custom_labels(spark, tree):
    rows = [
        (1, None, "x"),
        (1, "", "x"),
        (None, "<nav>menu</nav><main>body</main>", "x"),
    ]
    pages = create_summary_df(spark, rows, "page_id long, html string, text string")
    assert [row.text for row in extract_main_text(pages, tree).collect()] == [
        "",
        "",
        "body",
    ]
    assert extract_main_text(pages.limit(0), tree).collect() == []
    inverted_tree = fit_block_classifier(
        pages.selectExpr("html", "if(page_id = 1, NULL, 'menu') AS main_text")
    )
    assert (
        html_to_main_text("<footer>end</footer><article>story</article>", inverted_tree)
        == "end"
    )
    assert (
        html_to_main_text(
            "<nav>all</nav>", fit_block_classifier(load_seed_pages(spark).limit(0))
        )
        == "all"
    )


def test_parses_urls_and_applies_longest_matching_rule(spark, url_model):
    expected = {
        "http://A.Example.NET/en/X?q=/de/#f": (
            "a.example.net",
            "/en/X",
            "example.net/en/",
            "allow",
        ),
        "http://casino.example.net/en/": (
            "casino.example.net",
            "/en/",
            "example.net/en/",
            "allow",
        ),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "x://org/fr/a://b": ("org", "/fr/a://b", "org/fr/", "allow"),
        "http://library.example.net?a/": ("library.example.net", "", None, "allow"),
        "http://Éa.example.com:80/de/\n": (
            "Éa.example.com:80",
            "/de/\n",
            None,
            "allow",
        ),
        "example.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        f"http://a.net/{'é' * 200_000}": (
            "a.net",
            f"/{'é' * 200_000}",
            "net/",
            "block",
        ),
    }
    pages = create_summary_df(
        spark, ((url, 1, 2) for url in expected), "url string, host int, verdict int"
    )
    verdicts_df = classify_urls(pages, url_model, URL_RULES)
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict)
        for row in verdicts_df.collect()
    } == expected
    assert classify_urls(pages.limit(0), url_model).collect() == []


def test_url_model_classifies_unseen_hosts(spark, url_model):
    expected = {
        "https://megacasino.example.org/slots": "block",
        "http://discount-pills.example/cheap": "block",
        "https://village-school.example.org/history": "allow",
        "http://recipes-and-gardens.example/en/7": "allow",
    }
    verdicts_df = classify_urls(
        create_summary_df(spark, zip(expected), "url string"), url_model
    )
    assert {row.url: row.verdict for row in verdicts_df.collect()} == expected


def murmur3(content: bytes, state: int = 42) -> int:
    """Compute Spark's variant of 32-bit MurmurHash3, which treats each trailing byte as a separate signed block."""

    def rotate_left(value: int, bits: int) -> int:
        value %= 2**32
        return (value << bits | value >> 32 - bits) % 2**32

    aligned_length = len(content) // 4 * 4
    blocks = [content[i : i + 4] for i in range(0, aligned_length, 4)] + [
        bytes([byte]) for byte in content[aligned_length:]
    ]
    for block in blocks:
        mixed = (
            rotate_left(int.from_bytes(block, "little", signed=True) * 0xCC9E2D51, 15)
            * 0x1B873593
            % 2**32
        )
        state = (rotate_left(state ^ mixed, 13) * 5 + 0xE6546B64) % 2**32
    state ^= len(content)
    for shift, multiplier in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
        state = (state ^ state >> shift) * multiplier % 2**32
    return state


def test_block_probabilities_match_reference_sum_over_hashed_ngrams(spark, url_model):
    host_paths = [
        ("Lucky-Casino.example", "/Free_spins/𠮷é"),
        ("a", ""),
        ("library.example.org", "/aaaaaaaa/aaaa"),
    ]
    pages = create_summary_df(
        spark,
        [(f"https://{host}{path}?q=casino",) for host, path in host_paths],
        "url string",
    )
    for (host, path), row in zip(host_paths, classify_urls(pages, url_model).collect()):
        parts = [f".{re.sub('[/_-]', '.', part.lower())}." for part in (host, path)]
        ngrams = {
            part[i : i + size]
            for part in parts
            for size in GRAM_SIZES
            for i in range(len(part) - size + 1)
        }
        buckets = {murmur3(ngram.encode()) % len(url_model.weights) for ngram in ngrams}
        log_odds = url_model.intercept + sum(
            url_model.weights[bucket] for bucket in buckets
        )
        assert row.block_probability == pytest.approx(
            1 / (1 + math.exp(-log_odds)), abs=1e-5
        )


def test_first_rule_takes_precedence_on_length_tie(spark, url_model):
    pages = create_summary_df(spark, [("http://a.org/x/",)], "url string")
    rules = [Rule(ALLOW, "a.org", "/"), Rule(BLOCK, "org", "/x/")]
    assert [
        classify_urls(pages, url_model, ordering).first().verdict
        for ordering in (rules, rules[::-1])
    ] == [ALLOW, BLOCK]


def test_allows_all_urls_without_blocked_training_examples(spark):
    labelled_df = create_summary_df(
        spark,
        [("http://a", 0), (None, 0), ("http://b", None)],
        "url string, blocked int",
    )
    assert {
        row.verdict
        for row in classify_urls(labelled_df, fit_url_model(labelled_df)).collect()
    } == {"allow"}
