"""Tests for HTML text extraction. All pages outside the sample dataset are synthetic."""

import html
import random
import re

import pytest

from quayside.llm import jobs
from quayside.llm.extraction import BoilerplateRule, extract_text
from quayside.llm.markup import extract_blocks
from quayside.llm.words import hash_delimited_words
from quayside.session import create_small_df
from tests.llm.support import (
    collect_by_id,
    random_text,
    collect_rows,
    read_table_rows,
    with_clashing_columns,
)
from tests.support.rows import assert_same_rows

PAGES_SCHEMA = "page_id bigint, url string, html string"

# Put each page in its own bundle so that duplicates are only detected in the merge step.
SMALL_PARTITION_RULE = BoilerplateRule(bundle_bytes=1, part_runs=500)


def test_extracts_exact_article_text_from_sample_pages(spark, tables):
    expected = []
    for page in read_table_rows(tables, "pages"):
        article = "".join(
            re.findall("<article>(.*)</article>", page.pop("html") or "", re.DOTALL)
        )
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append(page | {"text": text, "n_chars": len(text)})
    assert_same_rows(jobs.page_texts(spark, tables), expected)


@pytest.mark.parametrize("rule", [BoilerplateRule(), SMALL_PARTITION_RULE])
def test_removes_boilerplate_without_semantic_markup(spark, as_if_large, rule):
    rows, expected = [], {}
    for n in range(66):
        host = "big" if n < 60 else "small" if n < 64 else "pair"
        quotes = [random_text("quotation", 60)] if n % 4 == 0 else []
        blocks = [
            random_text(f"title {n}", 6),
            random_text(n, 40),
            *quotes,
            "Yes.",
            random_text(f"end {n}", 25),
        ]
        comment = random_text(f"remark {n}", 300 if n == 1 else 12)
        page = f"""<div class=a1>{random_text(host, 12)}</div>
            <div class=b><h1>{blocks[0]}</h1></div>
            <div class=c>{random_text(f"offer {n % 3 if 0 < n < 60 else -1}", 15)}</div>
            <div class=d><p>{"<p>".join(blocks[1:])}<p>{random_text(f"plea {host}", 14)}</div>
            <div class=e><p>{comment}</div><div class=f>{random_text(f"legal {host}", 90)} {n}</div>"""
        rows.append((n, f"https://{host}.example/{n}", page))
        # Two pages are too few to distinguish site-wide boilerplate from a shared quotation.
        expected[n] = "\n".join(
            blocks + [random_text("plea pair", 14)] * (host == "pair")
        )
    actual_df = extract_text(create_small_df(spark, rows, PAGES_SCHEMA), rule)
    assert collect_by_id(actual_df, "text", "page_id") == expected


def test_detects_template_shared_by_three_pages_of_large_host(spark):
    def make_page(n):
        terms = f"<div class=t><p>{random_text('terms', 99)}<p>{random_text('more terms', 99)}</div>"
        article = (
            f"<div class=a><p>{random_text(n, 20)}<p>{random_text(n + 0.5, 20)}</div>"
        )
        return article + terms * (n % 400 == 0)

    pages_df = create_small_df(
        spark,
        [(n, "http://big.example/", make_page(n)) for n in range(1200)],
        PAGES_SCHEMA,
    )
    actual = collect_by_id(
        extract_text(pages_df, BoilerplateRule(bundle_bytes=9000)), "text", "page_id"
    )
    assert actual == {
        n: f"{random_text(n, 20)}\n{random_text(n + 0.5, 20)}" for n in range(1200)
    }


LAYOUTS = {
    "table": "<table><tr><td>{menu}<td>{title}{text}<td>{side}<tr><td>{remarks}</table>{legal}",
    "bare": "<div>{menu}</div>{notice}<div>{title}{text}</div><div>{remarks}</div>{legal}",
    "divs": "<div id=a>{menu}</div><div id=b>{title}{divs}<div>{legal}</div></div>{remarks}",
    "parts": "{menu}<div>{title}<section>{first}</section><section>{rest}</section></div>{legal}",
    "form": "<form>{menu}<main>{title}{text}<ul class=x>{side}</ul></main>{remarks}</form>",
}


def test_hosts_with_different_layouts(spark):
    def wrap_in_tags(tag, texts):
        return "".join(f"<{tag}>{text}</{tag}>" for text in texts)

    rows, expected = [], {}
    for n, host in enumerate(list(LAYOUTS) * 8):
        title, *paragraphs = (
            random_text(f"{n} {part}", 40 if part else 5) for part in range(5)
        )
        page = LAYOUTS[host].format(
            menu=wrap_in_tags(
                "li", (f"<a>{random_text(item, 2)}</a>" for item in "abcde")
            ),
            notice=wrap_in_tags("div", [random_text("notice", 20)] * (n % 3 == 0)),
            title=f"<h1>{title}</h1>",
            text=wrap_in_tags("p", paragraphs),
            divs=wrap_in_tags("div", paragraphs),
            first=wrap_in_tags("p", paragraphs[:2]),
            rest=wrap_in_tags("p", paragraphs[2:]),
            side=wrap_in_tags(
                "li", (f"<a>{random_text(f'{n}{item}', 7)}</a>" for item in "abc")
            ),
            remarks=wrap_in_tags(
                "p", (random_text(f"{n} remark {k}", 30) for k in range(n % 7))
            ),
            legal=f"<p>{random_text('legal', 30)}</p>",
        )
        rows.append((n, f"https://{host}.example/{n}", page))
        expected[n] = "\n".join([title, *paragraphs])
    assert (
        collect_by_id(
            extract_text(create_small_df(spark, rows, PAGES_SCHEMA)), "text", "page_id"
        )
        == expected
    )


def test_handles_single_page_hosts_duplicates_and_edge_cases(spark):
    semantic_html = """<html><head><title>t</title><style>p{}</style><script>x = "</p>"</script>
        <body class="has-sidebar"><header>Site</header><nav><a>Home</a></nav>
        <div id="cookie-bar">We use cookies</div>
        <article><header><h1>Fish &amp; chips</h1><span>5 min read</span></header>
        <p>One\n  <b>two</b><!-- no -->, caf&eacute;<br>three <span class="ad">Buy</span>
        <ul><li>a<li>b</ul><form>Sign up</form><p hidden>secret</p>
        <section class="comments"><article>First!</article></section></article><aside>More"""
    story = random_text("story", 80)
    long_text = random_text("long", 200_000)
    cases = [
        (
            1,
            "http://one.example/",
            semantic_html,
            "Fish & chips\nOne two, café\nthree\na\nb",
        ),
        (2, None, None, ""),
        (None, None, "plain <![x text", "plain <! [x text"),
        (4, "http://deep.example/", "<div>" * 20_000 + long_text, long_text),
        (5, "http://empty.example/", "<nav>Home</nav>", ""),
        *[(6, "http://copies.example/", f"<p>{story}", story)] * 4,
        *[
            (10 + n, "http://near.example/", f"<p>{story} {n}", f"{story} {n}")
            for n in range(4)
        ],
    ]
    pages_df = with_clashing_columns(
        create_small_df(spark, [case[:3] for case in cases], PAGES_SCHEMA)
    )
    actual = collect_rows(extract_text(pages_df))
    assert len(actual) == len(cases)
    texts = {row["page_id"]: row["text"] for row in actual}
    assert texts.pop(None).startswith("plain")
    assert texts == {case[0]: case[3] for case in cases if case[0]}
    assert extract_text(pages_df.limit(0)).count() == 0


def test_malformed_markup_never_raises():
    rng = random.Random(0)
    fragments = (
        "< > </ <! <![ <!-- --> <? & &# &#xD800; <p> </p> <div </div> <script>".split()
    )
    fragments += "\"'=x\0"
    for _ in range(2000):
        blocks = extract_blocks("".join(rng.choices([*fragments, " ", "\n"], k=20)))
        assert all(block.text.encode() and "\n" not in block.text for block in blocks)


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        ("<P title=\"a > b\" data-x='<p>'>one<BR/>two", ["one", "two"]),
        ("1 < 2 and 3 <4 &lt;b&gt;", ["1 < 2 and 3 <4 <b>"]),
        ("a<!-- <p>x --><!-->b<?php y ?>c<!-- open", ["abc"]),
        ("<script>if (a<b) '<!--'</SCRIPT >shown<style>open", ["shown"]),
        ('<svg width="1"/>after <a href=/x/ class=ad>Buy</a><a href="cut', ["after"]),
        ("text" + "<a x='" * 200_000, ["text"]),
    ],
    ids=[
        "quotes",
        "comparisons",
        "comments",
        "raw text",
        "self-closing",
        "endless tag",
    ],
)
def test_markup_edge_cases(page, texts):
    assert [block.text for block in extract_blocks(page)] == texts


def test_decodes_character_references_of_any_length():
    [block] = extract_blocks(
        f"&#{'9' * 5000};&#{'0' * 5000}233;&#x{'f' * 5000};&#128512;"
    )
    assert block.text == "\ufffdé\ufffd😀"


def test_word_hashes_are_consistent_and_do_not_collide():
    rng = random.Random(0)
    words = [
        bytes(rng.choices(b"ab\0", [9, 1, 1], k=rng.randint(0, 35)))
        for _ in range(20_000)
    ]
    hashes = hash_delimited_words(b"".join(word + b" " for word in words)).tolist()
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))
