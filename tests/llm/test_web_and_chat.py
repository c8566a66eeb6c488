"""Operators on web pages and transcripts; all pages and chats are made up for these tests."""

from __future__ import annotations

import gzip
import os

import pytest
from pyspark.sql import functions as F

from linkwatch.llm import html_content, transcripts, url_filter, warc

PAGE = (
    "<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var t='</p>';</script></head><body><nav><ul>"
    "<li><a href='/a'>Home</a></li><li><a href='/b'>News</a></li></ul></nav><div class='ad'>Buy this now</div>"
    "<article><h1>Title {0}</h1><p>First &amp; <b>bold</b> text\n of page {0}.<p>Second part.</p></article>"
    "<div id='comments'><p>I do not agree with any of this.</p></div><footer>&copy; 2026 someone</footer></body></html>"
)


def test_archives_round_trip(spark, tmp_path):
    big = "é" * 70_000 + "\r\nWARC/1.1\r\n" + "x" * 90_000
    pages = [(1, "http://a/1", "<p>same</p>"), (2, None, "<p>same</p>"), (3, "http://a/3", None), (4, "x\r\ny", ""), (5, "u", big)]
    folder = os.path.join(tmp_path, "archives")
    warc.write_archives(spark.createDataFrame([(*p, 0) for p in pages], "page_id long, url string, html string, sha int"), folder)
    got = {r.page_id: r for r in warc.read_archives(spark, folder).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in got.items()} == {
        1: ("revisit", 2), 2: ("response", None), 3: ("revisit", 4), 4: ("response", None), 5: ("response", None)
    }
    assert bytes(got[5].payload).decode() == big and got[5].payload_bytes == len(big.encode())
    assert got[1].payload_digest == got[2].payload_digest and got[1].payload_bytes == 11
    assert warc.read_segments(spark, folder).where("number > 1").count() >= 3


def test_archive_with_a_member_for_each_record(spark, tmp_path):
    records = [r for i in range(5) for r in warc.page_records(i, f"http://a/{i}", b"x" * 70_000 * i, "D", None)]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(gzip.compress(r) for r in records))
    assert warc.read_segments(spark, str(tmp_path)).count() == len(records) > 5


def test_missing_segment_fails(spark):
    cut = spark.createDataFrame([("o", 2, 10, "continuation", None, None, b"x")], "origin string, number int, total long, type string, digest string, refers_to string, block binary")
    with pytest.raises(Exception, match="segments missing"):
        warc.reassemble(cut).collect()


def test_main_text(spark):
    pages = [(i, f"u{i}", PAGE.format(i)) for i in range(40)] + [(90, None, None), (91, "u", ""), (92, "u", "<nav><a href='/'>x</a></nav>")]
    got = {r.page_id: r for r in html_content.extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got[7].text == "Title 7 First & bold text of page 7. Second part."
    assert got[7].n_chars == len(got[7].text)
    assert [got[i].text for i in (90, 91, 92)] == ["", "", ""]


def test_head_without_end_tag():
    for page in (PAGE.format(1).replace("</head>", ""), PAGE.format(1).replace("</head><body>", "")):
        nodes, _ = html_content.parse(page)
        assert not any(n.silent for n in nodes if n.tag in ("body", "nav", "article", "p"))


def test_url_verdicts(spark):
    rules = [("allow", "org/"), ("block", "example.org/es/"), ("block", "com/de/")]
    urls = {
        1: ("http://A.example.org/es/1", "example.org/es/", "block"), 2: ("https://example.org/en", "org/", "allow"),
        3: ("http://www.bad.net/x/?utm_source=f", None, "block"), 4: ("http://bad.net/y", None, "allow"),
        5: (None, None, "allow"), 6: ("no scheme", None, "allow"), 7: ("http://notexample.com/de", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u[0]) for i, u in urls.items()], "page_id long, url string")
    listed = spark.createDataFrame([("https://bad.net/x.html#top",), (None,)], "url string")
    got = {r.page_id: (r.rule, r.verdict) for r in url_filter.judge_urls(pages, listed, rules).collect()}
    assert got == {i: u[1:] for i, u in urls.items()}
    assert url_filter.judge_urls(pages, listed.limit(0), rules).where("verdict = 'block'").count() == 1


def test_bloom_filter_has_no_false_negative(spark):
    urls = spark.range(3000).select(F.concat(F.lit("h/"), "id").alias("url"))
    pages = urls.select(F.monotonically_increasing_id().alias("page_id"), F.concat(F.lit("http://"), "url").alias("url"))
    assert url_filter.judge_urls(pages, pages.select("url"), []).where("verdict = 'block'").count() == 3000


def lines_of(n_chats: int, n_lines: int):
    for c in range(n_chats):
        for k in range(n_lines):
            role = "user" if k % 2 == 0 else "assistant"
            marker = {0: {"user": "User: ", "assistant": "AI: "}[role], 1: ""}[(c + k // 2) % 3 == 0]
            yield c, k, marker + ("how does it work?" if role == "user" else "it works like this, in some more words than that"), role


def test_roles_are_recovered(spark):
    train = spark.createDataFrame(list(lines_of(20, 8)), "transcript_id long, line_no long, line string, role string")
    model = transcripts.train_roles(train)
    long = spark.createDataFrame(list(lines_of(2, 700)), train.schema)  # several blocks
    got = {(r.transcript_id, r.line_no): r.role for r in transcripts.recover_roles(long.drop("role"), model).collect()}
    right = sum(got[c, k] == role for c, k, _, role in lines_of(2, 700))
    assert len(got) == 1400 and right >= 1390


def test_canonical_turns(spark):
    roles = spark.createDataFrame(
        [(1, 0, "User: hello", "user"), (1, 1, "more", "user"), (1, 2, "Bot - hi", "assistant"), (1, 3, "", "assistant")],
        "transcript_id long, line_no long, line string, role string",
    )
    got = [r.text for r in transcripts.canonical_turns(roles).orderBy("first_line").collect()]
    assert got == ["<|user|>\nhello\nmore\n<|end|>", "<|assistant|>\nhi\n\n<|end|>"]


def test_turns_continue_across_blocks(spark):
    roles = [(1, k, "User: a" if k == 0 else "Bot: b" if k == 600 else "more", "user" if k < 600 else "assistant") for k in range(1100)]
    turns = transcripts.canonical_turns(spark.createDataFrame(roles, "transcript_id long, line_no long, line string, role string"))
    assert [(r.first_line, r.role, r.n_lines) for r in turns.orderBy("first_line").collect()] == [(0, "user", 600), (600, "assistant", 500)]


def test_text_of_an_article_does_not_depend_on_its_markup(spark):
    """Pages made up for this test, with a menu and a footer around each text."""
    around = "<html><body><nav><a href='/'>Home</a></nav>{}<footer>Legal notice</footer></body></html>"
    cases = {
        "<article><p><a href='x'>One long linked line of quite a few words</a></p><p><a href='y'>All link</a></p></article>":
            "One long linked line of quite a few words All link",
        "<article><p>Only this.</p></article>": "Only this.",
        "<article><div class='story-header'><p>Lead.</p></div><p>Body.</p></article>": "Lead. Body.",
        "<article><p class=\"a\"\">First.</p><p title='x > y'>Second.</p></article>": "First. Second.",
        "<article><p>super<wbr>cali fra<img src='a.png'>gile</p></article>": "supercali fragile",
        "<article><p>Text.</p><div class='comments'><p>Great!</p></div></article>": "Text.",
        "<p>No article at all.</p>": "No article at all.",
    }
    pages = [(i, None, around.format(page)) for i, page in enumerate(cases)] + [(99, None, "<p>Bare.")]
    rows = html_content.extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in rows} == dict(enumerate(cases.values())) | {99: "Bare."}
    empty = spark.createDataFrame([], "page_id long, url string, html string")
    assert html_content.extract_main_text(empty).count() == 0
