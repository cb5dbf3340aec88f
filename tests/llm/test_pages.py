"""Page text, URL verdicts and web archives."""

from __future__ import annotations

import gzip
import hashlib

import pytest

from cohortkit.llm.page_text import main_text
from cohortkit.llm.url_templates import judged_urls
from cohortkit.llm.warc import read_archive, write_archive

LONG = "This paragraph tells at some length what happened, and who was there to see it."


@pytest.mark.parametrize(("source", "text"), [
    (None, ""), ("", ""), ("just text", "just text"), ("<p>a &lt; b &amp;\n c&nbsp;d<br>e</p>", "a < b & c d e"),
    ("<body><script>var a = '<p>no</p>';</script><p>yes", "yes"),
    ("<article><h1>T</h1><p><b>one<br><p>two</p><!-- <p>no</p> --></article>", "T\none\ntwo"),
    ("<p title=\"a > b\" data-x='>'>in</p", "in"),
    ("<p><b>one</b>\n<i>two</i></p>", "one two"),
    ("<table><tr><td>c1</td><td>c2</td></tr><tr><th>c3<th>c4</table>", "c1 c2\nc3 c4"),
])
def test_small_pages(source, text):
    assert main_text(source) == text


@pytest.mark.parametrize("holder", ["article", "main", "div", "div class='post has-sidebar'"])
def test_article_without_what_surrounds_it(holder):
    page = f"""<html><head><title>Site - T</title><style>p {{}}</style></head><body>
    <header><a href=/>Home</a> The site</header><nav><ul><li><a href=a>A</a><li><a href=b>B</a></ul></nav>
    <div class="cookie-notice"><p>{LONG}</p></div><aside><p>{LONG}</p></aside>
    <{holder}><h1>Title</h1><p>{LONG}</p><div class="ad">Buy <b>now</b></div><p>Short.</p>
    <form><label>Name</label><input name=n></form><ul><li>one<li>two</ul><p>{LONG}</p></{holder.split()[0]}>
    <section id="comments"><h2>Comments</h2><div class="comment"><p>{LONG} {LONG}</p></div></section>
    <footer>&copy; all</footer></body></html>"""
    assert main_text(page) == "\n".join(["Title", LONG, "Short.", "one", "two", LONG])


@pytest.mark.parametrize("wrapper", ["div class='layout sidebar-right'", "div class=content-with-sidebar", "form method=post", "aside"])
@pytest.mark.parametrize("holder", ["article", "div"])
def test_article_in_a_wrapper_named_like_something_else(wrapper, holder):
    end = wrapper.split()[0]
    page = f"""<body><{wrapper}><nav><a href=/>Home</a></nav><{holder}><h1>Title</h1><p>{LONG}</p><p>{LONG}</p></{holder}>
    <div class="sidebar"><p>{LONG}</p></div><section class="comments"><p>{LONG}</p></section></{end}><footer>All</footer></body>"""
    assert main_text(page) == "\n".join(["Title", LONG, LONG])


@pytest.mark.parametrize("name", ["widget-text", "share-price", "notice-period", "form-factor", "search-engine"])
def test_text_in_a_part_whose_name_only_contains_a_telling_word(name):
    page = f"<article><h1>Title</h1><p>{LONG}</p><section class={name}><p>{LONG}</p></section><p class={name}>12.40</p></article>"
    assert main_text(page) == f"Title\n{LONG}\n{LONG}\n12.40"


@pytest.mark.parametrize("name", ["share-bar", "related-posts", "cookie-notice", "sidebar-text", "comment-text", "ad-slot-3", "newsletter-box"])
def test_parts_of_the_article_that_are_none_by_name(name):
    assert main_text(f"<article><h1>Title</h1><p>{LONG}</p><div class={name}><p>{LONG}</p></div></article>") == f"Title\n{LONG}"


def test_density_alone_finds_the_article():
    """No element or name of this page tells what it is."""
    links = "".join(f"<div><a href=/{i}>Some other story {i}</a></div>" for i in range(30))
    small = "".join(f"<div><span>{i}</span><a href=/up/{i}>up</a><a href=/down/{i}>down</a></div>" for i in range(30))
    page = f"<body><div>{links}</div><div>{small}</div><div><p>{LONG} {LONG}</p><p>{LONG}</p><p>{LONG} {LONG}</p></div><div>{links}</div></body>"
    assert main_text(page) == f"{LONG} {LONG}\n{LONG}\n{LONG} {LONG}"


def test_long_comments_are_no_wrapper():
    page = f"<div><h1>Title</h1><p>{LONG}</p></div><div class=comments>" + f"<article class=comment><p>{LONG}</p></article>" * 20 + "</div>"
    assert main_text(page) == f"Title\n{LONG}"


def test_very_long_page():
    assert main_text("<p>a b</p>" * 50_000).count("\n") == 49_999


def test_url_verdicts(spark):
    urls = [None, "", "no scheme", "HTTP://A.Example.NET/en/1", "http://example.net/en", "http://b.net/x?y=/en/", "http://b.net",
            "https://xnet/", "https://c.example.com/de/4#a", "https://example.com/fr/4", "https://d.org/fr/", "https://D.org/de/2"]
    rows = judged_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).orderBy("page_id").collect()
    assert [(r["host"], r["path"], r["rule"], r["verdict"]) for r in rows] == [
        ("", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"),
        ("a.example.net", "/en/1", "example.net/en/", "allow"), ("example.net", "/en", "net/", "block"),
        ("b.net", "/x", "net/", "block"), ("b.net", "", None, "allow"), ("xnet", "/", None, "allow"),
        ("c.example.com", "/de/4", "example.com/de/", "block"), ("example.com", "/fr/4", None, "allow"),
        ("d.org", "/fr/", "org/fr/", "allow"), ("d.org", "/de/2", None, "allow")]


def test_template_learns_from_rules(spark):
    from cohortkit.llm.url_templates import Rule

    rules = tuple(Rule("block", f"shop.org/item/{i}/") for i in range(20))
    urls = [f"http://shop.org/item/{i}/view" for i in range(30)] + [f"http://shop.org/news/{i}/view" for i in range(30)]
    rows = judged_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).collect()
    assert {r["verdict"] for r in rows if "/item/" in r["path"]} == {"block"}
    assert {r["verdict"] for r in rows if "/news/" in r["path"]} == {"allow"}


def test_branches_without_rules_join_siblings_that_go_on_alike(spark):
    """Shops under one host: rules block some, and others built the same way follow; articles don't."""
    from cohortkit.llm.url_templates import Rule

    rules = tuple(Rule("block", f"host.org/shop-{chr(97 + i)}/") for i in range(20))
    urls = [f"http://host.org/shop-{chr(97 + i % 26)}{'x' * (i // 26)}/offer/{i}" for i in range(78)]
    urls += [f"http://host.org/author-{chr(97 + i % 26)}{'x' * (i // 26)}/article/{i}" for i in range(78)]
    rows = judged_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).collect()
    assert {r["verdict"] for r in rows if "/offer/" in r["path"]} == {"block"}
    assert {r["verdict"] for r in rows if "/article/" in r["path"]} == {"allow"}
    assert sum(r["rule"] is None for r in rows if r["verdict"] == "block") == 58


def test_archive_round_trip(spark, tmp_path):
    pages = [(i, f"http://a.org/{i}\r\nX: é %", "é" * 60 if i % 3 else f"<p>{i}</p>") for i in range(40)]
    pages += [(40, None, None), (41, "http://a.org", ""), (42, "u", "long " * 200_000), (42, "u", "long " * 200_000)]
    write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), f"file://{tmp_path}/a", roll_bytes=2000)
    rows = read_archive(spark, f"file://{tmp_path}/a").collect()
    stored = {r["page_id"]: bytes(r["payload"]) for r in rows if r["record_type"] == "response"}
    assert len(rows) == len(pages) and {r["url"] for r in rows} == {u for _, u, _ in pages}
    for r in rows:
        html = next(h for i, _, h in pages if i == r["page_id"]) or ""
        assert stored[r["page_id"] if r["refers_to"] is None else r["refers_to"]] == html.encode()
        assert (r["record_type"], r["refers_to"]) == (("revisit", 1) if html[:1] == "é" and r["page_id"] > 1 else ("response", None))


def test_archive_is_the_same_in_every_run(spark, tmp_path):
    pages = spark.createDataFrame([(i, "u", f"page {i}") for i in range(50)], "page_id long, url string, html string")
    first, second = ({r["file"]: r["sha256"] for r in write_archive(pages, f"file://{tmp_path}/{n}", 3000).collect()}
                     for n in (1, 2))
    assert first == second and len(first) > 1
    for name, digest in first.items():
        data = (tmp_path / "1" / name).read_bytes()
        assert hashlib.sha256(data).hexdigest() == digest and gzip.decompress(data).startswith(b"WARC/1.1\r\n")


def test_many_pages_give_the_same_files(spark, tmp_path):
    """More rows than a range sampler takes, read in a different order and by several tasks."""
    pages = spark.range(60_000).selectExpr("id % 59990 as page_id", "'u' as url", "repeat(sha2(string(id % 59990), 256), 4) as html", "1 as payload")
    first = write_archive(pages, f"file://{tmp_path}/1").collect()
    second = write_archive(pages.repartition(13), f"file://{tmp_path}/2").collect()
    assert sorted(first) == sorted(second) and len({r["file"] for r in first}) == len(first) > 4
    read = read_archive(spark, f"file://{tmp_path}/1")
    assert read.rdd.getNumPartitions() == 4
    assert read.count() == 60_000 and read.select("page_id").distinct().count() == 59_990


def test_repeated_ids_keep_their_own_size_and_digest(spark, tmp_path):
    long = "long " * 40
    pages = [(1, long), (2, long), (2, "other " * 30), (2, long), (3, "other " * 30), (None, "x"), (None, None)]
    write_archive(spark.createDataFrame([(i, "u", h) for i, h in pages], "page_id long, url string, html string"), f"file://{tmp_path}/a")
    rows = [(r["page_id"], r["record_type"], r["refers_to"], r["payload_bytes"], r["payload_digest"])
            for r in read_archive(spark, f"file://{tmp_path}/a").collect()]
    refers = [None, 1, None, 1, 2, None, None]
    assert sorted(rows, key=str) == sorted(
        ((i, "response" if to is None else "revisit", to, len(h or ""), hashlib.sha256((h or "").encode()).hexdigest())
         for (i, h), to in zip(pages, refers, strict=True)), key=str)
    names = [line for f in (tmp_path / "a").glob("*.warc.gz") for line in gzip.decompress(f.read_bytes()).split(b"\r\n")
             if line.startswith(b"WARC-Record-ID")]
    assert len(set(names)) == len(pages)


def test_empty_tables(spark, tmp_path):
    none = spark.createDataFrame([], "page_id long, url string, html string")
    assert judged_urls(none).count() == 0
    write_archive(none, f"file://{tmp_path}/none")
    assert read_archive(spark, f"file://{tmp_path}/none").count() == 0
