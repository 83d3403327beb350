import gzip
import hashlib
import random
import time

from routelens.llm import html_text, url_filter, warc
from routelens.llm.frames import shared_folder

PAGE = """<html><body class="has-sidebar"><nav><a href="/">Home</a></nav><div class="cookie-notice">We use it.</div>
<article><header><h1>A &lt;title&gt;</h1></header><p>First<br> line &amp; more.<script>var t = "</p>";</script>
<p>Tiny.</p><aside>Related</aside><div class="comments"><p>Nice one</p></div></article>
<footer>&copy; someone</footer><b"""


def test_article_without_its_surroundings():
    assert html_text.main_text(PAGE) == "A <title>\nFirst line & more.\nTiny."
    prose = "This is the story of a man who was in the house and it is long. " * 3
    plain = f"<div><a href='/'>Start page</a></div><h2>Short</h2><p>{prose}</p><p>Tiny.</p><ul><li><a>One</a></li></ul>"
    assert html_text.main_text(plain) == f"Short\n{prose.strip()}\nTiny."
    assert [html_text.main_text(t) for t in (None, "", "text", "<p")] == ["", "", "text", ""]


def test_article_survives_what_encloses_it():
    prose = "This is the story of a man who was in the house and it is long. " * 3
    article = f"<article><p>{prose}</p><form>Your name</form></article>"
    for page in (
        f"<html><head><title>T</title><body>{article}</body></html>",
        f"<head><meta charset=utf-8><p>{prose}</p>",
        f"<body><form action='/'><div>Menu</div>{article}</form></body>",
        f"<body><div class='content-with-sidebar'><main><p>{prose}</p></main></div></body>",
        f"<body>{article}<div class='related'><article><p>{prose * 2}</p></article></div></body>",
        f"<body><p>{prose}</p><div class='related'><article>A teaser</article></div></body>",
    ):
        assert html_text.main_text(page) == prose.strip()


def test_article_survives_its_own_names_and_missing_end_tags():
    prose = ("This is the story of a man who was in the house and it is long. " * 3).strip()
    russian = ("Это рассказ о человеке, который долго жил в старом доме у реки. " * 3).strip()
    for page, text in (
        (f"<article class='post category-advertising tag-cookies'><p>{prose}</p></article>", prose),
        (f"<div class='post comments-open'><p>{prose}</p><div class='comments'><p>{prose}</p></div></div>", prose),
        (f"<p class=notice>We use it.<p>{prose}", prose),
        (f"<ul><li class=notice>We use it.<li>{prose}</ul>", prose),
        (f"<div><p>{russian}</p></div>", russian),
        (f"<article><p>{russian}</p><p><a href='/'>{russian}</a></p></article>", f"{russian}\n{russian}"),
        (f"<article><p>{prose}</p><p><a href='/'>{prose}</a></p><ul><li><a href='/'>Next</a></ul></article>", f"{prose}\n{prose}"),
        (f"<article><p>{prose}</p><article class='comment'><p>{prose}</p></article></article>", prose),
        (f"<table><tr><td><p>{prose}<td class=ad>Buy it</table>", prose),
    ):
        assert html_text.main_text(page) == text, page


def test_stray_end_tags_take_linear_time():
    def seconds(n):
        start = time.process_time()
        assert html_text.main_text("<b><p>" + "<span>" * n + "</b>" * n + "word") == "word"
        return time.process_time() - start

    seconds(1_000)
    assert seconds(80_000) < 20 * seconds(10_000)


def test_page_texts_keep_every_row(spark):
    pages = spark.createDataFrame([(1, None, PAGE), (1, None, PAGE), (2, "u", None)], "page_id bigint, url string, html string")
    assert sorted((r.page_id, r.n_chars) for r in html_text.page_texts(pages).collect()) == [(1, 34), (1, 34), (2, 0)]


def test_urls_follow_the_longest_rule_and_then_the_model(spark):
    urls = ["http://A.Example.org/en/1x", "https://b.org/x?y", "http://example.org", None, "no url", "http://win-casino.net/a", "http://garden.net/a"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    labelled = [(f"http://{w}{i}.net/", "casino" in w) for i in range(5) for w in ("casino", "my-casino", "garden", "news")]
    model = url_filter.train(spark.createDataFrame([*labelled, (None, True)], "url string, blocked boolean"))
    got = {r.page_id: r for r in url_filter.judge_urls(pages, model, ["org/"], ["example.org/en/1"]).collect()}
    assert [(got[i].host, got[i].path, got[i].rule) for i in range(5)] == [
        ("a.example.org", "/en/1x", "example.org/en/1"), ("b.org", "/x", "org/"), ("example.org", "", None), ("", "", None), ("", "", None),
    ]
    assert [got[i].verdict for i in (0, 1, 5, 6)] == ["block", "allow", "block", "allow"]
    assert url_filter.train(spark.createDataFrame([("http://a/", True)], "url string, blocked boolean")) is None
    assert {r.verdict for r in url_filter.judge_urls(pages, None, [], []).collect()} == {"allow"}


def test_archives_give_back_every_page(spark):
    long = "é" * 60
    rows = [(3, "http://a/\r\nx", long), (2, None, long), (5, "u", "short"), (6, "u", "short"), (7, "u", None), (8, "u", "a\r\n\r\nWARC/1.1\r\nb" * 9)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    got = {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in warc.archive_report(pages, shared_folder(pages, "warc")).collect()}
    assert got == {
        i: (len(p := (h or "").encode()), hashlib.sha256(p).hexdigest(), "revisit" if i == 3 else "response", 2 if i == 3 else None)
        for i, _, h in rows
    }


def _record(i, payload):
    head = f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <{i}>\r\nWARC-Payload-Digest: sha256:{hashlib.sha256(payload).hexdigest()}"
    return f"{head}\r\nContent-Length: {len(payload)}\r\n\r\n".encode() + payload + b"\r\n\r\n"


def test_damaged_archives_lose_only_the_damaged_records():
    plain = [_record(i, b"payload %d " % i * 50) for i in range(4)]
    for parts in (plain, [gzip.compress(r) for r in plain]):
        # deliberately damaged in the middle of the second record
        broken = parts[1][: len(parts[1]) // 2] + b"\x00\x01" + parts[1][len(parts[1]) // 2 + 5 :]
        rows = list(warc.read_records(b"".join([parts[0], broken, *parts[2:]])))
        assert [r.get("record_id") for r in rows] == ["<0>", None, "<2>", "<3>"]
        assert (rows[1]["offset"], rows[1]["length"]) == (len(parts[0]), len(broken))
    assert list(warc.read_records(b"")) == []


def test_damage_in_a_member_of_many_records_spares_the_others():
    records = [_record(i, random.Random(i).randbytes(30_000).hex().encode()) for i in range(5)]
    # deliberately damaged: one payload changed before packing
    faulty = gzip.compress(b"".join([records[0], records[1][:-5] + b"?" + records[1][-4:], *records[2:]]))
    rows = list(warc.read_records(faulty))
    assert [r.get("record_id") for r in rows] == ["<0>", None, "<2>", "<3>", "<4>"] and "digest" in rows[1]["problem"]
    # deliberately damaged: the packed data cut off, or its end overwritten, with another member behind it
    packed = gzip.compress(b"".join(records))
    for broken in (packed[: len(packed) // 2], packed[:-8] + b"\x00" * 8):
        rows = list(warc.read_records(broken + gzip.compress(_record(9, b"next"))))
        found = [r["record_id"] for r in rows if "problem" not in r]
        assert found[:2] == ["<0>", "<1>"] and found[-1] == "<9>" and len(found) == len(set(found))
        assert [r["problem"] for r in rows if "problem" in r] == ["damaged gzip member"]
