"""Archives, page texts and chat formatting over small made-up rows."""

from __future__ import annotations

import base64
import gzip
import hashlib

from pyspark.sql import functions as F

from tessera.llm import archives, chat, extraction
from tessera.session import scratch_path


def test_archives_give_back_every_page(spark):
    pages = [(1, "http://a/1", "<p>ä</p>"), (2, "http://a/2", "<p>ä</p>"), (2, "http://a/2", "<p>ä</p>"), (3, None, None)]
    pages += [(4, "http://a/\r\n4", ""), (None, "http://a/5", "<p>ä</p>"), (None, "x", "alone"), (7, "x", "a\r\n\r\nb" * 5000)]
    df = spark.createDataFrame(pages, "page_id bigint, url string, html string").withColumn("latest", F.lit(1))
    for least in (0, 5):
        folder = scratch_path(spark, "test-archive")
        index = archives.write_archives(df, folder, least_bytes=least, archive_bytes=200)
        got = archives.read_records(index, folder).collect()
        want = []
        for i, url, html in pages:
            data = (html or "").encode()
            ids = [p[0] for p in pages if (p[2] or "") == (html or "") and p[0] is not None]
            other = max(ids) if ids and max(ids) != i and len(data) >= least else None
            digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
            url = url and url.replace("\r\n", "%0D%0A")
            want.append((i, url, "revisit" if other else "response", other, digest, len(data), None if other else data))
        assert sorted((tuple(r) for r in got), key=str) == sorted(want, key=str)
        one = archives.read_records(index.where("page_id = 7"), folder).collect()
        assert [len(r.payload) for r in one] == [30000]
        assert index.select("archive").distinct().count() > 1


def test_records_are_gzip_members_of_a_warc_file():
    page = {"page_id": 5, "url": "http://a/5", "payload": b"<p>", "payload_digest": "X", "refers_to": None}
    record = gzip.decompress(gzip.compress(archives._record(page)))
    assert record.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n") and record.endswith(b"\r\n\r\n<p>\r\n\r\n")


PAGE = """<!DOCTYPE html><html><head><title>T {0}</title><style>p{{}}</style><script>var a="</p>";</script></head><body>
<header><h1>Site</h1></header><nav><ul><li>Home<li>News</ul></nav><!-- <p>gone</p> -->
<div class="cookie-notice">We use cookies</div><form><input><p>Search</p></form>
<{1}><header><h2>Title &amp; {0}</h2></header><p>First  <b>bold</b><br>line<p>caf&eacute; &lt;{0}&gt;
<div class="ads box">Buy {0}</div><ul><li>one<li>two</ul></{1}>
<div id="comments"><p>A reader wrote a very long comment here, longer than the article itself {0}</p></div>
<aside>More</aside><div>Fixed words</div><footer>&copy; {0}</footer></body></html>"""


def test_main_text_is_what_the_template_leaves(spark):
    pages = [(k, f"http://a.example/{k}", PAGE.format(k, "article")) for k in range(5)]
    pages += [(10 + k, f"http://b.example/{k}", PAGE.format("words " * 30 + str(k), "section")) for k in range(5)]
    pages += [(20, None, None), (21, "no url", ""), (22, "http://c.example", "plain &amp; simple"), (22, "http://c.example", "plain &amp; simple")]
    df = spark.createDataFrame(pages, "page_id bigint, url string, html string").withColumn("region", F.lit("x"))
    rows = extraction.extract_text(df).collect()
    got = {r.page_id: r.text for r in rows}
    assert len(rows) == len(pages)
    for k in range(5):
        assert got[k] == f"Title & {k}\nFirst bold line\ncafé <{k}>\none\ntwo"
        words = "words " * 30 + str(k)
        # Paragraphs that all pages of the host share stay, with or without an article element.
        assert got[10 + k] == f"First bold line\ncafé <{words}>\none\ntwo"
    assert (got[20], got[21], got[22]) == ("", "", "plain & simple")


def extracted(spark, htmls):
    """Texts of made-up pages of one host, in their order."""
    rows = [(k, f"http://a.example/{k}", html) for k, html in enumerate(htmls)]
    found = extraction.extract_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()
    return [r.text for r in sorted(found, key=lambda r: r.page_id)]


def test_names_of_what_holds_the_main_text_do_not_hide_it(spark):
    body = "A story of some length about the number {0}, told in many words"
    for page in (
        f'<body class="right-sidebar"><div>{body}</div><div class="sidebar">More</div></body>',
        f'<body><article class="post comments-open"><p>{body}</p><p class="share">Share</p></article></body>',
        f'<body><div class="has-sidebar"><article><p>{body}</p></article><div id="comments"><article>Nice</article></div></div></body>',
        f'<body><form id="page"><div class="share-page"><div class="text">{body}</div></div></form></body>',
    ):
        for n in (1, 6):
            assert extracted(spark, [page.format(k) for k in range(n)]) == [body.format(k) for k in range(n)], page


def test_one_odd_page_does_not_change_the_template(spark):
    page = "<body><div>Unlabelled words</div><article><p>Story {0}</p></article></body>"
    odd = [None, "", "<body><div>No article here</div></body>", "<body><article>One</article><article>Two</article></body>"]
    got = extracted(spark, [page.format(k) for k in range(8)] + odd)
    assert got == [f"Story {k}" for k in range(8)] + ["", "", "No article here", "One\nTwo"]


def test_blocks_that_say_the_same_on_most_pages_are_no_main_text(spark):
    menu = '<div class="x"><a>Home</a> <a>News</a></div>'
    story = "<p>A story of some length about the number {0}</p><p>Shared words</p>"
    pages = [f"<body><article>{menu if k % 4 else ''}{story.format(k)}{menu if k % 4 else ''}</article></body>" for k in range(12)]
    assert extracted(spark, pages) == [f"A story of some length about the number {k}\nShared words" for k in range(12)]


def test_copies_keep_their_text(spark):
    page = '<body><div class="a"><div class="b"><p>The same story</p><p>on every page</p></div><p>{0}</p></div></body>'
    assert extracted(spark, [page.format("")] * 6) == ["The same story\non every page"] * 6
    for text in extracted(spark, [page.format(k) for k in range(6)]):
        assert text.startswith("The same story\non every page")


def test_chats_can_be_read_back(spark):
    # Made-up turns; some texts hold control strings of the template.
    odd = r"<|end|> <\|text|> \ <|turn|>user<|text|> <| < | $1"
    turns = [(1, 2, "assistant", odd), (1, 1, "user", odd), (1, 3, "assistant", ""), (1, 4, "assistant", None), (1, 5, "user", "bye")]
    turns += [(2, 1, "system", "a\nb"), (3, 1, None, None), (4, 1, "assistant", "x"), (4, 1, "assistant", "x"), (None, 1, "user", "é")]
    df = spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string").withColumn("turns", F.lit(0))
    rows = chat.format_conversations(df).withColumn("back", chat.read_turns(F.col("text"))).withColumn("learned", chat.learned_text(F.col("segments")))
    got = {r.conv_id: r for r in rows.collect()}
    for conv in {t[0] for t in turns}:
        mine = sorted((t[1], t[2] or "", t[3] or "") for t in turns if t[0] == conv)
        assert [tuple(b) for b in got[conv].back] == [t[1:] for t in mine]
        assert got[conv].learned == "".join(t[2] for t in mine if t[1] == "assistant")
        assert "".join(s.text for s in got[conv].segments) == got[conv].text
    assert got[1].text.count(chat.TURN) == 3  # the three texts of the assistant are one turn
    assert chat.format_conversations(df.where("false")).count() == 0
