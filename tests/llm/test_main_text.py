"""Article text of small pages built for the test."""

import pytest

from ledgerloom.llm.main_text import extract_main_text, main_text

SENTENCE = "This is a sentence of the article, long enough to count. "
COMMENT = "I read this article twice, and I must say, it is wrong. "


@pytest.mark.parametrize(("html", "text"), [
    (None, ""), ("", ""), ("<html><head><title>T</title></head><body></body></html>", ""),
    ("plain text only", "plain text only"),
    (f"<article><h1>A &amp; B</h1><p><b>{SENTENCE}<br><p>Two\n  <i>lines</i></p></article><footer>&copy; x</footer>",
     f"A & B\n{SENTENCE.strip()}\nTwo lines"),
    (f"<body><nav><ul><li><a href=/>Home</a><li><a href=/a>About</a></ul></nav><div class='cookie-notice'>We use cookies. {SENTENCE}</div>"
     f"<main><article><header><h1>Title</h1></header><p>{SENTENCE * 3}</p><div class=ad>Buy, buy! {SENTENCE}</div>"
     f"<ul><li>one<li>two</ul></article><section id=comments><h2>Comments</h2><p>{COMMENT * 4}</p></section></main>"
     f"<aside><p>{SENTENCE}</p></aside><form><label>Name</label><p>{SENTENCE}</p></form><script>var t='<p>x</p>';</script></body>",
     f"Title\n{(SENTENCE * 3).strip()}\none\ntwo"),
    (f"<body><div><a href=/>Home</a> <a href=/a>News</a></div><div><div><h2>Head</h2><p>{SENTENCE * 2}</p><p>Short.</p><p>{SENTENCE}</p></div></div>"
     "<div><a href=/i>Imprint</a></div></body>", f"Head\n{(SENTENCE * 2).strip()}\nShort.\n{SENTENCE.strip()}"),
    (f"<div><p>{SENTENCE}</p><div><p>{SENTENCE * 2}</p></div></div>", f"{SENTENCE.strip()}\n{(SENTENCE * 2).strip()}"),
    (f"<body><div><p>{SENTENCE}</p><ul><li>{SENTENCE * 2}<li>{SENTENCE * 2}</ul><p>{SENTENCE}</p></div></body>",
     "\n".join(x.strip() for x in (SENTENCE, SENTENCE * 2, SENTENCE * 2, SENTENCE))),
    (f"<body class='x'><div class='site has-sidebar'><article><p>{SENTENCE}</p></article></div></body>", SENTENCE.strip()),
    (f"<body><div class='post comments-open'><h1>Head</h1><p>{SENTENCE}</p></div><div id='comments'><p>{COMMENT * 3}</p></div></body>", f"Head\n{SENTENCE.strip()}"),
    (f"<body><form action=/><h1>Head</h1><p>{SENTENCE}</p><nav>Menu</nav></form></body>", f"Head\n{SENTENCE.strip()}"),
    (f"<body><form action=/><p>{SENTENCE}</p></form></body>", SENTENCE.strip()),
    ("<p>One <span class='hidden-xs'>wide</span> word, <span class='hidden'>not this</span> here.</p>", "One wide word, here."),
    (f"<body><article><p>{SENTENCE}</p></article><div><p>{COMMENT * 4}</p><p>{COMMENT * 4}</p></div></body>", SENTENCE.strip()),
    (f"<body><article><p>{SENTENCE}</p></article><section class='comments-area'><article class='comment'><p>{COMMENT * 9}</p></article></section></body>", SENTENCE.strip()),
    (f"<body><header><h1>Site</h1></header><div class='content'><h2>Head</h2><p>{SENTENCE * 2}</p></div><div class='site-footer'><p>{SENTENCE}</p></div></body>",
     f"Head\n{(SENTENCE * 2).strip()}"),
    (f"<article><p>{SENTENCE}<p>cut &eacute; <a hre", f"{SENTENCE.strip()}\ncut é"),
])
def test_article_text(html, text):
    assert main_text(html) == text


def test_every_page_gets_a_row(spark):
    rows = [(1, "<p>é one.</p>", "old", 5), (1, "<p>é one.</p>", "old", 5), (None, None, None, None), (2, "<p>" + "long text. " * 100_000, "", 0)]
    got = extract_main_text(spark.createDataFrame(rows, "page_id long, html string, text string, n_chars int")).collect()
    assert sorted(((r.page_id, r.n_chars) for r in got), key=str) == sorted([(1, 6), (1, 6), (None, 0), (2, 1_099_999)], key=str)
    empty = spark.createDataFrame([], "page_id long, url string, html string")
    assert extract_main_text(empty).collect() == []
    assert extract_main_text(empty).columns == ["page_id", "url", "text", "n_chars"]
