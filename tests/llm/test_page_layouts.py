"""Pages of several made-up layouts, and texts with letters that only look like those of keywords."""

import time

import pytest

from larder.llm.extraction import main_text
from larder.llm.secrets import find_secrets

PROSE = "This is the story of a town by the sea and of the people who lived there when the boats were still made of wood. " * 3
REPLY = "I was there as well and it was not like that at all, but they will not have it said in any of the papers. " * 30


@pytest.mark.parametrize("page", [
    "<main><article><h1>Title</h1><p>{a}</p></article><section id=comments><p>{c}</p></section></main>",
    '<article><h1>Title</h1><p>{a}</p><div class="post comments-area"><p>{c}</p></div></article>',
    '<div class="content no-comments"><h1>Title</h1><p>{a}</p></div><ol class="comment-list"><li><article class="comment"><p>{c}</p></article></li></ol>',
    '<body class="has-comments"><div><h1>Title</h1><p>{a}</p></div><div id="disqus_thread"><p>{c}</p></div></body>',
    "<article><a name=top><h1>Title</h1><p>{a}</p></article>",
    "<article><h1 title=it's>Title</h1><p>{a}</p></article>",
    '<article><h1 data-x="a > b" class=\'x"y\'>Title</h1><p>{a}</p></article><nav>it\'s</nav>',
])
def test_article_without_reader_comments(page):
    assert main_text(page.format(a=PROSE, c=REPLY)) == f"Title\n{PROSE.strip()}"


def test_broken_pages_take_linear_time():
    began = time.process_time()
    for piece in ('<p a="x>', "<p <p ", "<!", "</ ", "<script ", "<p a='", '="', "<a href=\"'>", "<div class=" + "a-" * 50 + ">"):
        main_text(piece * (600_000 // len(piece)))
    assert time.process_time() - began < 60


def test_keywords_are_plain_letters(spark):
    texts = ["to\u212aen = abcdefghijklmnop", "pa\u017fsword: abcdefghijklmnop token", "TOKEN = abcdefghijklmnop"]
    got = find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).orderBy("doc_id").collect()
    assert [len(r.secrets) for r in got] == [0, 0, 1]
