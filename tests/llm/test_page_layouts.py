"""Articles of pages with common and malformed layouts; the pages are made up."""

from __future__ import annotations

import time

import pytest

from stationlab.llm.html_extraction import DEEPEST, article_text, best_path, page_blocks
from tests.llm.test_corpus_operators import sentence

LONG = sentence(80, 60)


def article(page: str) -> str:
    blocks = page_blocks(page)
    return article_text(blocks, best_path(blocks)[0])


@pytest.mark.parametrize("page,text", [
    (f"<article><header><h1>Title</h1></header><p>{LONG}</p></article>", f"Title\n\n{LONG}"),
    (f"<body><header><p>Site</p></header><div><p>{LONG}</p></div></body>", LONG),
    (f"<body><div class=a><p>{LONG}</p></div><div class=b>The end.</div></body>", f"{LONG}\n\nThe end."),
    (f"<body><div class=a><p>{LONG}</p></div><div class=b>© 2020 Somebody</div></body>", LONG),
    (f"<body><form id=f><div><h1>Title</h1><p>{LONG}</p></div></form></body>", f"Title\n\n{LONG}"),
    (f"<body><div><p>{LONG}</p><form><p>Your name</p></form></div></body>", LONG),
    (f"<article><p>{LONG}</p><div class='research related'><p>{LONG}</p></div></article>", f"{LONG}\n\n{LONG}"),
    (f"<article><p>{LONG}</p><div class=related><a href=/>Other article</a></div></article>", LONG),
    (f"<article><p title=it's>{LONG}</p><p>This isn't lost.</p></article>", f"{LONG}\n\nThis isn't lost."),
    (f"<article><p>{LONG}</p></article><div class=commentlist><p>{LONG}</p><p>{LONG}</p></div>", LONG),
    (f"<body><div class=commentary><p>{LONG}</p></div></body>", LONG),
    (f"<body>{'<div>' * 2 * DEEPEST}<p>{LONG}</p>{'</div>' * 2 * DEEPEST}<p>Then</p></body>", LONG),
])
def test_layouts(page, text):
    assert article(page) == text


@pytest.mark.parametrize("part", ['<a "', "<a ", '<a ="', "<!", "<!-- ", "<p title='", "<div>x", "<div></p>", "</div>", "<p>&"])
def test_a_megabyte_of_malformed_tags_takes_seconds(part):
    begin = time.process_time()
    article(part * (1_000_000 // len(part)))
    assert time.process_time() - begin < 10  # scanning anything twice would take an hour
