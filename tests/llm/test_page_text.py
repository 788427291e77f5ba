"""Main text of web pages. All pages are made up for the tests."""

from __future__ import annotations

import random

import pytest

from parcelworks.llm.page_text import main_text, shared_lines, text_blocks

TOP = "<html><head><title>Shop</title></head><body><div>Our shop</div>"
END = "<div>All rights reserved</div></body></html>"
SCHEMA = "page_id long, url string, html string, host int, blocks string"


def _longest(a, b) -> int:
    table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
    return table[-1][-1]


def test_shared_lines_are_a_longest_common_subsequence():
    draw = random.Random(3)
    for _ in range(2000):
        a, b = ([draw.randrange(5) for _ in range(draw.randrange(14))] for _ in range(2))
        places, rest = shared_lines(a, b), iter(b)
        assert len(places) == _longest(a, b) and places == sorted(set(places)) and all(a[i] in rest for i in places)


@pytest.mark.parametrize("page, blocks", [
    ("<nav>Menu</nav><article><h1>A &amp; B</h1><p><b>One<br>two<p>three\n  four</article><footer>End", ["A & B", "One two", "three four"]),
    ("<article>Text<aside>Side</aside><form>Name <input></form><section class='post-comments'><p>Nice!</section> more</article>", ["Text", "more"]),
    ("<article><header><h1>Title</h1></header><p class='ad'>Buy<p>Body<article>A comment</article></article>", ["Title", "Body"]),
    ("<article class='post has-sidebar'><script>var t='</p>';</script><style>p{}</style><!-- note --><p>Kept</p></article>", ["Kept"]),
    ("<div id='cookie-notice'>We use cookies</div><main><p>Main</p></main><p>Outside</p>", ["Main"]),
    ("<ul><li>one<li>two</ul><table><tr><td>a<td>b</table>&nbsp;<p hidden>no</p>", ["one", "two", "a", "b"]),
    ("1 < 2 & 3 <b>bold</b>", ["1 < 2 & 3 bold"]),
    ("", []),
])
def test_blocks(page, blocks):
    assert text_blocks(page)[1] == blocks


def _texts(spark, pages) -> dict:
    found = main_text(spark.createDataFrame([(*p, 1, "x") for p in pages], SCHEMA)).collect()
    assert len(found) == len(pages) and all(r.n_chars == len(r.text) for r in found)
    return {r.id: r.text for r in found}


def test_lines_shared_with_the_nearest_page_go(spark):
    quote = "<article><p>A common quote</p></article>"
    found = _texts(spark, [
        (1, "http://a.example/x/1", f"{TOP}<p>First story</p><p>In both</p>{END}"),
        (2, "http://a.example/x/2", f"{TOP}<p>Second story</p><p>Long</p>{END}"),
        (3, "http://a.example/x/2?print", f"{TOP}<p>Second story</p><p>Long</p>{END}"),
        (4, "http://b.example/", f"{TOP}<p>Alone</p>{END}"),
        (5, "http://c.example/1", quote), (6, "http://c.example/2", quote),
        (7, None, None), (8, "no address", ""),
    ])
    assert found == {
        1: "First story\nIn both", 2: "Second story\nLong", 3: "Second story\nLong", 4: "Our shop\nAlone\nAll rights reserved",
        5: "A common quote", 6: "A common quote", 7: "", 8: "",
    }


def test_pages_with_and_without_a_marked_article_are_compared(spark):
    found = _texts(spark, [
        (1, "http://a.example/news/1", f"{TOP}<article><p>Story</p><p>A quote</p></article>{END}"),
        (2, "http://a.example/news/2", f"{TOP}<p>Another</p><p>A quote</p>{END}"),
    ])
    assert found == {1: "Story\nA quote", 2: "Another\nA quote"}


def test_the_nearest_page_shares_most_levels_of_the_path(spark):
    found = _texts(spark, [
        (1, "http://a.example/news/1", "<p>News banner line</p><p>Only here</p>"),
        (2, "http://a.example/news/2", "<p>News banner line</p><p>Sale</p>"),
        (3, "http://a.example/shop/1", "<p>Sale</p><p>Shoes</p>"),
        (4, "http://a.example/shop/2", "<p>Sale</p><p>Boots</p>"),
    ])
    assert found == {1: "Only here", 2: "Sale", 3: "Shoes", 4: "Boots"}


def test_long_pages_repeated_rows_and_no_rows(spark):
    long = "<article>" + "<p>line</p>" * 50_000
    assert _texts(spark, [(1, "http://a.example/", long)])[1].count("\n") == 49_999
    assert _texts(spark, [(1, "http://a.example/", "<p>x</p>"), (1, "http://a.example/", "<p>x</p>")]) == {1: "x"}
    assert main_text(spark.createDataFrame([], SCHEMA)).count() == 0
