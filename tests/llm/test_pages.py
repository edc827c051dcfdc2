"""Main texts of malformed pages, old page layouts and odd tables."""

import random
import time

import pytest

from postlens.llm.main_text import extract_main_text, main_text

TEXT = "A sentence of a made-up article that goes on for a while. " * 8
BODY = f"<p>{TEXT}</p><p>{TEXT}</p>"
READ = f"{TEXT.strip()}\n\n{TEXT.strip()}"


@pytest.mark.parametrize("page", [f"<![foo[bar]]>{BODY}", f"{BODY}<![", f"{BODY}<![CDATA[x", f"<!-- x -->{BODY}<!", f"{BODY}</"])
def test_malformed_sections_do_not_end_the_text(page):
    assert main_text(page).startswith(READ)


@pytest.mark.parametrize("page", [
    f"<body><form action=x><div><h1>Head</h1>{BODY}</div><input name=state></form>",
    f"<main><header><h1>Head</h1></header>{BODY}</main>",
    f"<div><header><h1>Head</h1></header>{BODY}</div>",
    f"<header><h1>Site</h1></header><div><h1>Head</h1>{BODY}</div><form>Join our letter <input></form>",
    f"<div><header><h1>Site</h1><ul><li><a href=/>Home</a></ul></header><div><h1>Head</h1>{BODY}</div></div>",
])
def test_forms_and_headers_stay_only_with_the_article(page):
    assert main_text(page) == f"Head\n\n{READ}"


def test_damaged_pages_never_raise():
    rng = random.Random(1)
    bits = ["<div>", "</div>", "<p>", "<![", "<!--", "-->", "<!", "<?", ">", "<", "&#", "&#xFFFFFFF;", '"', "=", "<a href=", "</", "<script>",
            "<style>", "<title>", "text ", "\x00", "<form>", "</form>", "<header>", "<h1>", "<td>", "]]>", "<article>", "<svg><![CDATA["]
    for _ in range(5000):
        main_text("".join(rng.choices(bits, k=rng.randint(1, 14))))


def test_end_tags_without_a_start_take_little_time():
    start = time.perf_counter()
    main_text("<div>" * 20_000 + "</ul>" * 20_000)
    assert time.perf_counter() - start < 10


def test_odd_tables_of_pages(spark):
    rows = [(1, "u", f"<h1>Head</h1>{BODY}", "clash"), (1, "u", f"<h1>Head</h1>{BODY}", "clash"), (None, None, None, None), (2, None, "", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = [tuple(r) for r in extract_main_text(pages).collect()]
    text = f"Head\n\n{READ}"
    assert got == [(1, "u", text, len(text))] * 2 + [(None, None, "", 0), (2, None, "", 0)]
    assert extract_main_text(pages.limit(0)).count() == 0
