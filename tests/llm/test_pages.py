"""Main text of web pages, on small pages made up for the test."""

from __future__ import annotations

import pytest

from tillsight.llm.main_text import extract_main_text, main_text

PROSE = "The river ran low that summer, and the mill stood still for weeks while the town waited for rain."
MENU = "<ul>" + "".join(f'<li><a href="/{i}">Link {i}</a></li>' for i in range(12)) + "</ul>"

PAGES = {
    "article with everything around it": (
        f"""<!DOCTYPE html><html><head><title>T</title><style>p{{x:1}}</style></head><body class="no-sidebar"><header><h1>Site</h1></header>
        <nav>{MENU}</nav><!-- <p>old</p> --><div class="ad-box">Buy now!</div><article><header><h1>Low  water</h1></header>
        <p>Short.</p><p>{PROSE} A &amp; B &lt;c&gt; caf&eacute;<script>var t = "</p>";</script> end.</p><aside>See also</aside>
        <form>Your vote <input></form><ul><li>one<li>two</ul><footer>By us</footer></article>
        <section id="comments"><article class="comment"><p>{PROSE * 9}</p></article></section><footer>&copy;</footer></body></html>""",
        ["Low water", "Short.", f"{PROSE} A & B <c> café end.", "one", "two"],
    ),
    "no article element": (
        f"""<body><div id=top>{MENU}</div><div class=page><h1>Mill</h1><div><p>{PROSE}</p><p>{PROSE}<p>{PROSE}</div></div>
        <div>{MENU}</div><div class="cookie-notice">{PROSE * 5}</div></body>""",
        ["Mill", PROSE, PROSE, PROSE],
    ),
    "page in a form": (f"<body><form><main><h1>A</h1><p>{PROSE}</p></main></form></body>", ["A", PROSE]),
    "tiny article beside loose text": ("<body><div>Loose words beside it, quite a few of them</div><article><p>Hi</p></article></body>", ["Hi"]),
    "unclosed markup": (f"<article><h1>A</h1><p><b>{PROSE}<br><p>5 < 6 and a<br>b <i>c</i>d<!-- never closed <p>x", ["A", PROSE, "5 < 6 and a b cd"]),
    "table": ("<article><table><tr><td>a<td>b<tr><td>c</table></article>", ["a", "b", "c"]),
    "hidden": ('<article><p>seen</p><p hidden>no</p><p style="display: none">no</p></article>', ["seen"]),
    "plain text": ("just  words", ["just words"]),
    "cut off in a tag": ('<article><p>whole</p><a href="x', ["whole"]),
    "no article text": (f"<body><nav>{MENU}</nav><article></article><footer>x</footer></body>", []),
    "empty": ("", []),
    "missing": (None, []),
}


@pytest.mark.parametrize("name", PAGES)
def test_main_text(name):
    page, lines = PAGES[name]
    assert main_text(page).split("\n") == (lines or [""])


def test_deep_and_long_pages_take_linear_time():
    for page in ("<b>" * 50_000 + "x", "<div>" * 50_000 + "y", "<p>a" * 50_000, "</i>" * 50_000, "<!--" * 50_000, "<a '" * 50_000, "<td><b>" * 30_000):
        main_text(page)


def test_one_row_per_page(spark):
    rows = [(i, f"u{i}", page, "x") for i, (page, _) in enumerate(PAGES.values())] + [(0, None, None, "x"), (None, None, "a\nb", "x"), (None, None, "a\nb", "x")]
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()
    assert sorted((r.page_id or -1, r.url or "", r.text, r.n_chars) for r in found) == sorted(
        (i or -1, u or "", main_text(h), len(main_text(h))) for i, u, h, _ in rows
    )
    assert extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
