"""The main text of web pages, found by composite text density.

Prose has many characters for each tag and few links; menus and lists of links have the opposite. After F. Sun, D. Song and
L. Liao, "DOM based content extraction via text density" (SIGIR 2011), every node of a page gets its characters per tag,
adjusted by its share of links. The node whose children's densities have the largest sum holds the main text, and the
smallest density on its path up to the body is the threshold for parts that stand beside that path.

What a page itself marks as something else (menus, forms, adverts, comments and so on) is left out first, by element or by
the words of its class, id and role: a short article would otherwise lose against a long notice.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.page_tree import INLINE, Tree

#: Elements that are never part of an article.
DROPPED = frozenset(
    "head script style noscript template iframe object svg math canvas audio video button select textarea input datalist dialog nav aside footer menu"
    " noembed noframes xmp".split()
)
#: Elements that are left out unless they hold the article or, in an article, its headline.
DOUBTFUL = frozenset(["header", "form"])
#: Words of class, id and role that mark other things than an article; those with a star begin longer words too.
LABELS = (
    "ad ads adsbygoogle advert* alert* banner* breadcrumb* captcha comment comments commentlist complementary consent contentinfo cookie* dialog discussion"
    " disqus* footer gdpr login masthead menu* modal nav navbar navigation newsletter* notice notices notification* outbrain pager pagination popup* promo*"
    " recommended related replies respond share sharing sidebar* signup skip social sponsor* subscribe* subscription taboola* toolbar widget*".split()
)
_LABEL = re.compile(r"(?<![a-z0-9])(?:%s)(?![a-z0-9])" % "|".join(x.replace("*", "[a-z]*") for x in LABELS))
_HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_HEADINGS = frozenset(["h1", "h2", "h3", "h4", "h5", "h6"])


def _left_out(tree: Tree) -> list[bool]:
    """For each node whether it, or what it stands in, is something else than an article."""
    n = len(tree)
    article = [name in ("article", "main") for name in tree.name]  # it holds one or is one
    headline = [name == "h1" for name in tree.name]
    within = article.copy()
    for node in range(n - 1, 0, -1):
        article[tree.parent[node]] |= article[node]
        headline[tree.parent[node]] |= headline[node]
    for node in range(1, n):
        within[node] |= within[tree.parent[node]]
    out = [False] * n
    for node in range(1, n):
        up, name = tree.parent[node], tree.name[node]
        if out[up] or name in DROPPED:
            out[node] = True
        elif name and name not in ("html", "body"):
            spared = article[node] and name != "article" or within[up] and headline[node]
            if name in DOUBTFUL and not spared:
                out[node] = True
            elif tree.attributes[node]:
                labelled = _LABEL.search(tree.attribute(node, "class", "id", "role").replace("_", "-"))
                unseen = tree.attribute(node, "hidden") or _HIDDEN.search(tree.attribute(node, "style")) or "true" in tree.attribute(node, "aria-hidden")
                out[node] = bool(labelled and not spared or unseen)
    return out


def _densities(tree: Tree, out: list[bool]) -> list[float]:
    """Composite text density of every node that is left."""
    n = len(tree)
    chars, tags, link_chars, link_tags = ([0] * n for _ in range(4))
    in_link = [False] * n
    for node in range(1, n):
        in_link[node] = in_link[tree.parent[node]] or tree.name[node] == "a"
        if not out[node] and not tree.name[node]:
            chars[node] = len("".join(tree.text[node].split()))
            link_chars[node] = chars[node] * in_link[node]
    for node in range(n - 1, 0, -1):
        if not out[node]:
            up, tag = tree.parent[node], tree.name[node] != ""
            chars[up] += chars[node]
            link_chars[up] += link_chars[node]
            tags[up] += tags[node] + tag
            link_tags[up] += link_tags[node] + (tag and in_link[node])
    body_links = max(link_chars[0], 1) / max(chars[0], 1)

    def density(node: int) -> float:
        c, t, lc, lt = (max(x[node], 1) for x in (chars, tags, link_chars, link_tags))
        base = math.log(c / max(chars[node] - link_chars[node], 1) * lc + body_links * c + math.e)
        return c / t * math.log(c / lc * t / lt + 1) / math.log(base)

    return [density(node) if chars[node] else 0.0 for node in range(n)]


def _outermost_articles(tree: Tree, out: list[bool], top: int) -> list[int]:
    """The article elements inside top that no other article holds."""
    state, found = {top: True}, []
    for node in range(top + 1, len(tree)):
        if state.get(tree.parent[node]) and not out[node]:
            state[node] = tree.name[node] != "article"
            if not state[node]:
                found.append(node)
    return found


def _article(tree: Tree, out: list[bool]) -> list[int]:
    """The nodes, in page order, whose contents are the main text."""
    density = _densities(tree, out)
    total = [0.0] * len(tree)
    for node in range(1, len(tree)):
        total[tree.parent[node]] += density[node]
    best = max(range(len(tree)), key=total.__getitem__)
    path = [best]
    while path[-1]:
        path.append(tree.parent[path[-1]])
    around = [node for node in path if tree.name[node] == "article"]
    if around:  # the page says where the article ends
        return around[-1:]
    below = _outermost_articles(tree, out, best)
    if len(below) == 1:
        return below
    threshold = min((density[node] for node in path if tree.name[node] not in ("#page", "html")), default=0.0)
    on_path, beside = set(path), {best}
    for node in range(1, len(tree)):
        if tree.parent[node] in on_path and tree.parent[node] != best and node not in on_path and not out[node]:
            if density[node] >= threshold > 0 or tree.name[node] in _HEADINGS:
                beside.add(node)
    return sorted(beside)


def main_text(page: str | None) -> str:
    """The main text of a page, one line for each block."""
    tree = Tree(page or "")
    out = _left_out(tree)
    chosen = set(_article(tree, out))
    inside, blocks, block = [False] * len(tree), [[]], [0] * len(tree)
    # a block ends where an element that isn't inline begins or ends, so a run's block is its nearest such element, anew after each other one
    last = None
    for node in range(len(tree)):
        up, name = tree.parent[node], tree.name[node]
        inside[node] = (inside[up] or node in chosen) and not out[node]
        block[node] = block[up] if not name or name in INLINE else node
        if name and name not in INLINE:
            last = None
        elif inside[node]:
            if block[node] != last:
                blocks.append([])
                last = block[node]
            blocks[-1].append(" " if name == "br" else tree.text[node])
    lines = (" ".join("".join(parts).split()) for parts in blocks)
    return "\n".join(line for line in lines if line)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """One row per page: page_id, url, text and n_chars (its code points).

    pages: page_id, url, html; other columns are ignored. The text is the page's article without menus, headers, footers,
    sidebars, notices, adverts, forms, scripts, styles and reader comments. Character references are decoded, white space
    within a block is one space, and each block that has text is a line. Nothing else is shortened or dropped. A page
    without html or without an article has an empty text; repeated rows are treated alike.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py()) for page in batch["html"]]
            yield pa.RecordBatch.from_arrays(
                [batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"],
            )

    columns = "page_id long, url string, text string, n_chars long"
    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string")).mapInArrow(extract, columns)
