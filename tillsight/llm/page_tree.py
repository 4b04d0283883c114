"""The element tree of a web page, built in one pass over its markup, well formed or not."""

from __future__ import annotations

import html
import re

#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is text up to their own end tag, whatever it looks like.
RAW = {name: re.compile(f"</{name}(?=[\\s/>])", re.I) for name in "script style title textarea xmp iframe noembed noframes".split()}
#: Elements that run on within a line; all others begin a new block.
INLINE = frozenset(
    "a abbr acronym audio b bdi bdo big br button canvas cite code data del dfn em font i iframe img input ins kbd label map mark math meter nobr"
    " noscript object output picture progress q rp rt ruby s samp script select small span strike strong style sub sup svg template textarea time"
    " tt u var video wbr".split()
)
#: For elements whose end tag may be left out: which open elements their start tag ends, and where the search for them stops.
_ENDS = {
    "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "option": ("option",), "tr": ("tr", "td", "th"), "td": ("td", "th"),
    "th": ("td", "th"), "tbody": ("tr", "td", "th", "thead", "tbody"), "tfoot": ("tr", "td", "th", "thead", "tbody"), "body": ("head",),
}
_STOPS = frozenset("ul ol dl table select body html".split())

_NAME = re.compile(r"[a-zA-Z][^\s/>]*")
_REST = re.compile(r"""(?:[^>"']++|"[^"]*+"|'[^']*+')*+>""")
_ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))|(?<!\S)(hidden)(?!\S)""")


class Tree:
    """Nodes in page order, each after its parent; node 0 holds the page.

    name: the element's name, or '' for a run of text. parent: index of the parent. attributes: raw text of the start
    tag's attributes. text: a run's characters, references decoded.
    """

    def __init__(self, page: str):
        self.name, self.parent, self.attributes, self.text = ["#page"], [0], [""], [""]
        self._open, self._count = [0], {}
        self._read(page)

    def __len__(self) -> int:
        return len(self.name)

    def attribute(self, node: int, *names: str) -> str:
        """The values of these attributes, in lower case."""
        found = _ATTRIBUTE.findall(self.attributes[node]) if self.attributes[node] else ()
        return " ".join(a or b or c or flag for name, a, b, c, flag in found if (name or flag).lower() in names).lower()

    def _add(self, name: str, attributes: str = "", text: str = "") -> int:
        self.name.append(name)
        self.parent.append(self._open[-1])
        self.attributes.append(attributes)
        self.text.append(text)
        return len(self.name) - 1

    def _push(self, name: str, attributes: str) -> None:
        self._open.append(self._add(name, attributes))
        self._count[name] = self._count.get(name, 0) + 1

    def _pop(self, to: int) -> None:
        """Close open elements until ``to`` are left."""
        for node in self._open[to:]:
            self._count[self.name[node]] -= 1
        del self._open[to:]

    def _end_open(self, names: tuple[str, ...], stops) -> None:
        """Close the open elements of these names that no open element in stops holds."""
        if not any(self._count.get(name) for name in names):
            return
        at = keep = len(self._open)
        while at > 1 and not stops(self.name[self._open[at - 1]]):
            at -= 1
            if self.name[self._open[at]] in names:
                keep = at
        if keep < len(self._open):
            self._pop(keep)

    def _start(self, name: str, attributes: str) -> None:
        if name not in INLINE:  # a paragraph ends where the next block begins
            self._end_open(("p",), lambda other: other not in INLINE and other != "p")
        if name in _ENDS:
            self._end_open(_ENDS[name], lambda other: other in _STOPS and other != name)
        if name == "a":  # links don't nest
            self._end_open(("a",), lambda other: other not in INLINE)
        if name in VOID:
            self._add(name)
        else:
            self._push(name, attributes)

    def _end(self, name: str) -> None:
        if self._count.get(name):
            at = len(self._open) - 1
            while self.name[self._open[at]] != name:
                at -= 1
            self._pop(at)

    def _read(self, page: str) -> None:
        at, text_from, n = 0, 0, len(page)
        while True:
            mark = page.find("<", at)
            mark = n if mark < 0 else mark
            following = page[mark + 1 : mark + 2]
            closing = following == "/"
            name = _NAME.match(page, mark + 1 + closing)
            if mark < n and not name and following not in ("!", "?", "/"):
                at = mark + 1  # a plain character
                continue
            if text_from < mark:
                self._add("", text=html.unescape(page[text_from:mark]))
            if mark == n:
                return
            if page.startswith("<!--", mark):
                stop = page.find("-->", mark + 2)
                at = n if stop < 0 else stop + 3
            elif not name:
                stop = page.find(">", mark)
                at = n if stop < 0 else stop + 1
            else:
                rest = _REST.match(page, name.end())
                stop = rest.end() if rest else page.find(">", name.end()) + 1
                at = stop or n
                kind = name.group().lower()
                if closing:
                    self._end(kind)
                else:
                    self._start(kind, page[name.end() : at - 1])
                    if kind in RAW:
                        end = RAW[kind].search(page, at)
                        stop = end.start() if end else n
                        self._add("", text=html.unescape(page[at:stop]) if kind == "title" else page[at:stop])
                        at = stop
            text_from = at
