"""A small HTML reader for landed web pages, used inside Spark tasks.

Spark has no HTML reader, so the page-parsing jobs run this helper in
``mapInPandas`` over (key, html) batches.  It builds a light element tree
with the standard library's ``html.parser`` and answers the few questions the
jobs ask: elements by class, the next sibling element, table rows and cells,
and links.  It returns raw text only; all typing happens afterwards in Spark
expressions.
"""

from __future__ import annotations

from html.parser import HTMLParser

_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Opening one of these closes an open element of the listed kinds inside the same parent.
_IMPLIED_END = {"tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "p": {"p"}, "li": {"li"}}


class Element:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag: str, attrs: dict[str, str], parent: Element | None):
        self.tag, self.attrs, self.children, self.parent = tag, attrs, [], parent

    def classes(self) -> list[str]:
        return (self.attrs.get("class") or "").split()

    def elements(self):
        return [c for c in self.children if isinstance(c, Element)]

    def iter(self):
        """This element and all element descendants, in document order."""
        stack = [self]
        while stack:
            node = stack.pop()
            yield node
            stack.extend(reversed(node.elements()))

    def text(self) -> str:
        parts, stack = [], [self]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                parts.append(node)
            else:
                stack.extend(reversed(node.children))
        return "".join(parts)

    def find_all(self, tag: str | None = None, cls: str | None = None):
        return [e for e in self.iter() if (tag is None or e.tag == tag) and (cls is None or cls in e.classes())]

    def next_element_sibling(self) -> Element | None:
        if self.parent is None:
            return None
        sibs = self.parent.elements()
        i = next(k for k, s in enumerate(sibs) if s is self)
        return sibs[i + 1] if i + 1 < len(sibs) else None


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("#document", {}, None)
        self.stack = [self.root]

    def handle_starttag(self, tag, attrs):
        closes = _IMPLIED_END.get(tag)
        if closes:
            for k in range(len(self.stack) - 1, 0, -1):
                t = self.stack[k].tag
                if t in closes:
                    del self.stack[k:]
                    break
                if t in ("table", "tbody", "thead", "tr") and tag in ("td", "th"):
                    break
                if t in ("table", "tbody", "thead") and tag == "tr":
                    break
        parent = self.stack[-1]
        el = Element(tag, {k: (v or "") for k, v in attrs}, parent)
        parent.children.append(el)
        if tag not in _VOID:
            self.stack.append(el)

    def handle_startendtag(self, tag, attrs):
        parent = self.stack[-1]
        parent.children.append(Element(tag, {k: (v or "") for k, v in attrs}, parent))

    def handle_endtag(self, tag):
        for k in range(len(self.stack) - 1, 0, -1):
            if self.stack[k].tag == tag:
                del self.stack[k:]
                return

    def handle_data(self, data):
        self.stack[-1].children.append(data)


def parse(html: str | None) -> Element:
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.root


def table_rows(table: Element) -> list[list[Element]]:
    """Rows of a table (not of nested tables) as lists of td/th cells."""
    rows = []
    stack = list(reversed(table.elements()))
    while stack:
        el = stack.pop()
        if el.tag == "tr":
            rows.append([c for c in el.elements() if c.tag in ("td", "th")])
        elif el.tag != "table":
            stack.extend(reversed(el.elements()))
    return rows


def first_link(el: Element) -> Element | None:
    for e in el.iter():
        if e.tag == "a" and "href" in e.attrs:
            return e
    return None


def page_slices(batches, pages: int = 100):
    """Cuts batches of pages into smaller ones, so that a task holds the parsed rows of few pages at a time."""
    for pdf in batches:
        for start in range(0, len(pdf), pages):
            yield pdf.iloc[start:start + pages]
