"""The visible text of web pages, laid out as a reader sees it.

The markup becomes a tree in which omitted end tags are implied.  Everything
that a browser wouldn't show is left out; blocks start on new lines, list items
have their mark and depth, and the cells of a table stand in columns.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tickframe.llm.batches import short_batches

#: Elements without content.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements that browsers don't show.
UNSEEN = {"head", "script", "style", "template", "noscript", "title", "datalist", "object", "iframe", "audio", "video", "canvas", "svg"}
#: Elements that stand on lines of their own, and those with space around them.
BLOCK = {"address", "article", "aside", "body", "dd", "details", "div", "dt", "fieldset", "figcaption", "footer",
         "form", "header", "hr", "html", "legend", "li", "main", "nav", "option", "section", "summary", "caption"}
SPACED = {"blockquote", "dl", "figure", "h1", "h2", "h3", "h4", "h5", "h6", "ol", "p", "pre", "table", "ul"}
#: For each element, those that its start ends, and what they can't reach beyond.
IMPLIED_ENDS = {
    "li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th", "caption"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}), "option": ({"option"}, {"select"}), "body": ({"head"}, set()),
    **{part: ({"thead", "tbody", "tfoot", "tr", "td", "th", "caption"}, {"table"}) for part in ("thead", "tbody", "tfoot")},
}
GONE = re.compile(r"display\s*:\s*none", re.I)
#: Unlike the above, this hides text but not the elements inside that are visible again.
VISIBILITY = re.compile(r"visibility\s*:\s*(visible|hidden|collapse)", re.I)
#: A tag that the page breaks off in.
UNFINISHED = re.compile(r"<[a-zA-Z/!][^<>]*\Z")
#: Deeper elements become siblings.
DEEPEST = 200
#: A table column is padded up to this width; longer cells run over.
WIDEST = 40


class Element:
    def __init__(self, tag: str, hidden: bool = False, shows_text: bool = True) -> None:
        self.tag, self.hidden, self.shows_text, self.parts = tag, hidden or tag in UNSEEN, shows_text, []


class TreeBuilder(HTMLParser):
    """Builds the tree of elements and text."""

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Element("html")
        self.stack = [self.root]
        self.feed(UNFINISHED.sub("", html))
        self.close()

    def _end(self, tags: set[str], bounds: set[str]) -> None:
        """End the outermost open element of ``tags`` inside the nearest of ``bounds``."""
        found = None
        for at in range(len(self.stack) - 1, 0, -1):
            if self.stack[at].tag in bounds:
                break
            if self.stack[at].tag in tags:
                found = at
        if found:
            del self.stack[found:]

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in BLOCK | SPACED:
            self._end({"p"}, {"td", "th", "table", "button"})
        self._end(*IMPLIED_ENDS.get(tag, (set(), set())))
        named = dict(attrs)
        style = named.get("style") or ""
        stated = VISIBILITY.findall(style)
        shows_text = stated[-1].lower() == "visible" if stated else self.stack[-1].shows_text
        element = Element(tag, "hidden" in named or bool(GONE.search(style)), shows_text)
        self.stack[-1].parts.append(element)
        if tag not in VOID and len(self.stack) < DEEPEST:
            self.stack.append(element)

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        for at in range(len(self.stack) - 1, 0, -1):
            if self.stack[at].tag == tag:
                del self.stack[at:]
                return
            if self.stack[at].tag in {"td", "th", "table"} and tag not in {"tr", "table", "tbody", "thead", "tfoot"}:
                return

    def handle_data(self, data: str) -> None:
        self.stack[-1].parts.append(data if self.stack[-1].shows_text else " ")


class Layout:
    """Lines of text as they are written."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.line, self.space, self.indent, self.mark = "", False, "", ""

    def write(self, text: str, verbatim: bool) -> None:
        if verbatim:
            first, *rest = text.split("\n")
            self.line += first
            for more in rest:
                self.end(keep=True)
                self.line = more
            return
        words = text.split()
        if words:
            gap = " " if self.line and (self.space or text[0].isspace()) else ""
            self.line += gap + " ".join(words)
            self.space = text[-1].isspace()
        else:
            self.space |= bool(text)

    def end(self, keep: bool = False) -> None:
        """End the line at hand; an empty one only counts in verbatim text."""
        if self.line or keep:
            self.lines.append((self.indent + self.mark + self.line).rstrip())
            self.mark = " " * len(self.mark)
        self.line, self.space = "", False

    def gap(self) -> None:
        """Leave one empty line, except at the start."""
        self.end()
        if self.lines and self.lines[-1]:
            self.lines.append("")

    def draw(self, element: Element, verbatim: bool = False) -> None:
        for number, part in enumerate(element.parts):
            if isinstance(part, str):
                self.write(part, verbatim)
            elif part.tag == "br":
                self.end(keep=True) if not part.hidden else None
            elif part.hidden:
                continue
            elif part.tag == "table":
                self.gap()
                self.table(part)
                self.gap()
            elif part.tag == "li":
                self.item(element, part, number)
            else:
                around = self.gap if part.tag in SPACED else self.end if part.tag in BLOCK else None
                nested = part.tag in {"ul", "ol"} and bool(self.mark)
                around = self.end if nested else around
                if around:
                    around()
                self.draw(part, verbatim or part.tag in {"pre", "textarea"})
                if around:
                    around()

    def item(self, items: Element, item: Element, at: int) -> None:
        """A list item, marked by its number or a dash and set in by its depth."""
        self.end()
        number = sum(not isinstance(x, str) and x.tag == "li" and not x.hidden for x in items.parts[:at + 1]) if items.tag == "ol" else 0
        outer = self.indent, self.mark
        self.indent, self.mark = self.indent + " " * len(self.mark), f"{number}. " if number else "- "
        self.draw(item)
        self.end()
        self.indent, self.mark = outer

    def table(self, table: Element) -> None:
        """Rows with their cells in columns; text outside cells comes first."""
        rows: list[list[str]] = []
        todo = [table]
        while todo:
            element = todo.pop()
            if element.tag == "tr":
                loose = Element("div")
                loose.parts = [x for x in element.parts if isinstance(x, str)]
                if any(map(str.strip, loose.parts)):
                    self.draw(loose)
                    self.end()
                cells = [x for x in element.parts if not isinstance(x, str) and not x.hidden]
                rows.append([" ".join(" ".join(rendered(cell)).split()) for cell in cells])
            elif element.tag in {"table", "thead", "tbody", "tfoot"}:
                loose = Element("div")
                loose.parts = [x for x in element.parts if isinstance(x, str) or x.tag not in {"tr", "thead", "tbody", "tfoot"}]
                self.draw(loose)
                self.end()
                todo += [x for x in reversed(element.parts) if not isinstance(x, str) and not x.hidden and x.tag in {"tr", "thead", "tbody", "tfoot"}]
        widths: dict[int, int] = {}
        for row in rows:
            for column, cell in enumerate(row):
                widths[column] = max(widths.get(column, 0), len(cell) if len(cell) <= WIDEST else 0)
        for row in rows:
            self.line = "  ".join(cell.ljust(widths[column]) for column, cell in enumerate(row)).rstrip()
            self.end()


def rendered(element: Element) -> list[str]:
    """The lines of an element's visible text."""
    layout = Layout()
    layout.draw(element)
    layout.end()
    return layout.lines


def visible_text(html: str | None) -> str:
    """The visible text of a page; empty for a null or empty page.

    Broken markup is read as far as it goes; it never fails.
    """
    return "\n".join(rendered(TreeBuilder(html).root)).strip("\n") if html else ""


def page_text(spark: SparkSession, html: Column) -> Column:
    """``visible_text`` of a column."""
    short_batches(spark)

    @F.pandas_udf("string")
    def text(pages: pd.Series) -> pd.Series:
        return pages.map(visible_text)

    return text(html)
