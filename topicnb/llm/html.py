"""Text of web pages as a reader sees it: blocks apart, lists marked, table columns aligned.

Pages are parsed into a tree, closing the elements whose end tags HTML lets authors
leave out. Elements that are not displayed are skipped, and the rest is laid out.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicnb.llm.columns import table

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = set("head title script style template noscript iframe object datalist audio video canvas desc defs metadata annotation annotation-xml".split())
#: Blocks with a blank line around them, and those that only start on a new line.
APART = set("p h1 h2 h3 h4 h5 h6 ul ol dl table pre blockquote figure hr".split())
BLOCKS = APART | set("html body div section article aside nav header footer main address form fieldset li dt dd tr td th caption thead tbody tfoot figcaption details summary center option".split())
#: For a start tag: the open elements that it ends, and those beyond which it ends none.
ENDS = {
    "li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "caption"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
    "thead": ({"thead", "tbody", "tfoot", "caption"}, {"table"}), "tbody": ({"thead", "tbody", "tfoot", "caption"}, {"table"}), "tfoot": ({"thead", "tbody", "tfoot"}, {"table"}),
    "body": ({"head"}, set()), "option": ({"option"}, {"select"}),
}
#: Elements that may stand in a head; any other one, and text, ends a head left open.
IN_HEAD = set("base basefont bgsound link meta title noscript noframes style script template".split())
PARAGRAPH_SCOPE = {"td", "th", "table", "button", "li", "body"}
NOT_DISPLAYED = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
#: What is nested deeper is laid out as part of the element at this depth, blocks on lines of their own.
MAX_DEPTH = 200
#: Most columns and rows that a cell may span, as in HTML.
MAX_SPAN = {"colspan": 1_000, "rowspan": 65_534}


class Element:
    def __init__(self, tag: str, given: dict[str, str | None] = {}) -> None:
        self.tag, self.children = tag, []
        self.hidden = tag in HIDDEN or "hidden" in given or bool(given.get("style") and NOT_DISPLAYED.search(given["style"]))
        self.given = given

    def span(self, name: str) -> int:
        """The number of columns (``colspan``) or rows (``rowspan``) of a table cell."""
        number = re.match(r"\s*0*(\d{1,6})", self.given.get(name) or "", re.A)
        return min(max(int(number[1]), 1), MAX_SPAN[name]) if number else 1


class TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Element("html")
        self.open, self.tags = [self.root], Counter()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """A section such as ``<![if IE]>`` is a comment in HTML, whatever stands in it."""
        return self.parse_bogus_comment(i)

    def close_open(self, tags: set[str], scope: set[str]) -> None:
        if not any(self.tags[tag] for tag in tags):
            return
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k].tag in tags:
                self.tags.subtract(element.tag for element in self.open[k:])
                del self.open[k:]
                return
            if self.open[k].tag in scope:
                return

    def end_head(self) -> None:
        if self.open[-1].tag == "head":
            self.close_open({"head"}, set())

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in IN_HEAD:
            self.end_head()
        if tag in ENDS:
            self.close_open(*ENDS[tag])
        elif tag in BLOCKS:
            self.close_open({"p"}, PARAGRAPH_SCOPE)
        element, inside = Element(tag, dict(attrs)), self.open[-1].children
        if len(self.open) < MAX_DEPTH or element.hidden or tag in VOID:
            inside.append(element)
        else:
            if tag in BLOCKS:
                inside.append(Element("br"))
            element.children = inside
        if tag not in VOID:
            self.open.append(element)
            self.tags[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        """The slash counts in drawings and formulas only; elsewhere the element stays open."""
        self.handle_starttag(tag, attrs)
        if self.tags["svg"] or self.tags["math"]:
            self.close_open({tag}, set())

    def handle_endtag(self, tag: str) -> None:
        self.close_open({tag}, {"table"} if tag not in ("table", "body", "html") else set())

    def handle_data(self, data: str) -> None:
        if data.strip(" \t\n\r\f"):
            self.end_head()
        self.open[-1].children.append(data)


class Layout:
    """Finished blocks of text, each with the number of line ends before it, and the line being filled."""

    def __init__(self) -> None:
        self.blocks: list[tuple[int, str]] = []
        self.line: list[str] = []
        self.gap = 1

    def end_line(self, gap: int = 1) -> None:
        text = "\n".join(part.strip(" ") for part in re.sub(" +", " ", "".join(self.line)).split("\n")).strip("\n")
        self.line = []
        self.add(text)
        self.gap = max(self.gap, gap)

    def add(self, text: str) -> None:
        if text:
            self.blocks.append((self.gap, text))
            self.gap = 1

    def text(self) -> str:
        self.end_line()
        return "".join("\n" * gap * (k > 0) + text for k, (gap, text) in enumerate(self.blocks))


def raw_text(element: Element) -> str:
    return "".join(c if isinstance(c, str) else "\n" if c.tag == "br" else "" if c.hidden else raw_text(c) for c in element.children)


def inner(element: Element) -> str:
    out = Layout()
    fill(out, element)
    return out.text()


def aligned(element: Element) -> str:
    """The rows of a table, columns as wide as their widest cell; captions and what stands outside cells above."""
    above, rows, todo = [], [], list(reversed(element.children))
    taken: dict[int, int] = {}
    while todo:
        child = todo.pop()
        if isinstance(child, str):
            above.append(" ".join(child.split()))
        elif child.hidden:
            continue
        elif child.tag == "tr":
            above += [" ".join(c.split()) if isinstance(c, str) else inner(c) for c in child.children if isinstance(c, str) or c.tag not in ("td", "th") and not c.hidden]
            rows.append(placed([c for c in child.children if isinstance(c, Element) and c.tag in ("td", "th") and not c.hidden], taken))
        elif child.tag in ("thead", "tbody", "tfoot"):
            todo.extend(reversed(child.children))
        else:
            above.append(inner(child))
    widths: dict[int, int] = {}
    for at, span, text in sorted((cell for row in rows for cell in row), key=lambda cell: cell[1]):
        free = len(text) - sum(widths.get(k, 0) + 2 for k in range(at, at + span - 1))
        widths[at + span - 1] = max(widths.get(at + span - 1, 0), free)
    begin = [0]
    for k in range(max(widths, default=-1) + 1):
        begin.append(begin[-1] + widths.get(k, 0) + 2)
    lines = []
    for row in rows:
        line = ""
        for at, _, text in row:
            line = line.ljust(begin[at]) + text
        lines.append(line.rstrip())
    return "\n".join(line for line in above + lines if line)


def placed(cells: list[Element], taken: dict[int, int]) -> list[tuple[int, int, str]]:
    """First column, number of columns and text of each cell of a row.

    ``taken`` has the rows for which cells from above still hold a column; it is brought up to the next row.
    """
    out, at, held = [], 0, {k: n - 1 for k, n in taken.items() if n > 1}
    for cell in cells:
        while at in taken:
            at += 1
        columns, rows = cell.span("colspan"), cell.span("rowspan")
        out.append((at, columns, " ".join(inner(cell).split())))
        if rows > 1:
            held |= dict.fromkeys(range(at, at + columns), rows - 1)
        at += columns
    taken.clear()
    taken.update(held)
    return out


def fill(out: Layout, element: Element) -> None:
    number = 0
    for child in element.children:
        if isinstance(child, str):
            out.line.append(re.sub(r"[ \t\n\r\f]+", " ", child))
        elif child.hidden:
            continue
        elif child.tag == "br":
            out.line.append("\n")
        elif child.tag not in BLOCKS:
            fill(out, child)
        else:
            gap = 2 if child.tag in APART and element.tag != "li" else 1
            out.end_line(gap)
            if child.tag == "li":
                number += 1
                mark = f"{number}. " if element.tag == "ol" else "- "
                out.add((mark + inner(child).replace("\n", "\n" + " " * len(mark))).rstrip())
            elif child.tag == "table":
                out.add(aligned(child))
            elif child.tag == "pre":
                out.add(raw_text(child).strip("\n"))
            else:
                fill(out, child)
            out.end_line(gap)


def page_text(page: str | None) -> str | None:
    """The visible text of a page; null for null, empty for a page that shows none."""
    if page is None:
        return None
    tree = TreeBuilder()
    tree.feed(page)
    tree.close()
    return inner(tree.root)


def with_text(pages: DataFrame, out: str = "text", html: str = "html") -> DataFrame:
    """The pages with their visible text in column ``out``, which replaces one of that name."""

    @F.arrow_udf("string")
    def texts(values: pa.Array) -> pa.Array:
        return pa.array([page_text(v.as_py()) for v in values], pa.string())

    return pages.withColumn(out, texts(F.col(html)))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visible text of every page."""
    return with_text(table(spark, data_dir, "pages")).select("page_id", "url", "text")
