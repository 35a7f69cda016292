"""Element selection in landed HTML pages.

Spark has no HTML parser, so selecting nested elements (search-result cards,
description blocks, job-criteria items) runs on the executors as an
Arrow-batched pandas UDF over a small tree built with the standard library's
html.parser. Everything after the selection (text tidying, section
splitting, joins) is done with Spark expressions.

Only the standard library and pandas are used here, so the module is shipped
to executors by value.
"""

from __future__ import annotations

import re
import sys
from html.parser import HTMLParser
from urllib.parse import urljoin

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

cloudpickle.register_pickle_by_value(sys.modules[__name__])

VOID_TAGS = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta",
             "param", "source", "track", "wbr"}


class Node:
    __slots__ = ("tag", "attrs", "children", "parent", "inner_start", "inner_end")

    def __init__(self, tag, attrs, parent):
        self.tag = tag
        self.attrs = dict(attrs)
        self.children = []
        self.parent = parent
        self.inner_start = None
        self.inner_end = None

    def classes(self):
        return (self.attrs.get("class") or "").split()

    def iter(self):
        """Descendant elements in document order (not including self)."""
        waiting = self.children[::-1]
        while waiting:
            c = waiting.pop()
            if isinstance(c, Node):
                yield c
                waiting += c.children[::-1]

    def strings(self):
        waiting = self.children[::-1]
        while waiting:
            c = waiting.pop()
            if not isinstance(c, Node):
                yield c
            elif c.tag not in ("script", "style", "template"):
                waiting += c.children[::-1]

    def text(self):
        """Visible text: stripped text pieces joined by one space."""
        parts = [s.strip() for s in self.strings()]
        return " ".join(p for p in parts if p)


class _TreeBuilder(HTMLParser):
    def __init__(self, source):
        super().__init__(convert_charrefs=True)
        self.root = Node("#root", {}, None)
        self.stack = [self.root]
        lines = source.split("\n")
        self._line_offsets = [0]
        for line in lines[:-1]:
            self._line_offsets.append(self._line_offsets[-1] + len(line) + 1)

    def _offset(self):
        line, col = self.getpos()
        return self._line_offsets[line - 1] + col

    def handle_starttag(self, tag, attrs):
        node = Node(tag, [(k, v or "") for k, v in attrs], self.stack[-1])
        self.stack[-1].children.append(node)
        if tag not in VOID_TAGS:
            node.inner_start = self._offset() + len(self.get_starttag_text() or "")
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        node = Node(tag, [(k, v or "") for k, v in attrs], self.stack[-1])
        self.stack[-1].children.append(node)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                end = self._offset()
                for node in self.stack[i:]:
                    node.inner_end = end
                del self.stack[i:]
                return

    def handle_data(self, data):
        self.stack[-1].children.append(data)


def parse_tree(source: str) -> Node:
    builder = _TreeBuilder(source)
    builder.feed(source)
    builder.close()
    return builder.root


def matches(node: Node, tag: str, cls: str | None) -> bool:
    return node.tag == tag and (cls is None or cls in node.classes())


def select_first(node: Node, selectors) -> Node | None:
    """First descendant, in document order, matching any (tag, class) selector."""
    for n in node.iter():
        if any(matches(n, t, c) for t, c in selectors):
            return n
    return None


def inner_html(node: Node, source: str) -> str:
    if node.inner_start is None:
        return ""
    end = node.inner_end if node.inner_end is not None else len(source)
    return source[node.inner_start:end]


def collapse(text: str) -> str:
    return re.sub(r"\s+", " ", text or "").strip()


# Search-result cards ---------------------------------------------------------

def listing_cards(source: str, base_url: str) -> list[dict]:
    """Cards of a search page: div.base-card, or li inside
    li.jobs-search__results-list, in document order."""
    if not source:
        return []
    root = parse_tree(source)
    cards = []
    for n in root.iter():
        is_card = matches(n, "div", "base-card")
        if not is_card and n.tag == "li":
            p = n.parent
            while p is not None and not is_card:
                is_card = matches(p, "li", "jobs-search__results-list")
                p = p.parent
        if is_card:
            cards.append(n)
    out = []
    for card in cards:
        def text_of(selectors):
            el = select_first(card, selectors)
            return collapse((el or card).text())
        time_el = select_first(card, [("time", None)])
        date_raw = ""
        if time_el is not None:
            date_raw = collapse(time_el.attrs.get("datetime") or "") or collapse(time_el.text())
        link = select_first(card, [("a", "base-card__full-link")])
        href = collapse(link.attrs.get("href", "")) if link is not None else ""
        out.append({
            "job_title": text_of([("h3", "base-search-card__title")]),
            "company_name": text_of([("h4", "base-search-card__subtitle"),
                                     ("a", "hidden-nested-link")]),
            "location": text_of([("span", "job-search-card__location")]),
            "date_raw": date_raw,
            "job_url": urljoin(base_url, href) if href else "",
        })
    return out


CARD_SCHEMA = T.ArrayType(T.StructType([
    T.StructField(name, T.StringType())
    for name in ["job_title", "company_name", "location", "date_raw", "job_url"]]))


@F.pandas_udf(CARD_SCHEMA)
def listing_cards_udf(bodies: pd.Series, hosts: pd.Series) -> pd.Series:
    """Cards of each page; links are made absolute against the page's host."""
    return pd.Series([listing_cards(b, h) if isinstance(b, str) else []
                      for b, h in zip(bodies, hosts)])


# Detail pages ----------------------------------------------------------------

DESCRIPTION_SELECTORS = [("div", "show-more-less-html__markup"),
                         ("section", "show-more-less-html"),
                         ("div", "description__text")]


def detail_parts(source: str) -> dict:
    """The description element's inner HTML and visible text (or None when
    the page has none), and the job-criteria (label, value) items."""
    empty = {"desc_html": None, "desc_text": None, "criteria": []}
    if not source:
        return empty
    root = parse_tree(source)
    desc = select_first(root, DESCRIPTION_SELECTORS)
    criteria = []
    for item in root.iter():
        if not matches(item, "li", "description__job-criteria-item"):
            continue
        label_el = select_first(item, [("h3", None),
                                       ("span", "description__job-criteria-subheader")])
        value_el = select_first(item, [("span", "description__job-criteria-text")])
        criteria.append({"label": collapse((label_el or item).text()).lower(),
                         "value": collapse((value_el or item).text())})
    return {"desc_html": inner_html(desc, source) if desc is not None else None,
            "desc_text": desc.text() if desc is not None else None,
            "criteria": criteria}


DETAIL_SCHEMA = T.StructType([
    T.StructField("desc_html", T.StringType()),
    T.StructField("desc_text", T.StringType()),
    T.StructField("criteria", T.ArrayType(T.StructType([
        T.StructField("label", T.StringType()), T.StructField("value", T.StringType())])))])


@F.pandas_udf(DETAIL_SCHEMA)
def detail_parts_udf(bodies: pd.Series) -> pd.DataFrame:
    rows = [detail_parts(b) if isinstance(b, str) else
            {"desc_html": None, "desc_text": None, "criteria": []} for b in bodies]
    return pd.DataFrame(rows, columns=["desc_html", "desc_text", "criteria"])


def fragment_text(fragment: str) -> str:
    """Visible text of an HTML fragment (stripped pieces joined by a space)."""
    if not fragment:
        return ""
    return parse_tree(fragment).text()


@F.pandas_udf(T.StringType())
def fragment_text_udf(fragments: pd.Series) -> pd.Series:
    return fragments.map(lambda f: fragment_text(f) if isinstance(f, str) else "")
