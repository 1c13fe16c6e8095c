"""Plain text of an HTML fragment, as the ingest stores product descriptions.

Text nodes are taken in document order with character references decoded,
each stripped of surrounding white space (Unicode, including no-break space);
empty nodes are dropped and the rest joined by one space. Comments, attribute
values and the contents of script, style and template elements are not text.
"""

from __future__ import annotations

import re
import sys
from html import unescape
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import types as T
from pyspark import cloudpickle
from pyspark.sql.functions import pandas_udf

_HIDDEN = {"script", "style", "template"}

# Tags that only part text nodes. A fragment whose every "<" begins one of them needs no parser.
_PLAIN_TAG = re.compile(
    r"</?(?:a|b|br|div|em|h[1-6]|hr|i|img|li|ol|p|small|span|strong|sub|sup|table|tbody|td|th|thead|tr|u|ul)"
    r"(?:[ \t\n]+[a-z-]+=(?:\"[^\"<>]*\"|'[^'<>]*'))*[ \t\n]*/?>", re.ASCII | re.IGNORECASE)

# Ship this module's code with the UDF so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class _TextCollector(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.parts: list[str] = []
        self.node: list[str] = []  # the parser may hand over one text node in pieces
        self.hidden = 0

    def end_node(self) -> None:
        text = "".join(self.node).strip()
        if text:
            self.parts.append(text)
        self.node.clear()

    def handle_starttag(self, tag, attrs):
        self.end_node()
        if tag in _HIDDEN:
            self.hidden += 1

    def handle_endtag(self, tag):
        self.end_node()
        if tag in _HIDDEN and self.hidden > 0:
            self.hidden -= 1

    def handle_startendtag(self, tag, attrs):
        self.end_node()

    def handle_comment(self, data):
        self.end_node()

    handle_decl = handle_pi = unknown_decl = handle_comment

    def handle_data(self, data):
        if not self.hidden:
            self.node.append(data)


def html_text(html: str | None) -> str:
    """Plain text of one HTML fragment; ``None`` gives ''."""
    if not html:
        return ""
    nodes = _PLAIN_TAG.split(html)
    if not any("<" in node for node in nodes):
        return " ".join(filter(None, (unescape(node).strip() for node in nodes)))
    collector = _TextCollector()
    collector.feed(html)
    collector.close()
    collector.end_node()
    return " ".join(collector.parts)


@pandas_udf(T.StringType())
def _html_text_udf(html: pd.Series) -> pd.Series:
    return html.map(html_text)


def html_to_text(html: Column) -> Column:
    """Column version of :func:`html_text`, evaluated in Arrow batches."""
    return _html_text_udf(html)
