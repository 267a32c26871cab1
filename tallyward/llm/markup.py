"""Extract visible text, title and links from HTML in a single pass, tolerating malformed markup."""

import re
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column

from tallyward.llm.arrays import sliced_udf

# Every alternative also matches up to the end of input, so unclosed markup is never rescanned.
_MARKUP_PATTERN = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (script|style|template|title)(?=[\s>])[^>]*>?(.*?)(?:</\1\s*>|\Z)
      | (/?[a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"?|=\s*'[^']*'?|=)*)>?
      | [!?][^>]*>?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_HREF_PATTERN = re.compile(
    r"""\shref\s*=\s*(?:"([^"]*)|'([^']*)|(\S*))""", re.IGNORECASE
)

# Elements whose opening and closing tags produce a line break.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote br dd div dl dt figcaption figure footer form h1 h2 h3 h4 "
    "h5 h6 header hr li main nav ol option p pre section table td th tr ul".split()
)


class Page(NamedTuple):
    """Visible content of an HTML page. Links are not resolved, so they may be relative."""

    text: str
    title: str | None
    links: list[str]


def _normalize_text(text: str) -> str:
    # Replace overlong numeric character references, which can exceed Python's int conversion limit.
    return " ".join(unescape(re.sub(r"&#[0-9]{20,};?", "�", text)).split())


def parse_html(html: str) -> Page:
    """Parse HTML into a :class:`Page` with one line of text per block element.

    Entities are decoded, and scripts, styles and comments are removed.
    """
    parts = _MARKUP_PATTERN.split(html)
    lines, title, links = [[parts[0]]], None, []
    for hidden_tag, content, tag, attributes, text in zip(*[iter(parts[1:])] * 5):
        if tag:
            tag_name = tag.lower()
            if tag_name.lstrip("/") in _BLOCK_TAGS:
                lines.append([])
            elif tag_name == "a" and (href_match := _HREF_PATTERN.search(attributes)):
                links.append(_normalize_text(href_match[href_match.lastindex]))
        elif hidden_tag and title is None and hidden_tag.lower() == "title":
            title = _normalize_text(content)
        if text:
            lines[-1].append(text)
    normalized_lines = (_normalize_text("".join(line)) for line in lines if line)
    return Page("\n".join(filter(None, normalized_lines)), title, links)


def extract_visible_text(html: Column | str) -> Column:
    """Extract text from an HTML column with :func:`parse_html`. Nulls become empty strings."""

    def strip_markup(pages: pa.Array) -> pa.Array:
        raw_pages = pages.cast(pa.large_binary()).fill_null(b"").to_pylist()
        texts = [parse_html(page.decode(errors="replace")).text for page in raw_pages]
        return pa.array(texts, pa.string())

    return sliced_udf(strip_markup, "string")(html)
