"""Extract elements from raw, often malformed HTML. Pages are independent, so extraction needs no shuffle."""

import re
from collections import defaultdict
from collections.abc import Iterator
from html import entities, unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    count,
    explode,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
)

from funnelworks.plans.text.addresses import resolve_url
from funnelworks.session import register_pickle_by_value

register_pickle_by_value(__name__)

# The HTML element names that can be extracted.
ELEMENT_NAMES = frozenset("""
    a abbr address area article aside audio b base bdi bdo blockquote body br button canvas caption cite
    code col colgroup data datalist dd del details dfn dialog div dl dt em embed fieldset figure footer form
    h1 h2 h3 h4 h5 h6 head header hgroup hr html i iframe img input ins kbd keygen label legend li link main
    map mark menu menuitem meta meter nav noscript object ol optgroup option output p param pre progress q
    rb rp rt rtc ruby s samp script section select small source span strong style sub summary sup table
    tbody td template textarea tfoot th thead time title tr track u ul var video wbr
    """.split())
# Elements that have no content and no end tag.
_VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input keygen link meta param source track wbr".split()
)
# Elements implicitly closed by the next start tag of the same name, unless a listed container is open inside them.
_IMPLICIT_CLOSE_SCOPES = {"p": (), "li": ("ul", "ol", "menu")}

# These patterns run in both Python and the JVM. They never backtrack, and an unterminated comment, quoted
# value, tag or script consumes the rest of the page, so a scan is linear in the page's length.
_WHITESPACE = r" \t\n\r\f"
_ATTRIBUTES = rf"""(?:[^>=]++|=[{_WHITESPACE}]*+(?:"[^"]*+"?+|'[^']*+'?+|[^{_WHITESPACE}>]*+))*+"""
_COMMENT = r"!--(?:[^-]++|-(?!->))*+(?:-->)?+"
_TAG_NAME = rf"/?[a-z][^{_WHITESPACE}/>]*+"
# Empty group 2 matches only for script and style tags, so that their raw text is consumed with the tag.
_RAW_TEXT_TAG_NAME = rf"(?:script|style)(?=[{_WHITESPACE}/>])()"
_RAW_TEXT = rf"\2(?:[^<]++|<(?!/\1[{_WHITESPACE}/>]))*+"
_TAG = f"({_RAW_TEXT_TAG_NAME}|{_TAG_NAME}){_ATTRIBUTES}>(?:{_RAW_TEXT})?"
# Group 1 captures the tag name, prefixed with '/' for an end tag. It is empty for comments and truncated tags.
MARKUP_PATTERN = f"(?is)<(?:{_COMMENT}|{_TAG}|{_TAG_NAME}.*+)"
# Capture an attribute's name and its double-quoted, single-quoted or unquoted value.
_ATTRIBUTE_VALUE = rf"""(?:"([^"]*+)"|'([^']*+)'|([^{_WHITESPACE}>]*+))"""
_ATTRIBUTE = rf"([^{_WHITESPACE}/>][^{_WHITESPACE}/>=]*+)(?:[{_WHITESPACE}]*+=[{_WHITESPACE}]*+{_ATTRIBUTE_VALUE})?"
CHAR_REFERENCE_PATTERN = r"&(?:#([0-9]++)|#[xX]([0-9a-fA-F]++)|([A-Za-z0-9]++));"


def element_name(tag: str) -> str:
    name = tag.removeprefix("<").removesuffix(">").lower()
    if name not in ELEMENT_NAMES:
        raise ValueError(f"{tag!r} is not an HTML element name")
    return name


def element_spans(html: str, target: str) -> Iterator[tuple[int, int]]:
    """Yield the start and end offsets of each element named ``target``, in document order."""
    open_elements: list[tuple[str, int]] = []
    depths: defaultdict[str, list[int]] = defaultdict(list)
    closed_spans: list[tuple[int, int]] = []

    def close_to_depth(depth: int, descendant_end: int, element_end: int) -> None:
        while len(open_elements) > depth:
            name, start = open_elements.pop()
            end = element_end if depths[name].pop() == depth else descendant_end
            if name == target:
                closed_spans.append((start, end))

    for token in re.finditer(MARKUP_PATTERN, html, re.ASCII):
        name = (token[1] or "").lower()
        if name.startswith("/"):
            if depths[name[1:]]:
                close_to_depth(depths[name[1:]][-1], token.start(), token.end())
        elif name in _VOID_ELEMENTS:
            if name == target:
                closed_spans.append(token.span())
        elif name:
            if name in _IMPLICIT_CLOSE_SCOPES and depths[name]:
                sibling_depth = depths[name][-1]
                # A nested target element also blocks implicit closing of its ancestors; that requires an end tag.
                if not any(
                    depths[tag] and depths[tag][-1] > sibling_depth
                    for tag in (*_IMPLICIT_CLOSE_SCOPES[name], target)
                ):
                    close_to_depth(sibling_depth, token.start(), token.start())
            depths[name].append(len(open_elements))
            open_elements.append((name, token.start()))
        if closed_spans and not depths[target]:
            yield from sorted(closed_spans)
            closed_spans.clear()
    close_to_depth(0, len(html), len(html))
    yield from sorted(closed_spans)


def _extract_elements(html: str | None, name: str) -> Iterator[str]:
    return (html[start:end] for start, end in element_spans(html or "", name))


def decode_reference(reference: re.Match) -> str:
    """Decode a ``CHAR_REFERENCE_PATTERN`` match, leaving unknown named references unchanged."""
    decimal, hexadecimal, name = reference.groups()
    if name:
        return entities.html5.get(f"{name};", reference[0])
    # Truncating is safe: eight significant digits already exceed the maximum Unicode code point.
    code_point = int(
        "0" + (decimal or hexadecimal).lstrip("0")[:8], 10 if decimal else 16
    )
    return unescape(f"&#{code_point};") or chr(code_point)


def _extract_hrefs(html: str | None) -> Iterator[str]:
    """Yield the first href of every ``a`` start tag that has one."""
    for token in re.finditer(MARKUP_PATTERN, html or "", re.ASCII):
        if token[1] in ("a", "A"):
            for name, *value_groups in re.findall(_ATTRIBUTE, token[0][len("<a") :]):
                if name.lower() == "href":
                    yield re.sub(
                        CHAR_REFERENCE_PATTERN, decode_reference, "".join(value_groups)
                    ).strip(" \t\n\r\f")
                    break


def extract_elements(pages: DataFrame, tag: str) -> DataFrame:
    """Extract the verbatim outer HTML of every ``tag`` element, numbered by ``position`` within its page.

    An unclosed element ends with its parent or the page. A p or li also ends at the next sibling of the same name.
    """
    name = element_name(tag)

    @arrow_udf("array<string>")
    def extract_elements_udf(html: pa.Array) -> pa.Array:
        return pa.array(
            [list(_extract_elements(page.as_py(), name)) for page in html],
            pa.list_(pa.string()),
        )

    elements = pages.select(
        "page_id", posexplode(extract_elements_udf("html")).alias("index", "outer_html")
    )
    return elements.selectExpr("page_id", "index + 1 AS position", "outer_html")


def first_element(pages: DataFrame, tag: str) -> DataFrame:
    """Return the outer HTML of each page's first ``tag`` element, or null if there is none."""
    name = element_name(tag)

    @arrow_udf("string")
    def first_element_udf(html: pa.Array) -> pa.Array:
        return pa.array(
            [next(_extract_elements(page.as_py(), name), None) for page in html],
            pa.string(),
        )

    return pages.select("page_id", first_element_udf("html").alias("outer_html"))


def extract_links(pages: DataFrame) -> DataFrame:
    """Extract each link's ``position`` in its page, ``href`` and absolute ``target`` URL (null if unresolvable)."""

    @arrow_udf("array<array<string>>")
    def extract_links_udf(html: pa.Array, urls: pa.Array) -> pa.Array:
        batch = zip(html, urls.to_pylist())
        page_links = [
            [(href, resolve_url(url, href)) for href in _extract_hrefs(page.as_py())]
            for page, url in batch
        ]
        return pa.array(page_links, pa.list_(pa.list_(pa.string())))

    links = pages.select(
        "page_id", posexplode(extract_links_udf("html", "url")).alias("index", "link")
    )
    return links.selectExpr(
        "page_id", "index + 1 AS position", "link[0] AS href", "link[1] AS target"
    )


def count_tags(pages: DataFrame) -> DataFrame:
    """Return each tag's total start tag count, number of pages containing it and maximum count per page."""
    tags = pages.select(
        "page_id",
        explode(regexp_extract_all("html", lit(MARKUP_PATTERN), 1)).alias("name"),
    )
    start_tags = tags.where("name != '' AND NOT startswith(name, '/')")
    counts_per_page = start_tags.groupBy("page_id", lower("name").alias("tag")).count()
    return counts_per_page.groupBy("tag").agg(
        F.sum("count").alias("elements"),
        count("*").alias("page_count"),
        F.max("count").alias("max_per_page"),
    )
