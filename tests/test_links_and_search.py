"""Tests for link extraction and word search on synthetic HTML pages."""

import random
import re

import pytest

from funnelworks.plans.text.addresses import resolve_url
from funnelworks.plans.text.markup import (
    CHAR_REFERENCE_PATTERN,
    decode_reference,
    extract_elements,
    extract_links,
)
from funnelworks.plans.text.search import search_elements
from tests.inputs import values

# Examples from RFC 3986, section 5.4, for the base URL http://a/b/c/d;p?q, with fragments stripped.
RESOLVED_URLS = {
    "g:h": "g:h",
    "./g": "http://a/b/c/g",
    "/g": "http://a/g",
    "//g": "http://g",
    "?y": "http://a/b/c/d;p?y",
    "#s": "http://a/b/c/d;p?q",
    "g;x?y#s": "http://a/b/c/g;x?y",
    "": "http://a/b/c/d;p?q",
    ".": "http://a/b/c/",
    "..": "http://a/b/",
    "../../": "http://a/",
    "../../../../g": "http://a/g",
    "/../g": "http://a/g",
    "..g": "http://a/b/c/..g",
    "./g/.": "http://a/b/c/g/",
    "g;x=1/../y": "http://a/b/c/y",
    "g?y/../x": "http://a/b/c/g?y/../x",
    "http:g": "http:g",
}


def pages(spark, *html_documents, url="http://h/d/p?q"):
    rows = [(page_id, url, html) for page_id, html in enumerate(html_documents)]
    return spark.createDataFrame(rows, "page_id long, url string, html string")


def test_resolve_url_matches_rfc_3986_examples():
    assert {
        reference: resolve_url("http://a/b/c/d;p?q", reference)
        for reference in RESOLVED_URLS
    } == RESOLVED_URLS


@pytest.mark.parametrize(
    ("base", "reference", "expected"),
    [
        (None, "a", None),
        ("//h/a", "b", None),
        (None, "MailTo:É x%2f#y", "MailTo:É x%2f"),
        ("X://H", "a//b/../c", "X://H/a//c"),
        ("http://h/a?q#f", "?", "http://h/a?"),
        ("http://h/a/../b", "", "http://h/a/../b"),
        ("file:///a/b", "c", "file:///a/c"),
        ("urn:a/b", "../../c", "urn:/c"),
        ("urn:a", "../c", "urn:c"),
    ],
)
def test_resolve_url_normalizes_only_dot_segments(base, reference, expected):
    assert resolve_url(base, reference) == expected


def test_extract_links_uses_first_href_of_valid_anchor_tags(spark):
    html = (
        """<A data-href=no title='href="no"' HREF = ' x&amp;amp;&#x41;&copy=1&nope; ' href=second>"""
        """<!-- <a href=no> --><script>"<a href=no>"</script><abbr href=no><a name=no>"""
        """<a href=../up/ ><a/href><a href="&#32;//o#f"><a href="cut off"""
    )
    assert values(extract_links(pages(spark, html, None))) == [
        (0, 1, "x&amp;A&copy=1&nope;", "http://h/d/x&amp;A&copy=1&nope;"),
        (0, 2, "../up/", "http://h/up/"),
        (0, 3, "", "http://h/d/p?q"),
        (0, 4, "//o#f", "http://o"),
    ]
    assert values(
        extract_links(pages(spark, "<a href=x><a href=a:b>", url=None)), "target"
    ) == ["a:b", None]


def test_search_matches_words_across_tags_but_not_inside_markup(spark):
    paragraphs = {
        "🎬 T<b>he</b>, &#116;he<br>THE": (3, 3),
        "other theé the\u0301 the2 \U0001d400the": None,
        "<i title=the><!-- the --><style>the</style></i>": None,
        "t<!-- -->he_end &amp;#116;he": (1, 1),
        "a<BR/>the<u>re</u> &lt;the&gt;": (1, 10),
    }
    matches_df = search_elements(
        pages(spark, "".join(f"<p>{text}</p>" for text in paragraphs), None), "p", "the"
    )
    assert values(matches_df) == [
        (0, position, *hit)
        for position, hit in enumerate(paragraphs.values(), 1)
        if hit
    ]


def test_search_matches_literally_and_rejects_unknown_tag_or_empty_word(spark):
    assert values(search_elements(pages(spark, "<li>abc a.c"), "LI", "a.c")) == [
        (0, 1, 1, 5)
    ]
    for tag, word in [("blink", "the"), ("p", "")]:
        with pytest.raises(ValueError):
            search_elements(pages(spark, ""), tag, word)


def test_nested_elements_are_searched_independently(spark):
    rng = random.Random(4)
    fragments = [
        "<div>",
        "<div>",
        "</div>",
        "<b>",
        "<br>",
        "the",
        "The",
        "t",
        "he",
        " ",
        "&",
        "amp;",
        "&#116;",
    ]
    pages_df = pages(
        spark, *["".join(rng.choices(fragments, k=40)) for _ in range(300)]
    )
    expected = []
    for page_id, position, element in values(extract_elements(pages_df, "div")):
        text = re.sub(
            CHAR_REFERENCE_PATTERN,
            decode_reference,
            re.sub("<.*?>", "", element.replace("<br>", " ")),
        )
        if offsets := [
            match.start() + 1 for match in re.finditer(r"(?i)\bthe\b", text)
        ]:
            expected.append((page_id, position, len(offsets), offsets[0]))
    assert values(search_elements(pages_df, "div", "the")) == expected


def test_unclosed_elements_are_searched_in_a_single_pass(spark):
    matches_df = search_elements(pages(spark, "<div>the " * 40_000), "div", "the")
    assert values(matches_df, "hits") == list(range(1, 40_001))
