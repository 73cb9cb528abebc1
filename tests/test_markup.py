"""Tests for element extraction and tag counts. All HTML is synthetic, and much of it is deliberately malformed."""

from collections import Counter
from html.parser import HTMLParser

import pytest

from funnelworks.plans.text import markup, queries
from tests.inputs import read_rows, values

PARAGRAPHS = {
    '<script>"</p>"</script><p>a<p>b</p>': ["<p>a", "<p>b</p>"],
    "<P CLASS=x>A &amp; b</P >": ["<P CLASS=x>A &amp; b</P >"],
    "<div><p>a<b>bold</div>after</p>": ["<p>a<b>bold"],
    "<p>a</span>b</br>c</p>": ["<p>a</span>b</br>c</p>"],
    "<div><p>a<div>inner</div>b</div>": ["<p>a<div>inner</div>b"],
    "<p><b>one<p>two</b>three</p>": ["<p><b>one", "<p>two</b>three</p>"],
    "<br><p>a</br>b": ["<p>a</br>b"],
    "<p title='</p>' id=\"<p>\">a</p>": ["<p title='</p>' id=\"<p>\">a</p>"],
    "<p x=it's>a</p><p>it's</p>": ["<p x=it's>a</p>", "<p>it's</p>"],
    "<p>a<!-- </p> -- -->b<STYLE>p{}</p></styles></Style >c</p>": [
        "<p>a<!-- </p> -- -->b<STYLE>p{}</p></styles></Style >c</p>"
    ],
    "<p>1 < 2 🙂</p": ["<p>1 < 2 🙂</p"],
    "<p/>a</p>": ["<p/>a</p>"],
    "<pre>a</pre><param><p-x>b</p-x>< p>c<p": [],
    "<!-- <p>never closed": [],
    "<script><p>never closed": [],
    '<a href="never closed><p>a</p>': [],
    "": [],
    None: [],
}


def make_pages_df(spark, *html):
    return spark.createDataFrame(list(enumerate(html)), "page_id long, html string")


def test_extracted_paragraphs_are_exact_source_substrings(spark):
    expected = [
        (page_id, position, text)
        for page_id, texts in enumerate(PARAGRAPHS.values())
        for position, text in enumerate(texts, start=1)
    ]
    assert (
        values(markup.extract_elements(make_pages_df(spark, *PARAGRAPHS), "p"))
        == expected
    )


@pytest.mark.parametrize(
    ("tag", "html", "expected"),
    [
        (
            "div",
            "<div>a<div>b</div></div><div>c",
            ["<div>a<div>b</div></div>", "<div>b</div>", "<div>c"],
        ),
        (
            "li",
            "<ul><li>a<ol><li>b</ol><li>c</ul>",
            ["<li>a<ol><li>b</ol>", "<li>b", "<li>c"],
        ),
        ("a", "<li><p><a>x<p>y<li>z</a>", ["<a>x<p>y<li>z</a>"]),
        ("<IMG>", "<img src=a>text<img src='b'/>", ["<img src=a>", "<img src='b'/>"]),
        ("script", "<script>a<script>b</script>c", ["<script>a<script>b</script>"]),
    ],
)
def test_extracts_nested_list_void_and_script_elements(spark, tag, html, expected):
    actual = values(
        markup.extract_elements(make_pages_df(spark, html), tag),
        "position",
        "outer_html",
    )
    assert [text for _, text in actual] == expected


def test_first_element_returns_one_row_per_page(spark):
    pages_df = make_pages_df(
        spark,
        "<article><a>x<a>y</a></a><a>z</a>",
        "<li><A href=1>open</li>rest",
        "<abbr>",
        None,
    )
    expected = [(0, "<a>x<a>y</a></a>"), (1, "<A href=1>open"), (2, None), (3, None)]
    assert values(markup.first_element(pages_df, "a")) == expected


@pytest.mark.parametrize("extract", [markup.extract_elements, markup.first_element])
@pytest.mark.parametrize("tag", ["paragraph", "!DOCTYPE", "p|a", ""])
def test_rejects_unknown_tags(spark, extract, tag):
    with pytest.raises(ValueError, match="not an HTML element"):
        extract(make_pages_df(spark, "<p>"), tag)


def test_count_tags_includes_only_start_tags(spark):
    page = "<!DOCTYPE html><P><p a='<i>'></p><br/><my-Tag><!-- <b> --><script><u></script><style>a</style><em"
    expected = [
        ("br", 2, 2, 1),
        ("my-tag", 2, 2, 1),
        ("p", 5, 3, 2),
        ("script", 2, 2, 1),
        ("style", 2, 2, 1),
    ]
    assert (
        values(markup.count_tags(make_pages_df(spark, page, page, "<p>", None)))
        == expected
    )


def test_large_and_pathological_pages_are_fully_scanned(spark):
    repeats = 100_000
    pathological = [
        "<a " * repeats,
        "<!--" + "- " * repeats,
        "<script>" + "<" * repeats,
        "<i " + "x=1 " * repeats + ">",
    ]
    pages_df = make_pages_df(
        spark, "<div>" * repeats + "</span>" * repeats + "<p>end", *pathological
    )
    assert values(markup.extract_elements(pages_df, "p"), "outer_html") == ["<p>end"]
    assert values(markup.count_tags(pages_df), "tag", "elements") == [
        ("div", repeats),
        ("i", 1),
        ("p", 1),
        ("script", 1),
    ]


class ReferenceTagParser(HTMLParser):
    """Standard library parser that records (name, is start tag, start offset, end offset) for each tag."""

    def __init__(self, html):
        super().__init__()
        self.html, self.tags = html, []
        self.line_starts = [
            0,
            *[index + 1 for index, character in enumerate(html) if character == "\n"],
        ]
        self.feed(html)

    def here(self):
        line, column = self.getpos()
        return self.line_starts[line - 1] + column

    def handle_starttag(self, tag, attrs):
        self.tags.append(
            (tag, True, self.here(), self.here() + len(self.get_starttag_text()))
        )

    def handle_endtag(self, tag):
        self.tags.append(
            (tag, False, self.here(), self.html.index(">", self.here()) + 1)
        )

    def slices(self, target_tag):
        """Yield each matching element's HTML, up to the next tag of the same name or an ancestor's end tag."""
        for index, (name, is_start, start, _) in enumerate(self.tags):
            if is_start and name == target_tag:
                depth_by_tag, end = Counter(), len(self.html)
                for next_tag, next_is_start, tag_start, tag_end in self.tags[
                    index + 1 :
                ]:
                    depth_by_tag[next_tag] += 1 if next_is_start else -1
                    if next_tag == target_tag or depth_by_tag[next_tag] < 0:
                        end = (
                            tag_end
                            if next_tag == target_tag and not next_is_start
                            else tag_start
                        )
                        break
                yield self.html[start:end]


def test_sample_page_results_match_stdlib_parser(spark, sample_dir):
    parsers = {
        page["page_id"]: ReferenceTagParser(page["html"] or "")
        for page in read_rows(sample_dir, "pages")
    }
    paragraphs = [
        (page_id, n, text)
        for page_id, parser in parsers.items()
        for n, text in enumerate(parser.slices("p"), start=1)
    ]
    assert values(queries.extract_elements(spark, sample_dir)) == sorted(paragraphs)

    links = [
        (page_id, next(parser.slices("a"), None)) for page_id, parser in parsers.items()
    ]
    assert values(queries.first_element(spark, sample_dir)) == sorted(links)

    per_page = [
        Counter(name for name, is_start, _, _ in parser.tags if is_start)
        for parser in parsers.values()
    ]
    counts_by_tag = {
        tag: [counts[tag] for counts in per_page if tag in counts]
        for tag in set().union(*per_page)
    }
    tag_stats = [
        (tag, sum(counts), len(counts), max(counts))
        for tag, counts in counts_by_tag.items()
    ]
    assert values(queries.tag_census(spark, sample_dir)) == sorted(tag_stats)
