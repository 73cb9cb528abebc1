"""Whole-word search in the text of HTML elements.

Each page is stripped of markup, decoded and searched once, and each element maps to an offset range in the result.
The cost is therefore independent of element nesting depth.
"""

import re
import unicodedata
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, posexplode

from funnelworks.plans.text.markup import (
    MARKUP_PATTERN,
    CHAR_REFERENCE_PATTERN,
    decode_reference,
    element_name,
    element_spans,
)
from funnelworks.session import register_pickle_by_value

register_pickle_by_value(__name__)


def _replace_with_offset_map(
    text: str, pattern: str, replace: Callable[[re.Match], str]
) -> tuple[str, Callable[[int], int | None]]:
    """Replace all matches and return the new text and a function mapping old offsets to new (None inside a match)."""
    starts, ends, shifts = [-1], [0], [0]

    def replace_and_record(match: re.Match) -> str:
        replacement = replace(match)
        starts.append(match.start())
        ends.append(match.end())
        shifts.append(shifts[-1] + len(replacement) - len(match[0]))
        return replacement

    def map_offset(offset: int) -> int | None:
        match_index = bisect_left(starts, offset) - 1
        return offset + shifts[match_index] if ends[match_index] <= offset else None

    return re.sub(pattern, replace_and_record, text, flags=re.ASCII), map_offset


def _markup_replacement(token: re.Match) -> str:
    """Replace a line break tag with a space, and other tags, comments, scripts and styles with an empty string."""
    if token[1]:
        return " " if token[1].lower().removeprefix("/") == "br" else ""
    return "" if token[0].startswith("<!") else token[0]


def _make_match_counter(text: str, word: str) -> Callable[[int, int], tuple[int, int]]:
    """Build a function returning a range's whole-word match count and first match offset (1-based, in code points)."""

    def is_whole_word(offset: int, start: int, end: int) -> bool:
        neighbors = (
            index for index in (offset - 1, offset + len(word)) if start <= index < end
        )
        return all(
            unicodedata.category(text[index])[0] not in "LMN" for index in neighbors
        )

    offsets = {
        match.start()
        for match in re.finditer(f"(?={re.escape(word)})", text, re.IGNORECASE)
    }
    whole_word_offsets = sorted(
        offset for offset in offsets if is_whole_word(offset, 0, len(text))
    )

    def count_matches(start: int, end: int) -> tuple[int, int]:
        last = end - len(word)
        inner_indices = range(
            bisect_right(whole_word_offsets, start),
            bisect_left(whole_word_offsets, last),
        )
        edge_offsets = [
            offset
            for offset in {start, last} & offsets
            if start <= last and is_whole_word(offset, start, end)
        ]
        first_match = min(
            [
                *edge_offsets,
                *(whole_word_offsets[index] for index in inner_indices[:1]),
            ],
            default=start,
        )
        return len(inner_indices) + len(edge_offsets), first_match - start + 1

    return count_matches


def _count_element_matches(
    html: str, tag_name: str, word: str
) -> Iterator[tuple[int, int]]:
    stripped, to_stripped_offset = _replace_with_offset_map(
        html, MARKUP_PATTERN, _markup_replacement
    )
    text, to_text_offset = _replace_with_offset_map(
        stripped, CHAR_REFERENCE_PATTERN, decode_reference
    )
    count_matches = _make_match_counter(text, word)
    for span in element_spans(html, tag_name):
        start, end = map(to_stripped_offset, span)
        if None not in (bounds := (to_text_offset(start), to_text_offset(end))):
            yield count_matches(*bounds)
        else:
            # The element boundary splits a character reference, so treat the partial reference as plain text.
            element_text = re.sub(
                CHAR_REFERENCE_PATTERN, decode_reference, stripped[start:end]
            )
            yield _make_match_counter(element_text, word)(0, len(element_text))


def search_elements(pages: DataFrame, tag: str, word: str) -> DataFrame:
    """Return ``hits`` and ``first_offset`` for each ``tag`` element whose text contains the literal ``word``.

    Matches are case-insensitive and may span markup, but must not be adjacent to a Unicode letter, mark or
    number within the element.
    """
    tag_name = element_name(tag)
    if not word:
        raise ValueError("the word to look for is empty")

    @arrow_udf("array<array<int>>")
    def count_matches_udf(html: pa.Array) -> pa.Array:
        page_matches = [
            list(_count_element_matches(page.as_py() or "", tag_name, word))
            for page in html
        ]
        return pa.array(page_matches, pa.list_(pa.list_(pa.int32())))

    matches = pages.select(
        "page_id", posexplode(count_matches_udf("html")).alias("index", "found")
    ).where("found[0] > 0")
    return matches.selectExpr(
        "page_id",
        "index + 1 AS position",
        "bigint(found[0]) AS hits",
        "found[1] AS first_offset",
    )
