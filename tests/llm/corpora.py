"""Small synthetic test corpora, including edge-case rows."""

import random
import re
import string
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = {
    "en": "th he in er an wh ing ed sh ly tion ea".split(),
    "de": "sch ung ei ü keit ver zu ch ge pf ä tz".split(),
    "fr": "eau oi é que ment ai è eux gn ç on ll".split(),
    "ru": "ст но ов пр ия ка ль ж ый ще то ни".split(),
}
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "doc row key size shard slot part block copy lot name set score position prefix lines token_ids".split()


def lower_ascii(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))


def generate_text(seed: object, num_words: int, lang: str = "en") -> str:
    rng = random.Random(f"{seed}:{lang}")
    return " ".join(
        "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def apply_random_edits(text: str, seed: object, num_edits: int) -> str:
    """Return the text with words randomly replaced, deleted or inserted."""
    rng = random.Random(str(seed))
    words = text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = [f"new{rng.random()}"] * rng.randint(
            0, 1
        )
    return " ".join(words)


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with null, empty and long texts, a long word, unusual characters, and null/duplicate/extreme ids."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c "),
        (9004, "One"),
        (9005, "oNE"),
        (9006, "ÄÖ äö İ ß \u00a0 \u2003x\u0085 \x1c \x00 漢字 🎬 e\u0301"),
        (
            9007,
            "don't I'M we'll 'tis  two  spaces \n\n\n 12345 6.7, a1b2 <|endoftext|> </s> ",
        ),
        (9008, generate_text("long", 30_000)),
        (9009, "ab" * 1500 + "!" * 700 + " " * 300 + "x"),
        (9010, generate_text("twice", 30)),
        (9010, generate_text("twice", 30)),
        (9011, generate_text("same id", 20)),
        (9011, generate_text("other text", 25)),
        (None, generate_text("no id", 15)),
        (None, None),
        (-(2**63), "lowest id"),
        (2**63 - 1, "highest id"),
    ]


def documents(spark: SparkSession, rows, extra_schema: str = "") -> DataFrame:
    """Build a DataFrame in a few partitions, with extra columns that collide with the operators' internal names."""
    docs_df = spark.createDataFrame(
        rows, f"doc_id long, text string{extra_schema}"
    ).coalesce(3)
    return docs_df.withColumns(
        {name: lit(f"own {name}") for name in CONFLICTING_COLUMN_NAMES}
    )


def counted(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples."""
    return Counter(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )
