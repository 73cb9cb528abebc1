"""Lexicon sampling and multilingual message formatting."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, concat_ws, get, lit, md5

from funnelworks.functions.payloads import to_json_payload
from funnelworks.operators.filters import filter_not_null
from funnelworks.operators.ranking import earliest_per_key, top_n_rows

# Translation languages, in the order they follow English in a message.
LANGUAGES = ("Spanish", "German", "Hindi", "Chinese", "Korean")


def filter_non_compound_words(lexicon: DataFrame) -> DataFrame:
    """Return the first sense of each non-compound word."""
    return earliest_per_key(
        lexicon.where(~col("word").rlike("[_-]")), ["word"], ["sense"]
    )


def sample_terms(lexicon: DataFrame, size: int, seed: int) -> DataFrame:
    """Return a uniform sample of non-compound words in ``draw_rank`` order.

    Words are ranked by a hash of the seed and the word, so neither their senses nor partitioning affect the sample.
    """
    sample_key = md5(concat(lit(f"{seed}:"), "word"))
    sampled = top_n_rows(
        filter_non_compound_words(lexicon).withColumn("lot", sample_key),
        [col("lot"), col("word")],
        size,
    )
    return sampled.withColumnRenamed("position", "draw_rank").drop("lot")


def _block(language: str, term: Column, gloss: Column) -> Column:
    return concat(lit(f"{language} - "), term, lit(" - "), gloss)


def _first_translation_block(language: str) -> Column:
    """Format the first complete translation into ``language`` as a message block, or return null if there is none."""

    def is_complete(entry: Column) -> Column:
        return (
            (entry["lang"] == language)
            & entry["term"].isNotNull()
            & entry["gloss"].isNotNull()
        )

    translation = get(F.filter("translations", is_complete), 0)
    return _block(language, translation["term"], translation["gloss"])


def multilingual_digest(
    words: DataFrame, languages: Sequence[str] = LANGUAGES
) -> DataFrame:
    """For each defined word, build a ``message`` with one block per available language and its JSON ``payload``."""
    blocks = [
        _block("English", col("word"), col("meaning")),
        *map(_first_translation_block, languages),
    ]
    messages = filter_not_null(words, "meaning").select(
        "word", concat_ws("\n\n", *blocks).alias("message")
    )
    return messages.withColumn("payload", to_json_payload(text="message"))
