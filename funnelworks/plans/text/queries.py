"""Text processing jobs that read from a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from funnelworks.plans.text import markup, search, signatures, words
from funnelworks.sources.files import join_path
from funnelworks.sources.flat_files import write_outbox
from funnelworks.sources.stored import publish_snapshot
from funnelworks.sources.tables import Tables
from funnelworks.sources.workspace import create_work_dir


def extract_elements(spark: SparkSession, data_dir: str, tag: str = "p") -> DataFrame:
    """Extract the HTML source of all elements with the given tag from each page."""
    return markup.extract_elements(Tables(spark, data_dir).pages, tag)


def first_element(spark: SparkSession, data_dir: str, tag: str = "a") -> DataFrame:
    """Extract the HTML source of the first element with the given tag from each page."""
    return markup.first_element(Tables(spark, data_dir).pages, tag)


def search_elements(
    spark: SparkSession, data_dir: str, tag: str = "p", word: str = "the"
) -> DataFrame:
    """Find elements with the given tag whose text contains ``word``, even if markup splits it."""
    return search.search_elements(Tables(spark, data_dir).pages, tag, word)


def extract_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the links from each page and resolve them to absolute URLs."""
    return markup.extract_links(Tables(spark, data_dir).pages)


def tag_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tag usage across pages to help decide which tags to extract."""
    return markup.count_tags(Tables(spark, data_dir).pages)


def char_signature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a character-frequency signature string for each document."""
    return signatures.char_signature(Tables(spark, data_dir).documents)


def sample_terms(
    spark: SparkSession, data_dir: str, size: int = 100, seed: int = 42
) -> DataFrame:
    """Return a deterministic uniform sample of non-compound words, each with its first definition."""
    senses = Tables(spark, data_dir).lexicon.drop("translations")
    return words.sample_terms(senses, size, seed).select("word", "draw_rank", "meaning")


def multilingual_digest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a six-language message per non-compound word and write the JSON payloads to an outbox for posting."""
    output_dir = output_dir or create_work_dir(spark, "digest")
    digest = words.multilingual_digest(
        words.filter_non_compound_words(Tables(spark, data_dir).lexicon)
    )
    snapshot = publish_snapshot(digest, output_dir, "word_messages")
    write_outbox(snapshot, "payload", join_path(output_dir, "outbox"))
    return snapshot
