"""Queries that run each corpus operator on a full table in a data directory, replacing large outputs with digests."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, sha2

from funnelworks.llm.byte_bpe import BytePairCodec, encode_and_decode
from funnelworks.llm.corpus import text_or_empty
from funnelworks.llm.decontamination import find_contamination
from funnelworks.llm.exact_dedup import find_exact_duplicates
from funnelworks.llm.jaccard_join import JaccardJoin
from funnelworks.llm.language_id import fit_language_identifier
from funnelworks.llm.license_scan import LicenseScanner
from funnelworks.llm.line_dedup import dedup_lines
from funnelworks.llm.lm_scoring import score_documents
from funnelworks.llm.sharding import assign_shards, text_size
from funnelworks.llm.token_files import read_token_files, write_token_files
from funnelworks.llm.url_filter import UrlRule, classify_urls
from funnelworks.sources.files import join_path
from funnelworks.sources.tables import table_path
from funnelworks.sources.workspace import create_work_dir

RANK_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"

URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of a Parquet table in ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, falling back to the ``TOKENIZER_DIR`` env var."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(directory, name)


def _is_held_out(num_folds: int) -> Column:
    """Flag ids in the held-out fold. The split is reproducible across engines, and null ids are never held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % num_folds == 2, lit(False))


def balanced_shards(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Assign each document a shard and slot. Shards are contiguous id ranges of roughly equal size in bytes."""
    doc_sizes = read_table(spark, data_dir, "documents").select(
        "doc_id",
        text_size().alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
        lit("bytes").alias("law"),
    )
    return assign_shards(doc_sizes, shards, col("size")).withColumn(
        "grown_shard", lit(None).cast("int")
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring ASCII case, and which document is retained."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents")).drop("doc")


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of boilerplate lines removed from each document and a digest of the remaining text."""
    cleaned = dedup_lines(read_table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 75% of the labels."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_language_identifier(docs.where(~_is_held_out(4)))
    predictions = docs.select(
        "doc_id",
        _is_held_out(4).alias("held_out"),
        model.predict("text").alias("guess"),
    )
    return predictions.selectExpr(
        "doc_id",
        "held_out",
        "guess.lang AS lang_pred",
        "guess.score",
        "guess.ambiguous",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by URL rule, falling back to similarity to rule-matched URLs."""
    classified = classify_urls(read_table(spark, data_dir, "pages"), URL_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document come from benchmark items, and from which."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "CAST(size(item_ids) AS long) AS n_items",
        "sha2(array_join(array_sort(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "contaminated",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under an n-gram model trained on six sevenths of the corpus."""
    return score_documents(read_table(spark, data_dir, "documents"), _is_held_out(7))


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded bytes."""
    codec = BytePairCodec.from_rank_file(
        resolve_tokenizer_path(RANK_FILE, tokenizer_dir)
    )
    return encode_and_decode(
        read_table(spark, data_dir, "documents"), codec
    ).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(array_join(CAST(token_ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def token_file_round_trip(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as token files, read them back, and return each document's offset and checksum."""
    path = join_path(output_dir or create_work_dir(spark, "token-files"), "tokens")
    write_token_files(
        read_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(TOKENIZER_FILE, tokenizer_dir),
        path,
    )
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates into connected components, using a Jaccard threshold of 0.75 on five-word shingles."""
    components = JaccardJoin(read_table(spark, data_dir, "documents")).components()
    return components.select("doc_id", "n_shingles", "component_id")


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license phrase positions and its labels from phrase and template matches."""
    report = LicenseScanner(read_table(spark, data_dir, "documents")).report()
    return report.selectExpr(
        "doc_id",
        "n_words",
        "CAST(size(mentions) AS long) AS n_base",
        "array_min(mentions.start) AS first_word",
        "array_max(mentions.start) AS last_word",
        "array_join(sort_array(array_distinct(mentions.label)), ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "score",
    )
