"""Corpus pipeline: language filtering, deduplication, benchmark decontamination and tokenization.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of input tables. All but the last
filter rows without changing the schema. Duplicate rows are reduced to one, null and empty texts are dropped in
the first stage, and every stage accepts an empty table. A very long text is loaded in full by the task that reads
it and can use up to 30 times its size in memory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2

from funnelworks.llm.byte_bpe import BytePairCodec, encode_and_decode
from funnelworks.llm.corpus import shuffle_cleanup
from funnelworks.llm.decontamination import drop_contaminated
from funnelworks.llm.exact_dedup import drop_exact_duplicates
from funnelworks.llm.jaccard_join import drop_near_duplicates
from funnelworks.llm.language_id import drop_unidentified, fit_language_identifier
from funnelworks.llm.queries import RANK_FILE, read_table, resolve_tokenizer_path
from funnelworks.sources.checked_files import FileValidationCache
from funnelworks.sources.files import join_path
from funnelworks.sources.stored import SnapshotTable
from funnelworks.sources.tables import table_path
from funnelworks.sources.workspace import create_work_dir


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts with no letters or an ambiguous language, using a model fitted on rows with a non-null ``lang``."""
    return drop_unidentified(docs, fit_language_identifier(docs))


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring ASCII case, keeping the largest id. Null texts are treated as empty."""
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (shingle similarity 0.75) and all documents with no words."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with ten consecutive words of a benchmark item, or all of a shorter one."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids``, ``n_tokens`` and a hash of the decoded bytes. Null texts have no tokens."""
    encoded_df = encode_and_decode(
        docs, BytePairCodec.from_rank_file(resolve_tokenizer_path(RANK_FILE))
    )
    return encoded_df.select(
        "doc_id", "token_ids", "n_tokens", sha2("decoded", 256).alias("decoded_sha256")
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("exact_dedup", keep_one_exact_copy),
    ("jaccard_join", keep_one_near_copy),
    ("decontamination", keep_uncontaminated),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Each result is written as Parquet and read by the next stage.

    With an ``output_dir``, results persist after the application exits, and a rerun on the same input files resumes
    from the first incomplete stage. If those files change, the pipeline restarts in a new subdirectory.
    """
    fingerprints = [
        FileValidationCache(spark, table_path(sf_dir, name)).fingerprint()[:12]
        for name in ("documents", "benchmark")
    ]
    run_dir = join_path(
        output_dir or create_work_dir(spark, "pipeline"), "-".join(fingerprints)
    )
    docs = read_table(spark, sf_dir, "documents")
    is_complete = True
    for name, stage in STAGES:
        stage_table = SnapshotTable(spark, join_path(run_dir, name))
        is_complete = is_complete and bool(stage_table.versions())
        if is_complete:
            docs = stage_table.read()
            continue
        stage_df = stage(spark, docs, sf_dir)
        with shuffle_cleanup(spark):
            docs = stage_table.replace(stage_df)
    return docs
