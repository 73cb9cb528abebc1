"""Test that texts longer than a task's chunk size are processed without truncation."""

import pytest

from funnelworks.llm.decontamination import find_contamination
from funnelworks.llm.jaccard_join import JaccardJoin
from funnelworks.llm.line_dedup import dedup_lines
from funnelworks.llm.lm_scoring import score_documents
from funnelworks.llm.queries import TOKENIZER_FILE, resolve_tokenizer_path
from funnelworks.llm.token_files import read_token_files, write_token_files
from tests.llm.corpora import counted, documents, generate_text

NUM_WORDS = 200_000
BODY = " ".join(f"w{number}" for number in range(NUM_WORDS))
ENDING = generate_text("ending", 20)


@pytest.fixture(scope="module")
def docs(spark):
    return documents(
        spark,
        [
            (0, f"{BODY}\n{ENDING}"),
            (1, BODY),
            *[(doc_id, ENDING) for doc_id in range(2, 6)],
        ],
    )


def test_line_dedup_removes_repeated_last_line(docs):
    assert counted(dedup_lines(docs).where("doc_id = 0"), "n_dropped", "text") == {
        (1, BODY): 1
    }


def test_detects_contamination_at_end_of_text(spark, docs):
    contamination_df = find_contamination(
        docs, spark.createDataFrame([(1, ENDING)], "item_id long, text string")
    )
    assert counted(contamination_df.where("doc_id < 2"), "n_words", "n_hit") == {
        (NUM_WORDS + 20, 20): 1,
        (NUM_WORDS, 0): 1,
    }


def test_all_tokens_are_scored(docs):
    assert counted(
        score_documents(docs).where("doc_id = 0"), "n_tokens", "n_known"
    ) == {(NUM_WORDS + 21, NUM_WORDS + 21): 1}


def test_all_shingles_are_compared(docs):
    assert counted(JaccardJoin(docs).pairs()) == {
        (0, 1, (NUM_WORDS - 4) / (NUM_WORDS + 16)): 1
    }


def test_all_token_ids_are_written(spark, docs, tmp_path, tiktoken_ids):
    write_token_files(
        docs, resolve_tokenizer_path(TOKENIZER_FILE), str(tmp_path / "tokens")
    )
    second_doc = (
        read_token_files(spark, str(tmp_path / "tokens")).where("doc_id = 1").first()
    )
    assert (second_doc.start, second_doc.n_tokens) == (
        len(tiktoken_ids(f"{BODY}\n{ENDING}")) + 1,
        len(tiktoken_ids(BODY)) + 1,
    )
