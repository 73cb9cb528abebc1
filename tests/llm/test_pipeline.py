"""Tests that each corpus pipeline stage removes only the rows it is meant to filter out."""

import hashlib

import pytest

import corpus_pipeline
from funnelworks.llm.corpus import store
from tests.llm.corpora import counted, documents, generate_text

BENCHMARK_ITEM = generate_text("benchmark item", 25)


def write_folder(spark, folder, rows):
    documents(spark, rows, ", lang string").write.parquet(
        str(folder / "documents.parquet")
    )
    spark.createDataFrame(
        [(1, BENCHMARK_ITEM)], "item_id long, text string"
    ).write.parquet(str(folder / "benchmark.parquet"))
    return str(folder)


def test_each_stage_drops_only_its_target_rows(spark, tmp_path, tiktoken_ids):
    clean_rows = [
        (n, generate_text(n, 80, lang), lang)
        for n, lang in enumerate(["en", "de", "fr"] * 15, start=100)
    ]
    clean_rows += [
        (None, generate_text("no id", 80), "en"),
        (200, generate_text("no label", 20_000), None),
    ]
    dropped_by_stage = {
        "language_id": [(1, None, "en"), (2, "", None), (3, "404 - 500", "de")],
        "exact_dedup": [(4, clean_rows[0][1].upper(), "en"), clean_rows[1]],
        "jaccard_join": [(300, f"{clean_rows[3][1]} more", "en")],
        "decontamination": [(5, f"{generate_text(5, 60)} {BENCHMARK_ITEM}", "en")],
    }
    remaining_rows = [*clean_rows, *sum(dropped_by_stage.values(), [])]
    folder = write_folder(spark, tmp_path, remaining_rows)
    docs = input_df = spark.read.parquet(f"{folder}/documents.parquet")
    *filters, (_, tokenize) = corpus_pipeline.STAGES
    for name, stage in filters:
        docs = store(stage(spark, docs, folder), name)
        for row in dropped_by_stage[name]:
            remaining_rows.remove(row)
        assert docs.dtypes == input_df.dtypes
        assert counted(docs) == counted(
            documents(spark, remaining_rows, ", lang string")
        ), name

    tokens = {
        row.doc_id: (tuple(row.token_ids), row.decoded_sha256)
        for row in tokenize(spark, docs, folder).collect()
    }
    assert tokens == {
        n: (tiktoken_ids(text), hashlib.sha256(text.encode()).hexdigest())
        for n, text, _ in clean_rows
    }


def test_empty_table_passes_through_all_stages(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_folder(spark, tmp_path, []))
    assert result.columns == ["doc_id", "token_ids", "n_tokens", "decoded_sha256"]
    assert result.isEmpty()


def test_rerun_skips_completed_stages_unless_input_changed(
    spark, tmp_path, monkeypatch
):
    folder = write_folder(spark, tmp_path, [(1, "a", "en")])
    output = str(tmp_path / "out")
    executed_stages = []

    def run_with_filters(**conditions):
        def make_stage(name):
            return name, lambda spark, docs, folder: executed_stages.append(
                name
            ) or docs.where(conditions[name])

        monkeypatch.setattr(
            corpus_pipeline, "STAGES", list(map(make_stage, conditions))
        )
        return corpus_pipeline.run(spark, folder, output)

    with pytest.raises(Exception, match="stopped"):
        run_with_filters(first="true", second="raise_error('stopped') IS NULL")
    for _ in range(2):
        assert run_with_filters(first="true", second="true").count() == 1
    assert executed_stages == ["first", "second", "second"]
    documents(spark, [(2, "b", "en")], ", lang string").write.mode("append").parquet(
        f"{folder}/documents.parquet"
    )
    assert run_with_filters(first="true", second="true").count() == 2
