from collections import Counter

from tokenizers import Tokenizer

import corpus_pipeline
from meterproof.folders import Folder
from meterproof.llm.batches import resolve_tokenizer_path
from meterproof.llm.queries import TOKENIZER
from tests.llm.corpora import documents, generate_text, with_conflicting_columns
from tests.support import collect_sorted_rows


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    clean_texts = {doc_id: generate_text(doc_id) for doc_id in range(30)} | {
        30: generate_text(30, 50_000)
    }
    rows = [
        (doc_id, text, ("a", "b", None)[doc_id % 3], None)
        for doc_id, text in clean_texts.items()
    ]
    rows += [
        (40, None),
        (41, ""),
        (42, "too short"),
        (43, "buy it now " * 50),
        (44, generate_text(44).replace(" ", "### ")),
    ]
    # The email address is synthetic test data.
    rows += [
        rows[0],
        (50, clean_texts[1]),
        (51, clean_texts[2] + " more"),
        (60, f"{generate_text(60)} ann@mail.example.org", "a"),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "kept size spans token_ids document digest"
    )
    columns, results = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs = results[name] = spark.read.parquet(str(tmp_path / name))
    filtered_df, deduplicated_df, masked_df, mixed_df, encoded_df = results.values()

    assert all(
        result.columns == columns
        for result in (filtered_df, deduplicated_df, masked_df, mixed_df)
    )
    assert collect_sorted_rows(filtered_df, "doc_id") == list(
        zip([0, *clean_texts, 50, 51, 60])
    )
    assert collect_sorted_rows(deduplicated_df, "doc_id") == list(
        zip([*clean_texts, 60])
    )
    expected_texts = clean_texts | {60: f"{generate_text(60)} [EMAIL]"}
    assert collect_sorted_rows(masked_df, "doc_id", "text", "n_chars") == [
        (*item, len(item[1])) for item in expected_texts.items()
    ]
    sampled_rows = collect_sorted_rows(mixed_df, "doc_id", "text")
    assert (
        set(sampled_rows) <= expected_texts.items()
        and max(Counter(sampled_rows).values()) == 2
    )
    reference = Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER))
    assert collect_sorted_rows(encoded_df, "doc_id", "token_ids") == [
        (doc_id, reference.encode(text).ids) for doc_id, text in sampled_rows
    ]


def test_pipeline_handles_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert "token_ids" in result.columns and result.isEmpty()


def test_pipeline_deletes_intermediate_outputs(spark, tmp_path, monkeypatch):
    input_files = []

    def record_input_file(_, docs, __):
        input_files.append(Folder(spark, docs.inputFiles()[0]))
        return docs

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("noting", record_input_file)] * 3)
    documents(spark, [(1, generate_text(1))]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert collect_sorted_rows(corpus_pipeline.run(spark, str(tmp_path)), "doc_id") == [
        (1,)
    ]
    assert [file.exists() for file in input_files] == [True, False, False]
