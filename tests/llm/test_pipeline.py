"""Test that each pipeline stage takes effect, on the stored corpus and on edge-case inputs."""

from collections import Counter
from itertools import accumulate

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    with_conflicting_columns,
    documents,
    read_table_rows,
    write_tables,
)
from tests.llm.test_decontamination import build_reference_matcher
from tests.llm.test_jaccard_join import reference_duplicate_groups
from tests.support import collect_records
from tickwright.llm.corpus import read_corpus_table
from tickwright.sources.storage import materialize


def test_each_stage_processes_previous_stage_output(spark, corpus, corpus_dir):
    rows = [
        *corpus[:400],
        *corpus[:5],
        *corpus[-len(EDGE_CASE_TEXTS) :],
        {"text": corpus[1]["text"]},
    ]
    docs, outputs = with_conflicting_columns(documents(spark, rows)), []
    originals = {row["doc_id"]: row for row in collect_records(docs)}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, corpus_dir), name)
        outputs.append(collect_records(docs))
    assert all(
        row == originals[row["doc_id"]] for output in outputs[:-1] for row in output
    )
    filtered, deduplicated, decontaminated, mixed, encoded = (
        Counter(r["doc_id"] for r in rows) for rows in outputs
    )

    labels = [
        label
        for label in read_table_rows(corpus_dir, "labels")
        if label["doc_id"] in originals
    ]
    n_correct = sum(
        (x["doc_id"] in filtered) == (x["quality"] > x["toxic"]) for x in labels
    )
    assert n_correct > 0.95 * len(labels)
    texts = {
        doc_id: originals[doc_id]["text"] for doc_id in filtered if doc_id is not None
    }
    assert (
        deduplicated
        == Counter({root for _, root in reference_duplicate_groups(texts).values()})
        != filtered
    )
    matcher = build_reference_matcher(
        [item.values() for item in read_table_rows(corpus_dir, "benchmark")], 10
    )
    assert (
        decontaminated
        == Counter(doc_id for doc_id in deduplicated if not matcher(texts[doc_id])[0])
        != deduplicated
    )
    assert mixed.keys() < decontaminated.keys() and 1 < max(mixed.values()) <= 3
    assert encoded == mixed


def test_end_to_end_run_writes_only_clean_documents_and_covers_all_sources(
    spark, corpus, corpus_dir
):
    written = collect_records(corpus_pipeline.run(spark, corpus_dir), "start")
    end_offsets = list(accumulate(row["n_tokens"] for row in written))
    assert [row["start"] for row in written] == [0, *end_offsets[:-1]]
    repeat_counts = Counter(row["doc_id"] for row in written)
    assert (
        list(repeat_counts) == sorted(repeat_counts)
        and max(repeat_counts.values()) <= 3
    )

    retained_docs = [doc for doc in corpus if doc["doc_id"] in repeat_counts]
    assert {doc["source"] for doc in retained_docs} >= {
        doc["source"] for doc in corpus
    } - {None}
    texts = {doc["doc_id"]: doc["text"] for doc in retained_docs}
    assert all(
        doc_id == root
        for doc_id, (_, root) in reference_duplicate_groups(texts).items()
    )
    matcher = build_reference_matcher(
        [item.values() for item in read_table_rows(corpus_dir, "benchmark")], 10
    )
    assert not any(matcher(text)[0] for text in texts.values())


def test_empty_corpus_produces_empty_output(spark, corpus_dir, tmp_path):
    other_tables = {
        name: read_corpus_table(spark, corpus_dir, name)
        for name in ("labels", "benchmark")
    }
    input_dir = write_tables(tmp_path, documents=documents(spark, []), **other_tables)
    assert corpus_pipeline.run(spark, input_dir).count() == 0


def make_null_and_duplicate_id_case(valid_text, invalid_text):
    """Return rows with both texts under null and duplicate IDs, and the expected filter output."""
    shared_id = 10**15
    pairs = [
        (None, valid_text),
        (shared_id, valid_text),
        (shared_id, valid_text),
        (None, invalid_text),
        (shared_id, invalid_text),
    ]
    return [{"doc_id": n, "text": text, "source": "odd"} for n, text in pairs], Counter(
        pairs[:3]
    )


def test_removes_benchmark_text_with_null_or_duplicate_id(spark, corpus_dir):
    benchmark_text = max(
        (row["text"] for row in read_table_rows(corpus_dir, "benchmark")), key=len
    )
    rows, expected = make_null_and_duplicate_id_case(
        "z is the greater text", f"a {benchmark_text}"
    )
    docs = with_conflicting_columns(documents(spark, rows))
    filtered_df = corpus_pipeline.remove_benchmark_text(spark, docs, corpus_dir)
    assert (
        Counter((row["doc_id"], row["text"]) for row in collect_records(filtered_df))
        == expected
    )


def test_removes_low_quality_text_with_null_or_duplicate_id(spark, corpus, corpus_dir):
    clean_ids = {
        x["doc_id"]
        for x in read_table_rows(corpus_dir, "labels")
        if x["quality"] > x["toxic"]
    }
    clean_text = next(
        doc["text"]
        for doc in corpus
        if doc["doc_id"] in clean_ids and len(doc["text"]) > 900
    )
    # The spam text is synthetic.
    rows, expected = make_null_and_duplicate_id_case(
        clean_text, "### $$$ BUY NOW 123 " * 40
    )
    docs = with_conflicting_columns(documents(spark, [*corpus, *rows]))
    filtered_df = corpus_pipeline.filter_quality(spark, docs, corpus_dir).where(
        "source = 'odd'"
    )
    assert (
        Counter((row["doc_id"], row["text"]) for row in collect_records(filtered_df))
        == expected
    )
