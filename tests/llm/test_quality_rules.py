"""Test quality rule metrics against plain Python, decisions against labels, and the query plan."""

import random
import re
from collections import Counter

import pytest

from tests.llm.support import (
    collect_by_id,
    with_conflicting_columns,
    documents,
    generate_random_text,
    read_table_rows,
    words,
)
from tests.support import collect_column, collect_records
from tickwright.llm.corpus import read_corpus_table
from tickwright.llm.quality_rules import COUNT_COLUMNS, Threshold, apply_quality_rules
from tickwright.llm.queries import quality_rule_report


def plain_counts(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    n_duplicates = len(lines) - len(set(lines))
    return [
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        n_duplicates,
        len(repeated_positions),
    ]


def test_counts_match_reference_and_decisions_match_labels(spark, corpus, corpus_dir):
    report = collect_by_id(quality_rule_report(spark, corpus_dir))
    for doc in corpus:
        row, counts = report[doc["doc_id"]], plain_counts(doc["text"])
        assert [row[name] for name in COUNT_COLUMNS] == counts
        assert row["base_failed"] == (counts[0] < 50 or 2 * counts[-1] > counts[0])
        assert not (row["base_failed"] and row["kept"])
    labels = [
        x
        for x in read_table_rows(corpus_dir, "labels")
        if report[x["doc_id"]]["n_words"] >= 50
    ]
    assert sum(
        report[x["doc_id"]]["kept"] == x["quality"] for x in labels
    ) > 0.98 * len(labels)


def test_handles_overlapping_trigrams_duplicate_lines_and_long_text(spark):
    rng = random.Random(1)
    texts = [generate_random_text(rng, n, 3) for n in range(40)] + [
        generate_random_text(rng, 200_000, 100)
    ]
    texts += ["a\n\na\n \n \na\r\nb\na", "a b c\na b c"]
    rows = collect_records(
        apply_quality_rules(with_conflicting_columns(documents(spark, texts))), "doc_id"
    )
    assert [[row[name] for name in COUNT_COLUMNS] for row in rows] == list(
        map(plain_counts, texts)
    )


def test_thresholds_are_inclusive_and_applied_per_row(spark):
    rules = [Threshold("n_words", 2, 3), Threshold("symbol_ratio", most=0.5)]
    docs = documents(spark, ["a #", "# # a", "a b c d", None])
    failed_rules = collect_column(
        apply_quality_rules(docs.union(docs), rules), "failed", "doc_id"
    )
    assert (
        failed_rules[::2]
        == failed_rules[1::2]
        == [[], ["symbol_ratio"], ["n_words"], ["n_words"]]
    )
    assert collect_column(apply_quality_rules(documents(spark, [{}]), []), "kept") == [
        True
    ]
    assert apply_quality_rules(documents(spark, [])).count() == 0
    with pytest.raises(ValueError, match="colour"):
        apply_quality_rules(docs, [Threshold("colour", 1)])


def test_filtering_splits_each_text_once_and_never_shuffles(spark, data_dir, capsys):
    docs = read_corpus_table(spark, data_dir, "documents")
    apply_quality_rules(docs).where("kept").explain("formatted")
    plan = capsys.readouterr().out
    assert not re.search("Exchange|Python|Arrow", plan)
    assert plan.count("array_remove(split(") == 1
