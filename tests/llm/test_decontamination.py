"""Test suffix arrays against naive sorting, and contamination against brute-force matching."""

import hashlib
import random
import re
from collections import defaultdict
from os.path import commonprefix

import numpy as np
import pytest

from tests.llm.support import (
    collect_by_id,
    with_conflicting_columns,
    documents,
    lower,
    generate_random_text,
    read_table_rows,
)
from tests.support import collect_records, table
from tickwright.llm.corpus import TABLE_SCHEMAS
from tickwright.llm.decontamination import decontaminate, find_contamination
from tickwright.llm.queries import contamination_report
from tickwright.llm.suffix_array import build_suffix_array


def reference_tokenize(text):
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text)))


def build_reference_matcher(items, window):
    """Build a function that returns a text's matched word count and longest match per item."""
    suffixes = defaultdict(list)
    for item_id, text in items:
        tokens = reference_tokenize(text)
        for start in range(max(len(tokens) - window + 1, bool(tokens))):
            suffixes[tokens[start : start + window]].append(
                (str(item_id), tokens[start:])
            )
    ngram_sizes = set(map(len, suffixes))

    def search(text):
        tokens = reference_tokenize(text)
        hit_positions = set()
        longest = {}
        for start, size in (
            (s, n) for n in ngram_sizes for s in range(len(tokens) - n + 1)
        ):
            for item_id, suffix in suffixes.get(tokens[start : start + size], ()):
                hit_positions.update(range(start, start + size))
                match = len(commonprefix([tokens[start:], suffix])), -start
                longest[item_id] = max(longest.get(item_id, match), match)
        return len(hit_positions), longest

    return search


@pytest.mark.parametrize("n_distinct", [1, 2, 50])
def test_suffixes_are_sorted(n_distinct):
    tokens = random.Random(11).choices(range(n_distinct), k=700)
    expected = sorted(range(len(tokens)), key=lambda start: tokens[start:])
    assert build_suffix_array(np.array(tokens)).tolist() == expected


def test_contamination_report_matches_brute_force(spark, corpus, corpus_dir):
    search = build_reference_matcher(
        [item.values() for item in read_table_rows(corpus_dir, "benchmark")], 10
    )
    report = collect_by_id(contamination_report(spark, corpus_dir))
    assert any(row["contaminated"] for row in report.values())
    for doc in corpus:
        n_hit, longest = search(doc["text"])
        digest = hashlib.sha256(",".join(sorted(longest)).encode()).hexdigest()
        expected = [
            len(reference_tokenize(doc["text"])),
            n_hit,
            len(longest),
            digest,
            n_hit > 0,
        ]
        assert list(report[doc["doc_id"]].values())[1:6] == expected


def test_finds_longest_matches_with_small_shards_and_blocks(spark):
    rng = random.Random(12)
    items = [(n, generate_random_text(rng, rng.randrange(2, 30), 4)) for n in range(25)]
    items += [(30, None), (31, "?!"), (32, "É-b"), (33, "w0 " * 50), items[0]]
    texts = [generate_random_text(rng, rng.randrange(60), 4) for _ in range(60)]
    texts += [None, "", "w0," * 3000, "x É_B", "é b", "É", "b"]
    benchmark = table(spark, TABLE_SCHEMAS["benchmark"], items)
    search = build_reference_matcher(items, 5)
    actual = collect_by_id(
        find_contamination(documents(spark, texts), benchmark, 5, 300, 600)
    )
    tokens_by_item = {str(item_id): reference_tokenize(text) for item_id, text in items}
    for doc_id, text in enumerate(texts):
        matches = actual[doc_id]["matches"]
        longest = {m["item_id"]: (m["n_words"], -m["doc_word"]) for m in matches}
        assert (actual[doc_id]["n_hit"], longest) == search(text)
        for m in matches:
            item_tokens, length = tokens_by_item[m["item_id"]], m["n_words"]
            ngrams = [
                item_tokens[start : start + length] for start in range(len(item_tokens))
            ]
            assert (
                ngrams.index(reference_tokenize(text)[m["doc_word"] :][:length])
                == m["item_word"]
            )


@pytest.mark.parametrize("window", [1, 4, 5, 10, 13])
def test_matches_windows_requiring_multiple_probes(spark, window):
    rng = random.Random(window)
    # With a vocabulary this large, only four words fit in one probe key.
    items = [(0, " ".join(f"v{n}" for n in range(9000)))]
    items += [
        (n, generate_random_text(rng, rng.randrange(1, 30), 2)) for n in range(1, 20)
    ]
    texts = [generate_random_text(rng, rng.randrange(80), 2 + n % 2) for n in range(40)]
    benchmark = table(spark, TABLE_SCHEMAS["benchmark"], items)
    search = build_reference_matcher(items[1:], window)
    actual = collect_by_id(
        find_contamination(documents(spark, texts).coalesce(1), benchmark, window)
    )
    for doc_id, text in enumerate(texts):
        longest = {
            m["item_id"]: (m["n_words"], -m["doc_word"])
            for m in actual[doc_id]["matches"]
        }
        assert (actual[doc_id]["n_hit"], longest) == search(text)


def test_long_overlaps_match_in_full_even_when_repetitive(spark):
    long_text = generate_random_text(random.Random(13), 100_000)
    benchmark = table(
        spark,
        TABLE_SCHEMAS["benchmark"],
        [(1, f"a b {long_text}"), (2, "la " * 50_000)],
    )
    actual = collect_by_id(
        find_contamination(
            documents(spark, [f"c {long_text} d", "la " * 70_000]), benchmark
        )
    )
    assert [actual[doc_id]["n_hit"] for doc_id in (0, 1)] == [100_000, 70_000]
    matches = [
        tuple(m.values()) for doc_id in (0, 1) for m in actual[doc_id]["matches"]
    ]
    assert matches == [("1", 100_000, 1, 2), ("2", 50_000, 0, 0)]


def test_removes_only_contaminated_rows(spark):
    rows = [(1, "the Answer: is 42!")] * 2 + [(2, "the answer")] * 2
    rows += [(3, "is 42"), (4, None)]
    docs = with_conflicting_columns(
        documents(spark, [{"doc_id": n, "text": text} for n, text in rows])
    )
    benchmark = table(spark, TABLE_SCHEMAS["benchmark"], [(None, "answer is 42")])
    assert (
        collect_records(decontaminate(docs, benchmark), "doc_id")
        == collect_records(docs, "doc_id")[2:]
    )
    assert decontaminate(docs, benchmark.limit(0)).count() == len(rows)
    assert decontaminate(docs.limit(0), benchmark).count() == 0
