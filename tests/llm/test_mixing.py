"""Test mixing targets and block allocation against a sequential reference, and block contents."""

from collections import Counter, defaultdict

import pytest

from tests.llm.support import collect_by_id, with_conflicting_columns, documents, words
from tests.support import collect_column, collect_records, table
from tickwright.llm.mixing import MixSettings, mix_sources, materialize_mix
from tickwright.llm.queries import source_mix, build_standard_mix

DOCS_SCHEMA = "doc_id bigint, source string, text string"
WEIGHTS_SCHEMA = "source string, weight double"


def reference_targets(sizes, weights):
    targets = {}
    while True:
        uncapped = [source for source in sizes if source not in targets]
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights[s] for s in uncapped
        )
        capped = {
            s: 3 * sizes[s] for s in uncapped if weights[s] * scale > 3 * sizes[s]
        }
        if not capped:
            return targets | {source: weights[source] * scale for source in uncapped}
        targets |= capped


def test_sources_approximate_targets_regardless_of_partitioning(
    spark, corpus, corpus_dir
):
    sizes = Counter()
    sampled_words = Counter()
    mixed = collect_by_id(source_mix(spark, corpus_dir))
    for doc in corpus:
        sizes[doc["source"]] += len(words(doc["text"]))
    sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = reference_targets(
        sizes, {source: rank % 3 + 1 for rank, source in enumerate(sources)}
    )
    for doc in corpus:
        row, source = mixed[doc["doc_id"]], doc["source"]
        assert (row["size"], row["source_size"]) == (
            len(words(doc["text"])),
            sizes[source],
        )
        assert row["target"] == pytest.approx(targets[source])
        assert 0 <= row["taken"] <= 3 * row["size"]
        sampled_words[source] += row["taken"]
    assert all(
        abs(sampled_words[source] - target) < 40 for source, target in targets.items()
    )
    assert (
        collect_by_id(
            build_standard_mix(documents(spark, corpus[::-1]).repartition(7)).documents
        )
        == mixed
    )


def test_allocates_fixed_size_blocks_by_highest_quotient(spark):
    lengths = {
        "big": [37] * 60,
        "long": [900],
        "small": [3, 11],
        "tiny": [1],
        "off": [50],
    }
    lengths[None] = [20] * 9
    weights = {
        "big": 2.0,
        "long": 5.0,
        "small": 4.0,
        "tiny": 1.0,
        "off": 0.0,
        None: 1.0,
    }
    rows = [(source, n) for source, doc_lengths in lengths.items() for n in doc_lengths]
    docs = table(
        spark,
        DOCS_SCHEMA,
        [(i, source, "w " * n) for i, (source, n) in enumerate(rows)],
    )
    settings = MixSettings(block_words=8, blocks_per_shard=50)
    mix = mix_sources(
        with_conflicting_columns(docs),
        table(spark, WEIGHTS_SCHEMA, weights.items()),
        settings,
    )

    sizes = {source: sum(doc_lengths) for source, doc_lengths in lengths.items()}
    targets = reference_targets(sizes, weights)
    allocated = Counter()
    quotas = Counter()
    block_sizes = []
    for block in range(sum(int(target / 8 + 0.5) for target in targets.values())):
        winner = max(
            sizes, key=lambda source: targets[source] / (2 * allocated[source] + 1)
        )
        block_sizes.append(min(8, round(targets[winner]) - 8 * allocated[winner]))
        allocated[winner] += 1
        quotas[block // 50, winner] += 1
    assert not allocated["tiny"]
    quotas[block // 50, "tiny"] = 1
    assert {
        (q["shard"], q["source"]): q["n_blocks"] for q in collect_records(mix.quotas)
    } == quotas

    words_per_block = Counter()
    word_usage = defaultdict(Counter)
    for piece in collect_records(mix.pieces, "seat", "position"):
        assert piece["position"] == words_per_block[piece["seat"]]
        words_per_block[piece["seat"]] += piece["n_words"]
        word_range = range(piece["first_word"], piece["first_word"] + piece["n_words"])
        assert word_range[-1] < rows[piece["doc_id"]][1]
        word_usage[rows[piece["doc_id"]][0]].update(
            (piece["doc_id"], word) for word in word_range
        )
    assert list(words_per_block.values()) == [*block_sizes, 3]
    for source, counts in word_usage.items():
        min_count = min(counts.values()) if len(counts) == sizes[source] else 0
        assert max(counts.values()) <= min(min_count + 1, 3)


def test_many_small_sources_meet_targets_without_inflating_block_count(spark):
    rows = [
        (-1, "large", "w " * 300_000),
        (-2, "240", "w " * 80),
        (-3, "480", "w " * 160),
    ]
    rows += [(n, f"small {n}", "w " * (1 + n % 9)) for n in range(600)]
    mix = build_standard_mix(table(spark, DOCS_SCHEMA, rows))
    planned = collect_records(mix.documents, "size")
    assert all(row["taken"] == row["target"] == 3 * row["size"] for row in planned[:-1])
    assert 0 <= planned[-1]["target"] - planned[-1]["taken"] <= 32
    assert sum(collect_column(mix.quotas, "n_blocks")) < 300_000 / 64 + 603


def test_quotient_ties_are_broken_by_source_sort_order(spark):
    docs = table(
        spark,
        DOCS_SCHEMA,
        [(n, source, "w " * 8) for n, source in enumerate([None, "b", "a"])],
    )
    weights = docs.selectExpr("source", "1 AS weight")
    mix = mix_sources(docs, weights, MixSettings(block_words=4, blocks_per_shard=1))
    assert collect_column(mix.quotas, "source", "shard") == ["a", "b", None] * 2


def test_whole_document_sampling_approximates_planned_words_per_source(spark, corpus):
    long_docs = [
        {"doc_id": -n, "source": f"few {n % 3}", "text": "w " * 90_000}
        for n in range(1, 7)
    ]
    docs = documents(spark, corpus + long_docs)
    mix = build_standard_mix(docs)
    max_sizes = Counter()
    deficits = Counter()
    planned = collect_by_id(mix.documents)
    for row in planned.values():
        deficits[row["source"]] += row["taken"]
        max_sizes[row["source"]] = max(max_sizes[row["source"]], row["size"])
    sampled = [
        planned[doc_id]
        for doc_id in collect_column(materialize_mix(docs, mix), "doc_id")
    ]
    for row in sampled:
        deficits[row["source"]] -= row["size"]
    n_sampled = Counter(row["source"] for row in sampled)
    assert n_sampled.keys() == deficits.keys()
    assert all(
        abs(n) <= max_sizes[s] / 2 or n_sampled[s] == 1 > n for s, n in deficits.items()
    )


def test_upsamples_whole_documents_and_handles_nulls_and_duplicates(spark):
    rows = [
        (1, "a", "x " * 10),
        (1, "a", "x " * 10),
        (None, "a", "lost"),
        (2, "empty", None),
    ]
    rows += [(n, "b", "y " * 10) for n in range(10, 19)]
    docs = with_conflicting_columns(table(spark, DOCS_SCHEMA, rows))
    weights = table(
        spark, WEIGHTS_SCHEMA, [("a", 1.0), ("a", None), ("b", 1.0), ("empty", 9.0)]
    )
    mixed_df = materialize_mix(docs, mix_sources(docs, weights))
    assert mixed_df.columns == docs.columns
    assert Counter(collect_column(mixed_df, "source")) == {
        "a": 3,
        "b": pytest.approx(7, abs=1),
    }


@pytest.mark.parametrize("texts", [[], [None, " "]])
def test_corpus_without_words_produces_empty_mix(spark, texts):
    mix = build_standard_mix(documents(spark, texts))
    planned = [(row["target"], row["taken"]) for row in collect_records(mix.documents)]
    assert planned == [(0, 0)] * len(texts)


def test_broadcasts_small_repeat_table_to_avoid_shuffling_documents(spark):
    docs = table(
        spark, DOCS_SCHEMA, [(n, f"s{n % 2}", "some made up words") for n in range(20)]
    )
    config_key = "spark.sql.autoBroadcastJoinThreshold"
    spark.conf.set(config_key, "-1")
    try:
        mixed_df = materialize_mix(docs, build_standard_mix(docs))
        plan = mixed_df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset(config_key)
    assert "BuildRight" in plan and "hashpartitioning" not in plan
