"""Test prefix signatures, connected components and the Jaccard join against brute force."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    with_conflicting_columns,
    documents,
    lower,
    generate_random_text,
    words,
)
from tests.support import collect_records, table
from tickwright.llm import jaccard_join, shingles
from tickwright.llm.components import connected_components
from tickwright.llm.jaccard_join import (
    JoinSettings,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tickwright.llm.queries import near_duplicates
from tickwright.llm.signatures import prefix_signatures
from tickwright.sources.storage import temporary_tables


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components.update(
                dict.fromkeys(merged := components[src] | components[dst], merged)
            )
    return {node: min(component) for node, component in components.items()}


def reference_jaccard_join(texts, shingle_size=5, threshold_pct=75):
    shingle_sets = {}
    for doc_id, text in texts.items():
        tokens = words(lower(text))
        starts = range(max(len(tokens) - shingle_size + 1, bool(tokens)))
        shingle_sets[doc_id] = {
            " ".join(tokens[start : start + shingle_size]) for start in starts
        }
    overlaps = (
        (a, b, len(shingle_sets[a] & shingle_sets[b]))
        for a, b in combinations(shingle_sets, 2)
    )
    return shingle_sets, {
        (a, b): n / len(shingle_sets[a] | shingle_sets[b])
        for a, b, n in overlaps
        if n
        and 100 * n >= threshold_pct * (len(shingle_sets[a]) + len(shingle_sets[b]) - n)
    }


def reference_duplicate_groups(texts, shingle_size=5, threshold_pct=75):
    shingle_sets, edges = reference_jaccard_join(texts, shingle_size, threshold_pct)
    return {
        doc_id: (len(shingle_sets[doc_id]), root)
        for doc_id, root in reference_connected_components(shingle_sets, edges).items()
    }


def groups(df):
    return {
        doc_id: (row["n_shingles"], row["component_id"])
        for doc_id, row in collect_by_id(df).items()
    }


def apply_random_edits(rng, text, n_edits):
    tokens = text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(tokens))
        tokens[pos : pos + rng.randrange(2)] = generate_random_text(rng, 1).split()
    return " ".join(tokens)


@pytest.mark.parametrize("percent", [50, 75, 100])
@pytest.mark.parametrize("class_starts", [(), (3,), (3, 6), (1, 1, 1)])
def test_similar_sets_share_signature_valid_for_their_overlap(percent, class_starts):
    rng = np.random.default_rng(percent)
    for union_size in [*range(1, 80), *rng.integers(80, 700, 60).tolist()]:
        tokens = rng.integers(0, 2**64, union_size, np.uint64)
        counts = rng.integers(2, 9, union_size)
        overlap = -(-union_size * percent // 100)
        # Worst case: the sets differ in their rarest tokens.
        order = (
            np.lexsort((tokens, counts))
            if union_size % 2
            else rng.permutation(union_size)
        )
        differing = rng.permutation(order[: union_size - overlap])
        signature_sets = []
        for exclusive in sorted(
            np.split(differing, [rng.integers(len(differing) + 1)]), key=len
        ):
            indices = np.concatenate([exclusive, order[union_size - overlap :]])
            levels = prefix_signatures(
                len(indices), tokens[indices], counts[indices], percent, class_starts
            )
            usable = (
                s[max_overlap >= overlap]
                for s, max_overlap, is_own_level in levels
                if is_own_level or signature_sets
            )
            signature_sets.append(set().union(*usable))
        assert signature_sets[0] & signature_sets[1]


def test_single_frequent_token_does_not_produce_shared_signature():
    tokens = np.random.default_rng(7).integers(0, 2**64, 199, np.uint64)
    counts = np.full(100, 50)
    tokens[99] = 0

    def get_shared_signatures(class_starts):
        token_sets = tokens[:100], tokens[99:]
        levels_per_set = (
            prefix_signatures(100, token_set, counts, 75, class_starts)
            for token_set in token_sets
        )
        return set.intersection(
            *({s for level in levels for s in level[0]} for levels in levels_per_set)
        )

    assert get_shared_signatures(()) and not get_shared_signatures((32,))


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(8)
    chain = rng.sample(range(200), 200)
    edges = [*zip(chain, chain[1:]), *((999, n) for n in range(700, 900)), (5000, 5000)]
    edges += [
        (rng.randrange(200, 600), rng.randrange(200, 600)) for _ in range(220)
    ] * 2
    with temporary_tables(spark, "test") as materialize:
        components_df = connected_components(
            table(spark, "a bigint, b bigint", edges), materialize
        )
        roots = dict(components_df.collect())
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert roots == {node: root for node, root in expected.items() if node != root}


def test_corpus_duplicate_groups_match_brute_force(spark, corpus, corpus_dir):
    expected = reference_duplicate_groups(
        {doc["doc_id"]: doc["text"] for doc in corpus}
    )
    assert groups(near_duplicates(spark, corpus_dir)) == expected


def generate_near_threshold_clusters():
    rng = random.Random(9)
    base_text, mutated_text = generate_random_text(rng, 100), generate_random_text(
        rng, 130
    )
    texts = [apply_random_edits(rng, base_text, rng.randrange(6)) for _ in range(150)]
    texts += [
        f"{base_text} {generate_random_text(rng, rng.randrange(45))}" for _ in range(80)
    ]
    texts += [
        mutated_text := apply_random_edits(rng, mutated_text, 3) for _ in range(40)
    ]
    texts += [generate_random_text(rng, rng.randrange(14), 3) for _ in range(150)] + [
        base_text.upper()
    ] * 200
    texts += ["a b c d e f g", "a b c d e f g h", "a b c d e f g h i j"]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "settings",
    [
        JoinSettings(class_starts=(4, 30), hot_count=20, tile_sets=50),
        JoinSettings(1, 60, (2,)),
    ],
)
def test_near_threshold_clusters_match_brute_force(spark, settings):
    texts = generate_near_threshold_clusters()
    groups_df = find_near_duplicate_groups(
        documents(spark, texts).repartition(5), settings
    )
    expected = reference_duplicate_groups(
        dict(enumerate(texts)), settings.shingle_words, settings.percent
    )
    assert groups(groups_df) == expected


@pytest.mark.parametrize(
    "texts", [[*generate_near_threshold_clusters(), *EDGE_CASE_TEXTS], []]
)
def test_similar_pairs_and_node_degrees_match_brute_force(spark, texts):
    settings = JoinSettings(class_starts=(4, 30), hot_count=20, tile_sets=50)
    actual = jaccard_join.similar_pairs(
        with_conflicting_columns(documents(spark, texts)), settings
    )
    shingle_sets, edges = reference_jaccard_join(dict(enumerate(texts)))
    canonical_ids = {
        n: list(shingle_sets.values()).index(s) if s else n
        for n, s in shingle_sets.items()
    }
    degrees = Counter(node for edge in edges for node in edge)
    distinct_ids = set(canonical_ids.values())
    expected_members = [
        (n, len(s), canonical_ids[n], degrees[n]) for n, s in shingle_sets.items()
    ]
    assert sorted(actual.members.collect()) == expected_members
    expected_pairs = [
        (*edge, similarity)
        for edge, similarity in edges.items()
        if distinct_ids >= set(edge)
    ]
    assert sorted(actual.pairs.collect()) == expected_pairs


def test_large_near_duplicate_cluster_needs_few_comparisons_per_document(
    spark, monkeypatch
):
    rng = random.Random(10)
    verify = jaccard_join._verified
    comparisons = Counter()

    def count_and_verify(candidates, *args):
        comparisons["pairs"] += candidates.count()
        return verify(candidates, *args)

    monkeypatch.setattr(jaccard_join, "_verified", count_and_verify)
    original = generate_random_text(rng, 200)
    docs = documents(spark, [apply_random_edits(rng, original, 2) for _ in range(2000)])
    assert {root for _, root in groups(find_near_duplicate_groups(docs)).values()} == {
        0
    }
    assert comparisons["pairs"] < 5 * 2000


def test_templated_pages_yield_few_candidate_pairs_each_verified_once(
    spark, monkeypatch
):
    rng = random.Random(14)
    verify = jaccard_join._verified
    comparisons = Counter()

    def count_and_verify(candidates, *args):
        comparisons.update(candidates.select("left", "right").collect())
        return verify(candidates, *args)

    monkeypatch.setattr(jaccard_join, "_verified", count_and_verify)
    paragraphs = [
        (generate_random_text(rng, 20), generate_random_text(rng, 20))
        for _ in range(30)
    ]
    pages = [" ".join(map(rng.choice, paragraphs)) for _ in range(300)]
    pages += [
        apply_random_edits(rng, page, rng.randrange(10, 25)) for page in pages[:20]
    ]
    actual = groups(find_near_duplicate_groups(documents(spark, pages)))
    assert actual == reference_duplicate_groups(dict(enumerate(pages)))
    assert set(comparisons.values()) == {1}
    assert len(comparisons) < len(pages)


def test_keeps_one_unchanged_row_per_group(spark):
    rows = [
        (-(2**63), "a b"),
        (2**63 - 1, "A  b"),
        (3, "x"),
        (3, "x"),
        (3, "w"),
        (None, "y"),
    ]
    rows += [(4, None), (5, ""), (6, None)]
    docs = with_conflicting_columns(
        documents(spark, [{"doc_id": n, "text": text} for n, text in rows])
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [(-(2**63), "a b"), (3, "x"), (4, None), (5, ""), (6, None)]
    assert [
        (row["doc_id"], row["text"])
        for row in collect_records(deduplicated_df, "doc_id")
    ] == expected
    assert drop_near_duplicates(documents(spark, [])).count() == 0
    assert drop_near_duplicates(documents(spark, [None, " "])).count() == 2


def test_compares_long_texts_without_truncation(spark):
    rng = random.Random(11)
    prefix, suffix, other_suffix = (
        generate_random_text(rng, n_words) for n_words in (60_000, 20_000, 20_000)
    )
    full_text = f"{prefix} {suffix}"
    texts = [
        full_text,
        apply_random_edits(rng, full_text, 200),
        f"{prefix} {other_suffix}",
    ]
    expected = reference_duplicate_groups(dict(enumerate(texts)))
    assert [root for _, root in expected.values()] == [0, 0, 2]
    assert groups(find_near_duplicate_groups(documents(spark, texts))) == expected


def test_packed_doc_ids_round_trip_and_use_about_one_byte_per_shingle():
    doc_ids = np.repeat(10**12 + np.arange(1000), 100)
    buckets = np.random.default_rng(1).integers(0, 1000, len(doc_ids))
    packed = shingles._pack_buckets(buckets, doc_ids)
    assert sum(map(len, packed["owners"].to_pylist())) < 1.1 * len(doc_ids)
    assert (
        shingles._decode_doc_ids(packed).tolist()
        == doc_ids[np.argsort(buckets, kind="stable")].tolist()
    )

    boundary_ids = np.array([2**63 - 1, -(2**63), 0, -1, 63, 127, -(2**62), 2**62, 5])
    assert shingles._decode_doc_ids(
        shingles._pack_buckets(np.arange(9) // 4, boundary_ids)
    ).tolist() == [*boundary_ids]
