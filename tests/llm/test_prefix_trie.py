"""Test the prefix trie against a brute-force Python reference. All chat turns are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import length

from tests.llm.support import collect_by_id, with_conflicting_columns, read_table_rows
from tests.support import collect_column, collect_records, table
from tickwright.llm.corpus import TABLE_SCHEMAS
from tickwright.llm.id_lists import compute_id_list_digests
from tickwright.llm.prefix_trie import (
    drop_prefix_conversations,
    build_prefix_trie,
    with_last_turns,
)
from tickwright.llm.queries import trie_report


def reference_conversations(rows):
    turns_by_id = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            turns_by_id[conv_id].append(
                (turn is not None, turn or 0, role or "", text or "")
            )
    return {
        conv_id: tuple(turn[2:] for turn in sorted(turns))
        for conv_id, turns in turns_by_id.items()
    }


def hash_ids(ids):
    return hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()


def reference_trie_report(conversations):
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            ids_by_prefix[turns[:depth]].append(conv_id)
    parents = [prefix[:-1] for prefix in ids_by_prefix if prefix]
    report = []
    for prefix, ids in ids_by_prefix.items():
        subtree = [node for node in ids_by_prefix if node[: len(prefix)] == prefix]
        saved_tokens = (
            (len(ids_by_prefix[node]) - 1) * len(node[-1][1].encode())
            for node in subtree
            if node
        )
        report.append(
            {
                "conv_id": min(ids),
                "depth": len(prefix),
                "parent_conv_id": min(ids_by_prefix[prefix[:-1]]) if prefix else None,
                "n_convs": len(ids),
                "n_children": parents.count(prefix),
                "n_leaves": len(set(subtree) - set(parents)),
                "saved_tokens": sum(saved_tokens),
                "ends_sha256": hash_ids(c for c in ids if conversations[c] == prefix),
            }
        )
    return sorted(report, key=lambda node: (node["conv_id"], node["depth"]))


def generate_branching_conversations(seed, n_conversations=90):
    """Generate conversations with random IDs that duplicate, truncate or extend earlier ones."""
    rng = random.Random(seed)
    conversations = [[("u", str(n)) for n in range(20)]] * 2
    for _ in range(n_conversations):
        prefix = rng.choice(conversations)[: rng.choice([0, 3, 8, 16, 99, 99])]
        texts = rng.choices(["x", "é😀", ""], k=rng.choice([0, 1, 2, 9]))
        conversations.append(prefix + [(rng.choice("ua"), text) for text in texts])
    ids = rng.sample(range(-200_000, 200_000), len(conversations))
    return [
        (c, 2 * n, *turn)
        for c, turns in zip(ids, conversations)
        for n, turn in enumerate(turns)
    ]


def create_turns_df(spark, rows):
    return table(spark, TABLE_SCHEMAS["conversations"], rows)


def collect_trie_report(trie):
    return collect_records(trie_report(trie), "conv_id", "depth")


@pytest.mark.parametrize("block_turns", [1, 3, 8])
def test_subtree_aggregates_match_reference(spark, block_turns):
    rows = generate_branching_conversations(block_turns)
    trie = build_prefix_trie(
        create_turns_df(spark, rows).repartition(3), block_turns=block_turns
    )
    assert collect_trie_report(trie) == reference_trie_report(
        reference_conversations(rows)
    )
    assert (
        max(collect_column(trie.nodes.where("n_convs > 1"), "depth")) > 2 * block_turns
    )


def test_stored_conversations_match_reference(spark, tiny_dir):
    rows = [tuple(row.values()) for row in read_table_rows(tiny_dir, "conversations")]
    assert collect_trie_report(
        build_prefix_trie(create_turns_df(spark, rows))
    ) == reference_trie_report(reference_conversations(rows))


def test_splits_long_conversations_and_skewed_prefixes(spark, short_slices):
    long_rows = [(c, n, "user", str(n % 7)) for c in (5, 6) for n in range(150 + c)]
    skewed_rows = [
        (c, n, "user", "hi" if n < 1 else str(c % 90))
        for c in range(7, 190)
        for n in (0, 1)
    ]
    trie = build_prefix_trie(
        create_turns_df(spark, long_rows + skewed_rows), block_turns=2
    )
    assert collect_trie_report(trie) == reference_trie_report(
        reference_conversations(long_rows + skewed_rows)
    )


def test_identical_blocks_with_different_prefixes_are_not_merged(spark):
    conversations = {1: "abcd", 2: "cdab", 3: "xbcd", 4: "abab", 5: "cdcd", 6: "ab"}
    rows = [
        (c, n, "user", text)
        for c, texts in conversations.items()
        for n, text in enumerate(texts + "z")
    ]
    trie = build_prefix_trie(create_turns_df(spark, rows), block_turns=2)
    assert collect_trie_report(trie) == reference_trie_report(
        reference_conversations(rows)
    )


def test_handles_nulls_ties_duplicates_long_texts_and_empty_conversations(spark):
    long_text = "y" * 300_000
    rows = [
        (1, None, None, None),
        (1, 0, "user", long_text + "a"),
        (2, -5, "", ""),
        (2, 7, "user", long_text + "b"),
        (3, 0, "user", "b"),
        (3, 0, "user", "a"),
        (3, 0, "user", "a"),
        (3, 0, "bot", "z"),
        (4, 0, "bot", "z"),
        (4, 1, "user", "a"),
        (4, 2, "user", "a"),
        (5, 0, "a:", "b"),
        (6, 0, "a", ":b"),
        (None, 0, "user", "nobody's"),
    ]
    conv_ids_df = table(spark, "conv_id bigint", [(0,), (1,), (9,), (9,), (None,)])
    turns_df = with_conflicting_columns(create_turns_df(spark, rows)).selectExpr(
        "*", "1 AS depth", "'x' AS n_tokens"
    )
    expected = reference_trie_report(reference_conversations(rows) | {0: (), 9: ()})
    assert collect_trie_report(build_prefix_trie(turns_df, conv_ids_df)) == expected


def test_empty_input_has_no_root_node(spark):
    empty_df = create_turns_df(spark, [])
    assert collect_trie_report(build_prefix_trie(empty_df, empty_df)) == []
    assert collect_trie_report(
        build_prefix_trie(empty_df, spark.range(1).toDF("conv_id"))
    ) == reference_trie_report({0: ()})


def test_conversations_can_be_reconstructed_from_nodes(spark):
    rows = generate_branching_conversations(0, 40)
    turns_df = create_turns_df(spark, rows)
    expected = reference_conversations(rows)
    trie = build_prefix_trie(turns_df, n_tokens=length("text") + 1)
    nodes = {
        str(node["node_id"]): node
        for node in collect_records(with_last_turns(trie.nodes, turns_df))
    }

    def get_path(node_id):
        node = nodes[str(node_id)]
        return (
            (*get_path(node["parent_id"]), (node["role"], node["text"]))
            if node["depth"]
            else ()
        )

    conversations = collect_by_id(trie.conversations, "conv_id")
    assert {
        conv_id: get_path(row["node_id"]) for conv_id, row in conversations.items()
    } == expected
    [saved_tokens] = collect_column(trie.nodes.where("depth = 0"), "saved_tokens")
    assert saved_tokens == sum(row["shared_tokens"] for row in conversations.values())
    assert saved_tokens + sum(n["n_tokens"] for n in nodes.values()) == sum(
        len(r[3]) + 1 for r in rows
    )


def test_drops_duplicate_and_prefix_conversations(spark):
    conversations = {1: "ab", 2: "abc", 3: "abc", 4: "ax", 5: "q"}
    rows = [
        (c, n, "user", text)
        for c, texts in conversations.items()
        for n, text in enumerate(texts)
    ]
    turns_df = with_conflicting_columns(create_turns_df(spark, rows))
    deduplicated_df = drop_prefix_conversations(turns_df)
    assert deduplicated_df.columns == turns_df.columns
    assert sorted(collect_column(deduplicated_df, "conv_id")) == [2, 2, 2, 4, 4, 5]


def test_id_list_digest_spans_chunks_and_batches(spark):
    ids_df = spark.range(-12_000, 12_000).selectExpr(
        "id * 40000 AS member", "id % 4000 = 0 AS rare"
    )
    expected = {
        is_rare: hash_ids(
            n * 40_000 for n in range(-12_000, 12_000) if (n % 4000 == 0) == is_rare
        )
        for is_rare in (False, True)
    }
    assert dict(compute_id_list_digests(ids_df, "rare", "member").collect()) == expected
