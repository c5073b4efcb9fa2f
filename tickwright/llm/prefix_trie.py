"""Build a trie of conversation prefixes using ROLLUPs over positional turn id columns.

Each conversation is pivoted into a row with one column per turn, so a ROLLUP over those columns
aggregates every prefix at once. Longer conversations span multiple rows, or *blocks*, each keyed by
the node where the previous block ended. A node id is a hash of its path, so that key can be
precomputed and all blocks share one aggregation, regardless of conversation length.

A node's *owner* is the minimum conv_id passing through it, which also owns the rest of its own
path. The first ROLLUP finds each conversation's *fork* depth, that of the first node it owns. Child
counts, leaf counts and token savings then reduce to sums over a node's conversations, which the
second ROLLUP computes without traversing the tree. Both use partial aggregation before the shuffle,
so common prefixes are cheap.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat_ws,
    floor,
    get,
    greatest,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    try_element_at,
    unhex,
    when,
    xxhash64,
)

from tickwright.llm.hot_keys import join_salted
from tickwright.operators.series import (
    WindowFrame,
    RunningAggregate,
    total,
    with_running_aggregates,
)
from tickwright.operators.slicing import Series
from tickwright.sources.storage import PersistFn, materialize, temporary_tables

BLOCK_TURNS = 8

_TURN_ID_BYTES = 16
_ID_FIELDS = ("high", "low")

# Aggregates over the conversations sharing a prefix; {depth} is its length, {step} its last turn.
_OWNERSHIP_AGGREGATES = {
    "conv_id": "min(conv_id)",
    "tokens_before": "min(coalesce({step}.tokens_before, 0))",
    "is_leaf": "max(n_turns) = {depth}",
}
_NODE_AGGREGATES = {
    "conv_id": "min(conv_id)",
    "is_fork": "min(fork) = {depth}",
    "n_convs": "count(*)",
    "n_ends": "count_if(n_turns = {depth})",
    "n_children": "count_if(n_turns > {depth} AND fork <= {depth} + 1)",
    "n_leaves": "count_if(is_maximal)",
    "n_tokens": "min(coalesce({step}.n_tokens, 0))",
    "saved_tokens": "sum(greatest(shared_tokens - coalesce({step}.tokens_before, 0), 0))",
}


@dataclass(frozen=True)
class PrefixTrie:
    """A trie with one node per distinct conversation prefix, including an empty root at depth 0.

    ``nodes``: node_id, parent_id, depth, and the ``turn_id`` and ``n_tokens`` of the last turn; the
    minimum ``conv_id`` of the node and of its parent; the number of conversations that share the
    prefix (``n_convs``) and that end at it (``n_ends``); ``n_children``; and for the subtree,
    ``n_leaves`` and the ``saved_tokens`` from processing each node only once.

    ``conversations``: conv_id, n_turns, n_tokens and the terminal ``node_id``; ``shared_turns`` and
    ``shared_tokens``, the size of the longest prefix shared with a lower id; and ``is_maximal``,
    true unless the conversation is a prefix of a longer one or a duplicate of one with a lower id.
    """

    nodes: DataFrame
    conversations: DataFrame


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    *,
    n_tokens: Column | None = None,
    block_turns: int = BLOCK_TURNS,
) -> PrefixTrie:
    """Build the trie of ``turns`` (conv_id, turn, role, text), matching on role and full text.

    ``conversations`` may list additional ids, which have no turns and end at the root. ``n_tokens``
    computes a turn's token count from its role and text, and defaults to the text's UTF-8 byte
    length. ``block_turns`` affects only performance.

    Turns are ordered by ``turn``, nulls first, with ties broken by role and text; duplicate rows
    count as separate turns. A null role or text is treated as empty, and rows with a null conv_id
    are dropped. Turns and paths of any length are compared by 128-bit hashes. Other columns are
    ignored. If there are no conversations, the trie has no nodes, not even a root.
    """
    if not 1 <= block_turns <= 60:
        raise ValueError(f"A ROLLUP takes 1 to 60 turn columns, not {block_turns}")
    with temporary_tables(turns.sparkSession, "prefix-trie") as persist:
        prepared_turns = _drop_unneeded_text(_prepare_turns(turns, n_tokens), persist)
        blocks = persist(_group_into_blocks(prepared_turns, block_turns))
        if conversations is not None:
            blocks = blocks.unionByName(
                _find_empty_conversations(conversations, blocks),
                allowMissingColumns=True,
            )
        blocks = persist(_with_entry_node_ids(blocks))

        conv_stats = materialize(
            _summarize_conversations(blocks, block_turns), "trie-conversations"
        )
        enriched_blocks = blocks.join(conv_stats.drop("n_turns", "n_tokens"), "conv_id")
        nodes = persist(
            _build_nodes(_prefixes(enriched_blocks, block_turns, _NODE_AGGREGATES))
        )
        return PrefixTrie(
            materialize(_with_parent_conv_ids(nodes), "trie-nodes"),
            conv_stats.drop("fork"),
        )


def with_last_turns(nodes: DataFrame, turns: DataFrame) -> DataFrame:
    """Add the ``role`` and ``text`` of each node's last turn, so each shared turn appears once."""
    join_keys = ["conv_id", "turn_id"]
    turn_texts = _prepare_turns(turns).select(*join_keys, "place.role", "place.text")
    joined = nodes.join(turn_texts.dropDuplicates(join_keys), join_keys, "left")
    return joined.select(*nodes.columns, "role", "text")


def drop_prefix_conversations(turns: DataFrame) -> DataFrame:
    """Deduplicate conversations and drop prefixes of longer ones, leaving other rows unchanged."""
    maximal = build_prefix_trie(turns).conversations.where("is_maximal")
    return turns.join(maximal, turns["conv_id"] == maximal["conv_id"], "left_semi")


def _prepare_turns(turns: DataFrame, n_tokens: Column | None = None) -> DataFrame:
    """Return each turn's conv_id, sort key (``place``), hash (``turn_id``) and token count."""
    role, text = (
        coalesce(col(name).cast("string"), lit("")) for name in ("role", "text")
    )
    digest = sha2(concat_ws(":", octet_length(role), role, text), 256)
    token_count = octet_length(text) if n_tokens is None else greatest(n_tokens, lit(0))
    return turns.where(col("conv_id").isNotNull()).select(
        col("conv_id").cast("bigint"),
        struct("turn", role.alias("role"), text.alias("text")).alias("place"),
        substring(unhex(digest), 1, _TURN_ID_BYTES).alias("turn_id"),
        token_count.cast("bigint").alias("n_tokens"),
    )


def _drop_unneeded_text(turns: DataFrame, persist: PersistFn) -> DataFrame:
    """Clear role and text from the sort key unless the conversation needs them to break ties."""
    sort_key = col("place").withField("role", lit("")).withField("text", lit(""))
    without_text = persist(turns.withColumn("place", sort_key))
    ties = without_text.groupBy("conv_id", "place.turn").count().where("count > 1")
    tied_conv_ids = persist(ties.select("conv_id").distinct())
    if tied_conv_ids.isEmpty():
        return without_text
    with_text = turns.join(tied_conv_ids, "conv_id", "left_semi")
    return persist(
        without_text.join(tied_conv_ids, "conv_id", "left_anti").unionByName(with_text)
    )


def _group_into_blocks(turns: DataFrame, block_turns: int) -> DataFrame:
    """Group each conversation's turns into one row per ``block``, with conversation totals."""
    aggregates = {
        "n_before": total(lit(1), WindowFrame.BEFORE),
        "tokens_before": total("n_tokens", WindowFrame.BEFORE),
        "n_turns": total(lit(1), WindowFrame.WHOLE),
        "all_tokens": total("n_tokens", WindowFrame.WHOLE),
    }
    with_totals = with_running_aggregates(
        turns, Series(("conv_id",), ("place",)), aggregates
    )
    block = floor(col("n_before") / block_turns).alias("block")
    turn_struct = struct("n_before", "turn_id", "n_tokens", "tokens_before")
    blocks = with_totals.groupBy("conv_id", block, "n_turns", "all_tokens")
    sorted_turns = sort_array(collect_list(turn_struct)).alias("steps")
    return blocks.agg(sorted_turns).withColumnRenamed("all_tokens", "n_tokens")


def _find_empty_conversations(conversations: DataFrame, blocks: DataFrame) -> DataFrame:
    ids = conversations.select(col("conv_id").cast("bigint")).dropna().distinct()
    zeros = dict.fromkeys(("block", "n_turns", "n_tokens"), lit(0))
    return ids.join(blocks.where("block = 0"), "conv_id", "left_anti").withColumns(
        zeros
    )


def _with_entry_node_ids(blocks: DataFrame) -> DataFrame:
    """Add ``entry``: the id of the previous block's last node, or the root id for block 0."""

    def null_safe_xor(left: Column, right: Column) -> Column:
        return coalesce(left.bitwiseXOR(right), left, right, lit(0))

    path = col("steps.turn_id")
    xors = {
        h: RunningAggregate(
            bit_xor, null_safe_xor, _xor_path_hash(path, h), WindowFrame.BEFORE
        )
        for h in _ID_FIELDS
    }
    with_hashes = with_running_aggregates(
        blocks, Series(("conv_id",), ("block",)), xors
    )
    return with_hashes.withColumn("entry", struct(*_ID_FIELDS)).drop(*_ID_FIELDS)


def _xor_path_hash(path: Column, id_field: str) -> Column:
    """Hash a block prefix for XORing into one half of a node id. An empty prefix hashes to 0."""
    return when(size(path) > 0, xxhash64(lit(id_field), "block", path)).otherwise(0)


def _node_id(path: Column) -> Column:
    return struct(
        *(
            col("entry")[h].bitwiseXOR(_xor_path_hash(path, h)).alias(h)
            for h in _ID_FIELDS
        )
    )


def _prefixes(
    blocks: DataFrame, block_turns: int, aggregates: dict[str, str]
) -> DataFrame:
    """Return each node's block, entry, ``path`` of turn ids in the block, depth and aggregates."""
    turn_columns = {f"turn_{n}": get("steps", n).turn_id for n in range(block_turns)}
    columns_sql = ", ".join(turn_columns)
    level = f"({block_turns} - bit_count(grouping_id()))"
    placeholders = {
        "depth": f"(block * {block_turns} + {level})",
        "step": f"get(steps, {level} - 1)",
    }
    aggregates_sql = ", ".join(
        f"{sql.format(**placeholders)} AS {name}" for name, sql in aggregates.items()
    )
    rolled_up = blocks.sparkSession.sql(
        f"""SELECT block, entry, {level} AS level, array({columns_sql}) AS path,
                   {placeholders["depth"]} AS depth, {aggregates_sql}
            FROM {{blocks}}
            GROUP BY block, entry, ROLLUP({columns_sql})""",
        blocks=blocks.withColumns(turn_columns),
    )
    # Skip empty prefixes of later blocks (duplicates of the entry node) and short blocks' padding.
    is_node = (col("depth") == 0) | get("path", col("level") - 1).isNotNull()
    return (
        rolled_up.where(is_node)
        .withColumn("path", F.slice("path", 1, "level"))
        .drop("level")
    )


def _summarize_conversations(blocks: DataFrame, block_turns: int) -> DataFrame:
    ownership = (
        _prefixes(blocks, block_turns, _OWNERSHIP_AGGREGATES)
        .groupBy("conv_id")
        .agg(
            F.min("depth").alias("fork"),
            F.min("tokens_before").alias("tokens_before"),
            bool_or("is_leaf").alias("owns_leaf"),
        )
    )
    last_blocks = blocks.where((col("block") + 1) * block_turns >= col("n_turns"))
    fork_depth = coalesce("fork", col("n_turns") + 1)
    return last_blocks.join(ownership, "conv_id", "left").select(
        "conv_id",
        "n_turns",
        "n_tokens",
        _node_id(col("steps.turn_id")).alias("node_id"),
        fork_depth.alias("fork"),
        greatest(fork_depth - 1, lit(0)).alias("shared_turns"),
        coalesce("tokens_before", "n_tokens").alias("shared_tokens"),
        coalesce("owns_leaf", lit(False)).alias("is_maximal"),
    )


def _build_nodes(prefixes: DataFrame) -> DataFrame:
    path = col("path")
    parent_id = when(col("depth") > 0, _node_id(F.slice(path, 1, size(path) - 1)))
    return prefixes.select(
        _node_id(path).alias("node_id"),
        parent_id.alias("parent_id"),
        "depth",
        try_element_at(path, lit(-1)).alias("turn_id"),
        *_NODE_AGGREGATES,
    )


def _with_parent_conv_ids(nodes: DataFrame) -> DataFrame:
    """Add ``parent_conv_id``, which differs from ``conv_id`` only at fork nodes."""
    is_fork = col("is_fork") & (col("depth") > 0)
    parents = nodes.where("n_convs > 1 AND n_children > 0").select("node_id", "conv_id")
    parents = parents.toDF("parent_id", "parent_conv_id")
    fork_nodes = join_salted(nodes.where(is_fork), parents, "parent_id", "conv_id")
    same_owner = when(col("depth") > 0, col("conv_id"))
    non_fork_nodes = nodes.where(~is_fork).withColumn("parent_conv_id", same_owner)
    return non_fork_nodes.unionByName(fork_nodes).drop("is_fork")
