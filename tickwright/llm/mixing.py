"""Mixing sources to target weights by Sainte-Laguë apportionment, in built-in expressions only.

Each source's documents are laid end to end in a seeded order, once for every repeat allowed, and
this *tape* is cut into blocks of equally many words. The mix has a fixed number of *seats* for
blocks. They go out in the order of the quotients target / 1, target / 3, target / 5, ..., and a
shard is a run of seats, so the shards up to any point are themselves a Sainte-Laguë apportionment.
Only then does each seat pick a block, by the seed, using up one pass before repeating anything.

No source is rounded away: each has one seat for certain, and its last block stops at its target.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    asc_nulls_last,
    broadcast,
    call_function,
    ceil,
    col,
    collect_list,
    count,
    explode,
    get,
    greatest,
    least,
    lit,
    nullifzero,
    pmod,
    sequence,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tickwright.llm.corpus import (
    MAX_BROADCAST_IDS,
    deduplicate_by_id,
    select_texts,
    with_offset,
)
from tickwright.llm.words import split_on_whitespace
from tickwright.sources.storage import PersistFn, materialize, temporary_tables


@dataclass(frozen=True)
class MixSettings:
    """Settings for sampling a ``share`` of all words, using each at most ``max_repeats`` times.

    A block has ``block_words`` words. A source falls short of its target by at most half a block.
    """

    share: float = 1.0
    max_repeats: int = 3
    block_words: int = 64
    blocks_per_shard: int = 16_384
    seed: int = 42


@dataclass(frozen=True)
class Mix:
    """The sampling plan for a data mix.

    ``documents``: doc_id, source, size, source_size, target, and ``taken``, the number of words
    sampled including repeats.
    ``quotas``: ``n_blocks`` per shard and source.
    ``pieces``: the document segments of each shard and seat. A segment is ``n_words`` long, starts
    at ``first_word`` in the document, and is placed at ``position`` in the block.
    """

    documents: DataFrame
    quotas: DataFrame
    pieces: DataFrame


def mix_sources(
    docs: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> Mix:
    """Plan a mix of ``docs`` (doc_id, text, source) by ``weights`` (source, weight).

    The word budget is split between sources by weight. If a source reaches its repeat limit, the
    shortfall is redistributed among the others. Null is treated as a separate source. A source
    without a positive weight is not sampled, and one with several weights uses the maximum. Tied
    quotients go to the source that sorts first.

    A null or blank text has size 0, and a long text spans multiple blocks. Rows with a null id are
    dropped, and duplicate ids resolve to the text that sorts last. Other columns are ignored, and
    empty input returns an empty mix. The result is deterministic for the given rows and seed,
    regardless of row order or partitioning.
    """
    with temporary_tables(docs.sparkSession, "mixing") as persist:
        size = F.size(split_on_whitespace(col("text"))).cast("bigint").alias("size")
        doc_sizes = persist(
            deduplicate_by_id(select_texts(docs, "source")).select(
                "doc_id", size, "source"
            )
        )
        sort_keys = (
            asc_nulls_last("source"),
            xxhash64(lit(settings.seed), "doc_id"),
            "doc_id",
        )
        doc_offsets = persist(with_offset(doc_sizes, sort_keys, col("size"), persist))
        sources = _with_targets(
            persist(_summarize_sources(doc_offsets, weights)), settings
        )

        seats = _allocate_blocks(sources.where("target >= 0.5"), settings, persist)
        seats = materialize(
            seats.withColumn("block", _select_block_index(settings)), "mix-seats"
        )
        doc_layout = materialize(_join_on_source(doc_offsets, sources), "mix-documents")

    segments = _build_block_segments(
        doc_layout, seats, settings.block_words, settings.max_repeats
    )
    sampled_counts = segments.groupBy("doc_id").agg(F.sum("n_words").alias("taken"))
    documents = doc_layout.join(sampled_counts, "doc_id", "left").select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        zeroifnull("taken").alias("taken"),
    )
    quotas = seats.groupBy("shard", "source").agg(count("*").alias("n_blocks"))
    return Mix(documents, quotas, segments)


def build_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to sources in code point order, nulls last."""
    with temporary_tables(docs.sparkSession, "source-ranks") as persist:
        sources = docs.select("source").distinct()
        ranked = with_offset(sources, [asc_nulls_last("source")], lit(1), persist)
        weight = get(lit(list(cycle)), (col("offset") % len(cycle)).cast("int"))
        return materialize(
            ranked.select("source", weight.alias("weight")), "source-weights"
        )


def materialize_mix(docs: DataFrame, mix: Mix) -> DataFrame:
    """Repeat each row of ``docs`` as often as the mix samples it, rounded to whole documents.

    At most four documents per source are partially sampled. They are rounded jointly, so the
    source's word count is off by at most half of one of them, except that a sampled source always
    keeps at least one document.
    """
    sampled = mix.documents.where("taken > 0").select(
        "doc_id", "source", "size", "taken"
    )
    sampled = materialize(
        sampled.withColumn("copies", _div(col("taken"), col("size"))), "mix-copies"
    )
    full_copies = sampled.select(
        explode(array_repeat("doc_id", col("copies").cast("int")))
    )
    output_ids = full_copies.union(_round_up_partial_documents(sampled))
    unique_docs = deduplicate_by_id(docs)
    # Spark cannot estimate how small the id table is, and would broadcast or shuffle the texts.
    output_ids = materialize(output_ids, "mix-repeats")
    if output_ids.count() <= MAX_BROADCAST_IDS:
        output_ids = broadcast(output_ids)
    return unique_docs.join(output_ids, unique_docs["doc_id"] == output_ids[0]).select(
        unique_docs["*"]
    )


def _round_up_partial_documents(sampled: DataFrame) -> DataFrame:
    """Select the partial documents to round up, longest first, carrying the error forward."""
    remainder = col("taken") % col("size")
    partial_docs = collect_list(when(remainder > 0, struct("size", "doc_id")))
    sources = sampled.groupBy("source").agg(
        sort_array(partial_docs, asc=False).alias("cut"),
        F.sum(remainder).alias("owed"),
        F.sum("copies").alias("n_whole"),
    )

    def make_state(remaining_words: Column, ids: Column) -> Column:
        return struct(remaining_words.alias("owed"), ids.alias("ids"))

    def round_document(acc: Column, doc: Column) -> Column:
        rounded_up = make_state(
            acc.owed - doc["size"], array_append(acc.ids, doc.doc_id)
        )
        return when(2 * acc.owed >= doc["size"], rounded_up).otherwise(acc)

    selected_ids = aggregate(
        "cut", make_state(col("owed"), array().cast("array<bigint>")), round_document
    ).ids
    is_source_empty = (col("n_whole") == 0) & (F.size(selected_ids) == 0)
    shortest = F.slice("cut.doc_id", -1, 1)
    return sources.select(
        explode(when(is_source_empty, shortest).otherwise(selected_ids))
    )


def _join_on_source(df: DataFrame, lookup: DataFrame) -> DataFrame:
    renamed = lookup.withColumnRenamed("source", "_source")
    return df.join(renamed, col("source").eqNullSafe(col("_source")), "left").drop(
        "_source"
    )


def _summarize_sources(doc_offsets: DataFrame, weights: DataFrame) -> DataFrame:
    """Return each source's size, weight and ``origin``, the global offset of its first word."""
    sources = doc_offsets.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.min("offset").alias("origin")
    )
    max_weights = weights.groupBy("source").agg(
        F.max(col("weight").cast("double")).alias("weight")
    )
    return _join_on_source(sources, max_weights).withColumn(
        "weight", greatest("weight", lit(0.0))
    )


def _with_targets(sources: DataFrame, settings: MixSettings) -> DataFrame:
    """Add each source's ``target`` word count, computed by water-filling.

    The words per unit of weight increase until the uncapped sources absorb the remaining budget.
    """
    weight = col("weight")
    capacity = col("source_size") * float(settings.max_repeats)
    scale = 0.0
    while True:
        is_capped = (weight > 0) & (weight * scale >= capacity)
        remaining_budget = F.sum("source_size") * settings.share - F.sum(
            when(is_capped, capacity).otherwise(0)
        )
        next_scale = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_scale is None or next_scale <= scale:
            return sources.withColumn("target", least(weight * scale, capacity))
        scale = next_scale


def _allocate_blocks(
    sources: DataFrame, settings: MixSettings, persist: PersistFn
) -> DataFrame:
    """Return one row per seat, with its number, shard and source.

    ``turn`` is the seat's index within its source, and ``room`` is its capacity in words. The seat
    count is chosen so that the apportionment divisor is one block, which keeps one source's
    rounding error from affecting the others.
    """
    block_words = settings.block_words
    target_words = F.round("target").cast("bigint")
    n_seats = sources.agg(
        zeroifnull(F.sum(F.round(col("target") / block_words)))
    ).first()[0]
    n_blocks = _div(col("source_size") * settings.max_repeats, block_words)
    with_block_counts = sources.withColumn("n_blocks", n_blocks)
    # Explode the indices in two stages to spread a large source across many tasks.
    last_index = _div(target_words - 1, block_words)
    stride = ceil(sqrt(last_index + 1))
    indices = sequence("first", least(col("first") + stride - 1, last_index))
    candidates = (
        with_block_counts.withColumn(
            "first", explode(sequence(lit(0), last_index, stride))
        )
        .repartition("origin", "first")
        .withColumn("turn", explode(indices))
        .drop("first", "weight")
    )
    quotient = col("target") / (2 * col("turn") + 1)
    ranked = with_offset(
        candidates, (quotient.desc(), "origin", "turn"), lit(1), persist
    )
    seat = col("seat")
    index_in_source = col("turn")
    seats = ranked.withColumnRenamed("offset", "seat").where(
        (seat < n_seats) | (index_in_source == 0)
    )
    capacity = least(target_words - index_in_source * block_words, lit(block_words))
    return seats.withColumns(
        {"shard": _div(seat, settings.blocks_per_shard), "room": capacity}
    )


def _select_block_index(settings: MixSettings) -> Column:
    """Return a seat's block index. Each epoch starts at a seeded block and wraps around.

    Blocks are sampled contiguously, so only the documents at the two ends are split.
    """
    size = col("source_size")
    block_words = settings.block_words
    epoch = _div(col("turn") * block_words, size)
    epoch_start, epoch_end = (
        _div(n * size + (block_words - 1), block_words) for n in (epoch, epoch + 1)
    )
    n_epoch_blocks = nullifzero(least(epoch_end, col("n_blocks")) - epoch_start)
    shift = pmod(xxhash64(lit(settings.seed), "source", epoch), n_epoch_blocks)
    rotated = epoch_start + (col("turn") - epoch_start + shift) % n_epoch_blocks
    # The partial block after the source's ``n_blocks`` full blocks is sampled last.
    return when(col("turn") < col("n_blocks"), rotated).otherwise(col("turn"))


def _build_block_segments(
    doc_layout: DataFrame, seats: DataFrame, block_words: int, max_repeats: int
) -> DataFrame:
    doc_start = col("lap") * col("source_size") + col("offset") - col("origin")
    doc_end = doc_start + col("size")
    blocks = sequence(_div(doc_start, block_words), _div(doc_end - 1, block_words))
    doc_blocks = (
        doc_layout.where("size > 0 AND target > 0")
        .withColumn("lap", explode(sequence(lit(0), lit(max_repeats - 1))))
        .withColumn("block", explode(blocks))
    )
    block_start = col("block") * block_words
    segment_start = greatest(doc_start, block_start)
    segment_end = least(doc_end, block_start + col("room"))
    selected_blocks = seats.select("origin", "block", "shard", "seat", "room")
    overlapping = doc_blocks.join(selected_blocks, ["origin", "block"]).where(
        segment_start < segment_end
    )
    return overlapping.select(
        "shard",
        "seat",
        (segment_start - block_start).alias("position"),
        "doc_id",
        (segment_start - doc_start).alias("first_word"),
        (segment_end - segment_start).alias("n_words"),
    )


def _div(dividend: Column, divisor: Column | int) -> Column:
    return call_function("div", dividend, lit(divisor))
