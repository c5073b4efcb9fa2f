"""Detect benchmark contamination with suffix arrays and remove the affected training documents.

Each task splits its documents into shards of a few megabytes, builds a suffix array per shard, and
searches it for every benchmark item suffix that is long enough to match. Shards are encoded with
the benchmark's vocabulary, so a task builds the queries once for all its shards. The search never
shuffles document text. The benchmark is sent to tasks in size-bounded blocks, with one pass over
the corpus per block.
"""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat_ws,
    flatten,
    floor,
    greatest,
    lit,
    octet_length,
    size,
    sort_array,
    struct,
)

from tickwright.llm.arrays import Batches, concat_ranges, iter_text_chunks
from tickwright.llm.corpus import (
    deduplicate_by_id,
    row_digest,
    text_job,
    select_texts,
    with_offset,
    exclude_by_key,
)
from tickwright.llm.longest_matches import (
    ConcatenatedTexts,
    find_match_spans,
    find_longest_matches,
)
from tickwright.llm.suffix_array import (
    SuffixQueries,
    build_suffix_array,
    with_unique_sentinels,
)
from tickwright.llm.words import ALPHANUMERIC_TRANSLATION, TokenizedTexts, split_words
from tickwright.sources.storage import PersistFn, materialize

SHARD_BYTES = 4 << 20
BENCHMARK_BLOCK_BYTES = 16 << 20

_MATCHES_SCHEMA = (
    "doc_id bigint, n_words bigint, spans array<struct<start: bigint, end: bigint>>, matches "
    "array<struct<item_id: string, n_words: bigint, doc_word: bigint, item_word: bigint>>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Report each document's overlap with the items (item_id, text) of ``benchmark``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. A match
    is ``window`` or more consecutive words of an item, or an entire shorter item. Returns
    ``doc_id``, ``n_words``, ``n_hit`` (words inside any match), ``contaminated``, ``spans`` (word
    ranges that together cover the hits) and ``matches``: each matching item's id as a string and
    its longest exact match, as length ``n_words`` at zero-based offsets ``doc_word`` and
    ``item_word``. Ties are broken by earliest position in the document, then in the item.

    Null text has no words, and an item with no words matches nothing. Items with a null id still
    match, and duplicate items count once. Documents with a null id are dropped; for duplicate ids,
    the text that sorts last is used. Documents and items are never truncated. Other columns are
    ignored. With an empty benchmark every document is clean, and an empty ``docs`` returns no rows.
    """
    texts = deduplicate_by_id(select_texts(docs))
    with text_job(docs.sparkSession, "decontamination") as persist:
        block_matches = _find_benchmark_matches(
            texts, benchmark, window, shard_bytes, block_bytes, persist
        )
        return materialize(_merge_block_matches(block_matches), "contamination")


def decontaminate(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Drop rows of ``docs`` that contain a match, as defined by ``find_contamination``.

    Each row is checked on its own text, even if its id is null or duplicated. Clean rows are
    returned unchanged, including duplicates and rows with null text.
    """
    texts = select_texts(docs.select(row_digest(docs).alias("doc_id"), "text"))
    with text_job(docs.sparkSession, "decontamination") as persist:
        block_matches = _find_benchmark_matches(
            texts, benchmark, window, SHARD_BYTES, BENCHMARK_BLOCK_BYTES, persist
        )
        contaminated_keys = (
            block_matches.where(size("spans") > 0).select("doc_id").distinct()
        )
        return exclude_by_key(
            docs, row_digest(docs), materialize(contaminated_keys, "contaminated")
        )


def _find_benchmark_matches(
    texts: DataFrame,
    benchmark: DataFrame,
    window: int,
    shard_bytes: int,
    block_bytes: int,
    persist: PersistFn,
) -> DataFrame:
    """Return one row of spans and matches per document and benchmark block."""
    items = benchmark.select(
        *(col(name).cast("string") for name in ("item_id", "text"))
    )
    items = items.where(col("text") != "").distinct()
    item_bytes = octet_length(concat_ws("", "item_id", "text"))
    items_with_offset = with_offset(items, ["item_id", "text"], item_bytes, persist)
    blocks = persist(
        items_with_offset.withColumn("block", floor(col("offset") / block_bytes))
    )
    block_matches = []
    for block_id in range(1 + (blocks.agg(F.max("block")).first()[0] or 0)):
        block = (
            blocks.where(col("block") == block_id).select("item_id", "text").toArrow()
        )
        search = partial(_search_shards, block, window, shard_bytes)
        block_matches.append(persist(texts.mapInArrow(search, _MATCHES_SCHEMA)))
    return reduce(DataFrame.unionByName, block_matches)


def _merge_block_matches(block_matches: DataFrame) -> DataFrame:
    merged_arrays = (
        sort_array(flatten(collect_list(name))).alias(name)
        for name in ("spans", "matches")
    )
    return (
        block_matches.groupBy("doc_id", "n_words")
        .agg(*merged_arrays)
        .withColumn("n_hit", _span_union_length(col("spans")))
        .withColumn("contaminated", col("n_hit") > 0)
    )


def _span_union_length(spans: Column) -> Column:
    """Return the length of the union of sorted spans; spans from different blocks may overlap."""

    def make_state(n_words: Column, max_end: Column) -> Column:
        return struct(n_words.alias("n_words"), max_end.alias("reached"))

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = greatest(acc.reached, span.end)
        return make_state(
            acc.n_words + max_end - greatest(acc.reached, span.start), max_end
        )

    zero = lit(0).cast("bigint")
    return aggregate(spans, make_state(zero, zero), merge_span).n_words


def _concat_tokens(
    words: TokenizedTexts, token_ids: np.ndarray, vocab_size: int
) -> ConcatenatedTexts:
    tokens = with_unique_sentinels(
        np.insert(token_ids, words.offsets[1:], -1), vocab_size
    )
    return ConcatenatedTexts(tokens, words.offsets + np.arange(len(words.offsets)))


def _build_suffix_queries(
    benchmark: ConcatenatedTexts, vocab_size: int, window: int
) -> SuffixQueries:
    """Build one query per n-gram of ``window`` words, and one for each entire shorter item."""
    word_counts = np.diff(benchmark.starts) - 1
    n_windows = np.maximum(word_counts - window + 1, word_counts > 0)
    lengths = np.repeat(np.minimum(word_counts, window), n_windows)
    return SuffixQueries(
        benchmark.tokens,
        vocab_size,
        concat_ranges(benchmark.starts[:-1], n_windows),
        lengths,
    )


def _search_shards(
    block: pa.Table, window: int, shard_bytes: int, batches: Batches
) -> Batches:
    items = split_words(block["text"].combine_chunks(), ALPHANUMERIC_TRANSLATION)
    item_ids = block["item_id"].combine_chunks()
    vocab_size = len(items.vocabulary)
    benchmark = _concat_tokens(items, items.ids, vocab_size)
    queries = _build_suffix_queries(benchmark, vocab_size, window)
    for chunk in iter_text_chunks(batches, shard_bytes):
        words = split_words(chunk["text"], ALPHANUMERIC_TRANSLATION)
        shard = _concat_tokens(
            words, words.places_in(items.vocabulary)[words.ids], vocab_size
        )
        suffix_array = build_suffix_array(shard.tokens)
        hits = queries.search(shard.tokens, suffix_array)
        spans = find_match_spans(suffix_array, hits)
        doc_indices, item_indices, *match_columns = find_longest_matches(
            shard, suffix_array, spans, benchmark, hits
        ).T
        matches = dict(zip(("n_words", "doc_word", "item_word"), match_columns))
        span_doc_indices = shard.owners(spans[:, 0])
        starts, ends = spans.T - shard.starts[span_doc_indices]
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_words": words.counts,
                "spans": _group_structs_by_doc(
                    len(chunk), span_doc_indices, start=starts, end=ends
                ),
                "matches": _group_structs_by_doc(
                    len(chunk),
                    doc_indices,
                    item_id=item_ids.take(item_indices),
                    **matches
                ),
            }
        )


def _group_structs_by_doc(
    n_docs: int, doc_indices: np.ndarray, **fields: np.ndarray | pa.Array
) -> pa.Array:
    """Group rows into one list of structs per document. Rows must be sorted by ``doc_indices``."""
    rows = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(
        np.searchsorted(doc_indices, np.arange(n_docs + 1)), rows
    )
