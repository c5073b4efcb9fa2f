"""Predefined corpus queries. Each takes (spark, data_dir) and processes its entire input table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    array_max,
    arrays_overlap,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    transform,
    zeroifnull,
)

from tickwright.llm import quality_rules, url_filter
from tickwright.llm.corpus import read_corpus_table, text_job
from tickwright.llm.decontamination import find_contamination
from tickwright.llm.fill_in_middle import InfillSettings, fill_in_middle, restore_pieces
from tickwright.llm.id_lists import compute_id_list_digests
from tickwright.llm.jaccard_join import find_near_duplicate_groups
from tickwright.llm.language_model import score_documents, train_language_model
from tickwright.llm.minhash_dedup import MinHashSettings, find_near_duplicates
from tickwright.llm.mixing import Mix, build_cyclic_weights, mix_sources
from tickwright.llm.piece_table import streamed_sha256
from tickwright.llm.prefix_trie import PrefixTrie
from tickwright.llm.quality_classifier import classify_quality
from tickwright.llm.secret_scan import GENERIC_RULES, ScanLedger, scan_secrets
from tickwright.llm.token_files import read_token_files, write_token_files
from tickwright.llm.tokenizing import Tokenization, read_tokenizer
from tickwright.sources.storage import materialize, new_scratch_path
from tickwright.sources.tables import create_small_dataframe

SOURCE_WEIGHTS = (1, 2, 3)
VOCABULARY_FILE = "word_bpe_49k.json"
END_ID = 1
MINHASH = MinHashSettings(shingle_words=4, percent=80)
URL_RULES = (
    {"host": "org", "path": "/", "verdict": url_filter.ALLOW},
    {"host": "example.org", "path": "/es/", "verdict": url_filter.BLOCK},
    {"host": "example.org", "path": "/en/1", "verdict": url_filter.BLOCK},
    {"host": "com", "path": "/fr/", "verdict": url_filter.ALLOW},
    {"host": "com", "path": "/de/", "verdict": url_filter.BLOCK},
)


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan into a new ledger and report each document's secrets, with a digest of generic ones."""
    ledger = ScanLedger(new_scratch_path(spark, "secret-ledger"))
    scanned = scan_secrets(_read_documents(spark, data_dir), ledger)
    generic_kinds = [rule.kind for rule in GENERIC_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = transform(secrets, lambda s: concat_ws(":", s.kind, s.start, s.end))
        return array_join(spans, ",")

    return scanned.select(
        "version.doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in generic_kinds
        ),
        sha2(format_spans(filter_by_kind(*generic_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def quality_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's metrics and verdict; ``base_failed`` flags short or repetitive text."""
    evaluated = quality_rules.apply_quality_rules(_read_documents(spark, data_dir))
    base_failed = arrays_overlap("failed", lit(["n_words", "repeat_word_ratio"]))
    return evaluated.select(
        "doc_id",
        *quality_rules.COUNT_COLUMNS,
        base_failed.alias("base_failed"),
        "kept",
        array_join("failed", ",").alias("failed_rules"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each document's quality, using its source as the host and language as the path."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return classify_quality(_read_documents(spark, data_dir), labels).select(
        "doc_id",
        "kept",
        (1 - col("low_quality.probability")).alias("quality_probability"),
        (1 - col("low_quality.host_prior")).alias("host_quality"),
        (1 - col("low_quality.path_prior")).alias("path_quality"),
        col("toxic.probability").alias("toxic_probability"),
    )


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and read back each one's location, length and checksum."""
    return write_and_index_tokens(_read_documents(spark, data_dir))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a model trained on a 6/7 split, alongside a unigram baseline."""
    docs = _read_documents(spark, data_dir)
    held_out = (crc32(col("doc_id").cast("string")) % 7).eqNullSafe(2)
    model = train_language_model(docs.where(~held_out))
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.lexicon.n_tokens).cast("bigint").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using five-word shingles and a Jaccard threshold of 0.75."""
    return find_near_duplicate_groups(_read_documents(spark, data_dir))


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap, matched items and longest match."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    item_ids = sort_array(array_distinct(array_compact("matches.item_id")))
    return find_contamination(_read_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size(item_ids).cast("bigint").alias("n_items"),
        sha2(array_join(item_ids, ","), 256).alias("items_sha256"),
        "contaminated",
        zeroifnull(array_max("matches.n_words")).alias("longest_match"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to a mix the same size as the corpus."""
    documents = build_standard_mix(_read_documents(spark, data_dir)).documents
    return documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether ``URL_RULES`` allow or block each page, and which rule matched."""
    rules = create_small_dataframe(spark, url_filter.RULE_SCHEMA, *URL_RULES)
    return url_filter.filter_urls(
        read_corpus_table(spark, data_dir, "pages"), rules
    ).drop("url")


def infill_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's fill-in-the-middle form, with output and restored text digests."""
    settings = InfillSettings()
    output = col("output")
    restored = restore_pieces(output, col("form"), settings)
    report = fill_in_middle(_read_documents(spark, data_dir), settings).select(
        "doc_id",
        col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        streamed_sha256(col("pieces"), *settings.buffers()).alias("output_sha256"),
        streamed_sha256(restored, output).alias("restored_sha256"),
    )
    with text_job(spark, "infill"):
        return materialize(report, "infill-report")


def minhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near duplicates with SuperMinHash: four-word shingles, similarity threshold 0.8."""
    return find_near_duplicates(_read_documents(spark, data_dir), MINHASH).groups


def trie_report(trie: PrefixTrie) -> DataFrame:
    """Report each node's statistics, with a digest of the ids of conversations that end there."""
    digests = compute_id_list_digests(trie.conversations, "node_id", "conv_id")
    terminal_nodes = trie.nodes.where("n_ends > 0").join(digests, "node_id")
    nonterminal_nodes = trie.nodes.where("n_ends = 0").withColumn(
        "sha256", sha2(lit(""), 256)
    )
    stat_cols = ("n_convs", "n_children", "n_leaves", "saved_tokens")
    return terminal_nodes.unionByName(nonterminal_nodes).select(
        "conv_id",
        "depth",
        "parent_conv_id",
        *stat_cols,
        col("sha256").alias("ends_sha256"),
    )


def build_standard_mix(docs: DataFrame) -> Mix:
    """Build a mix that assigns ``SOURCE_WEIGHTS`` round-robin to the sources, sorted by name."""
    return mix_sources(docs, build_cyclic_weights(docs, SOURCE_WEIGHTS))


def write_and_index_tokens(docs: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Write ``docs`` as token files, by default to shared scratch storage, and return the index."""
    output_dir = output_dir or new_scratch_path(docs.sparkSession, "tokens")
    tokenization = Tokenization(read_tokenizer(VOCABULARY_FILE), END_ID, by_word=True)
    write_token_files(docs, output_dir, tokenization)
    return read_token_files(docs.sparkSession, output_dir, with_ids=False)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")
