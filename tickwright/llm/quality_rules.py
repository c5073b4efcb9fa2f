"""Rule-based quality filtering that compiles a table of thresholds into a single projection.

Uses only built-in expressions and requires no shuffle. Runs in O(n log n) for a text of n words.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    concat_ws,
    flatten,
    inline_outer,
    length,
    lit,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from tickwright.llm.corpus import select_texts
from tickwright.llm.words import split_on_whitespace


@dataclass(frozen=True)
class Threshold:
    """Bounds on a metric. A text fails if its ``measure`` is below ``least`` or above ``most``."""

    measure: str
    least: float | None = None
    most: float | None = None


DEFAULT_THRESHOLDS = (
    Threshold("n_words", least=50),
    Threshold("mean_word_length", least=2.5, most=12),
    Threshold("symbol_ratio", most=0.1),
    Threshold("capital_ratio", most=0.5),
    Threshold("stop_word_ratio", least=0.02),
    Threshold("repeat_word_ratio", most=0.5),
    Threshold("duplicate_line_ratio", most=0.5),
    Threshold("bullet_line_ratio", most=0.9),
    Threshold("ellipsis_line_ratio", most=0.3),
)

# The most common function words in English, German, French and Spanish, one language per line.
STOP_WORDS = frozenset("""
    the of and to a in is that it for with as was on be by this have
    der die das und ist nicht ein eine mit von zu den auf sich
    le la les de des et un une du que qui pour dans sur
    el los las y en del se por con una no
    """.split())

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "capital_ratio": ("n_capitals", "word_chars"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "duplicate_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}

_NGRAM_SIZE = 3


def apply_quality_rules(
    docs: DataFrame,
    thresholds: Sequence[Threshold] = DEFAULT_THRESHOLDS,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return each row's ``doc_id``, ``COUNT_COLUMNS``, ``RATIOS``, ``failed`` metrics and ``kept``.

    Blank lines are ignored. ``n_dup_lines`` counts lines that duplicate an earlier line, and
    ``n_repeat_words`` counts words covered by a repeated word trigram. A null text has no words.
    A ratio with a zero denominator is null and passes its threshold, as does a value equal to its
    limit. Rows are evaluated independently, including duplicates and null ids. Other columns are
    ignored, and empty input returns no rows.
    """
    unknown = {rule.measure for rule in thresholds} - {*COUNT_COLUMNS, *RATIOS}
    if unknown:
        raise ValueError(f"No such measures: {sorted(unknown)}")
    text = coalesce("text", lit(""))
    counts = _evaluate_once(
        split_on_whitespace(text),
        lambda words: _evaluate_once(
            _split_nonblank_lines(text),
            lambda lines: _compute_counts(text, words, lines, stop_words),
        ),
    )
    # Emit the counts through a generator so they are computed once, even if later filtered on.
    counted = select_texts(docs).select("doc_id", inline_outer(array(counts)))
    metrics = {name: col(name) for name in COUNT_COLUMNS}
    metrics |= {name: try_divide(*operands) for name, operands in RATIOS.items()}
    violations = (
        when(_violates_threshold(rule, metrics[rule.measure]), rule.measure)
        for rule in thresholds
    )
    failed = array_compact(array(*violations).cast("array<string>"))
    return counted.select(
        "doc_id",
        *(value.alias(name) for name, value in metrics.items()),
        failed.alias("failed"),
        (size(failed) == 0).alias("kept"),
    )


def _violates_threshold(rule: Threshold, value: Column) -> Column:
    return (value < lit(rule.least)) | (value > lit(rule.most))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once no matter how often it is referenced."""
    return transform(array(value), lambda x: func(x))[0]


def _split_nonblank_lines(text: Column) -> Column:
    return F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))


def _compute_counts(
    text: Column, words: Column, lines: Column, stop_words: Collection[str]
) -> Column:
    def count_matching_lines(pattern: str) -> Column:
        return size(F.filter(lines, lambda line: line.rlike(pattern)))

    stop_word_forms = sorted(
        {form for word in stop_words for form in (word, word.capitalize())}
    )
    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(text, lit(r"[#*$%&|<>]")),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_stop_words": size(F.filter(words, lambda word: word.isin(stop_word_forms))),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_bullet_lines": count_matching_lines(r"^\s*[-*•]\s"),
        "n_ellipsis_lines": count_matching_lines(r"(\.\.\.|…)\s*$"),
    }
    return struct(*(count.cast("bigint").alias(name) for name, count in counts.items()))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams, sorting to make duplicate n-grams adjacent."""
    n_ngrams = size(words) - (_NGRAM_SIZE - 1)
    shifted = (F.slice(words, offset + 1, n_ngrams) for offset in range(_NGRAM_SIZE))
    ngrams = transform(
        arrays_zip(*shifted),
        lambda parts, start: struct(
            concat_ws(" ", *(parts[str(i)] for i in range(_NGRAM_SIZE))).alias(
                "window"
            ),
            start.alias("start"),
        ),
    )
    n_covered = _evaluate_once(
        _evaluate_once(sort_array(ngrams), _find_repeat_starts), _count_covered_words
    )
    return when(n_ngrams > 1, n_covered).otherwise(0)


def _find_repeat_starts(sorted_ngrams: Column) -> Column:
    pairs = zip_with(
        sorted_ngrams,
        F.slice(sorted_ngrams, 2, size(sorted_ngrams)),
        lambda left, right: when(
            left.window == right.window, array(left.start, right.start)
        ),
    )
    return sort_array(flatten(F.filter(pairs, lambda pair: pair.isNotNull())))


def _count_covered_words(starts: Column) -> Column:
    next_starts = F.slice(starts, 2, size(starts))
    span_lengths = zip_with(
        starts,
        next_starts,
        lambda start, next_start: F.least(next_start - start, lit(_NGRAM_SIZE)),
    )
    return aggregate(span_lengths, lit(0), lambda acc, n_words: acc + n_words)
