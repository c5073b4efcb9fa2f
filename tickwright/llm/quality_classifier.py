"""Document quality classification using text and site-level priors (hierarchical empirical Bayes).

For each defect, a classifier scores the evidence in the text. The prior is estimated from the other
documents with the same host and path: a host's defect rate is shrunk toward the global rate, and a
path's toward its host's, with the shrinkage strength estimated from the between-group variance.
Small sites stay close to their parent's prior, while large sites are dominated by their own data.
"""

from collections.abc import Mapping, Sequence
from functools import partial
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    exp,
    greatest,
    lit,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tickwright.llm.arrays import Batches, iter_text_chunks
from tickwright.llm.corpus import (
    deduplicate_by_id,
    row_digest,
    text_job,
    select_texts,
    exclude_by_key,
)
from tickwright.llm.spelling import find_rare_trigrams
from tickwright.llm.text_classifier import DefectModel, defect_logits, fit_defect_models
from tickwright.sources.storage import PersistFn, materialize

# Maps each defect to its label column and the value that indicates the defect.
DEFAULT_DEFECTS = {"low_quality": ("quality", 0), "toxic": ("toxic", 1)}
MAX_LABELLED = 20_000

# Bounds on a parent prior's strength (in pseudo-counts), and on how close a prior gets to 0 or 1.
_PRIOR_STRENGTH = (2.0, 1e6)
_PRIOR_FLOOR = 1e-3
_VERDICT_SCHEMA = "struct<evidence: double, host_prior: double, path_prior: double, probability: double>"


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column | str = "source",
    path: Column | str = "lang",
    defects: Mapping[str, tuple[str, int]] = DEFAULT_DEFECTS,
    max_labelled: int = MAX_LABELLED,
    gibberish_defect: str | None = "low_quality",
) -> DataFrame:
    """Return each document's ``doc_id``, a struct per defect, and ``kept`` if no defect is likely.

    Each struct holds the classifier's ``evidence`` as a log-likelihood ratio, the ``host_prior``,
    the ``path_prior`` and the final ``probability``. The classifier is trained on at most
    ``max_labelled`` labelled documents, sampled by hash. The priors use all documents: the label
    if present, otherwise the classifier's probability. Each document is left out of its own prior.
    Text whose spelling is atypical for the corpus is assigned to ``gibberish_defect``.

    Null or blank texts are rejected. A null host or path forms its own group. Null labels are
    unknown, and conflicting labels for an id resolve to defective. A defect that lacks positive or
    negative examples gets a null struct and rejects nothing. A probability of exactly 0.5 passes.
    Rows with a null id are dropped, and duplicate ids keep the maximum text value. Texts are never
    truncated. Other columns are ignored, and empty input returns no rows.
    """
    texts = deduplicate_by_id(select_texts(docs, *_site_keys(host, path)))
    with text_job(docs.sparkSession, "quality") as persist:
        classified = _classify_texts(
            texts, labels, defects, max_labelled, gibberish_defect, persist
        )
        return materialize(classified.select("doc_id", *defects, "kept"), "quality")


def filter_by_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column | str = "source",
    path: Column | str = "lang",
    defects: Mapping[str, tuple[str, int]] = DEFAULT_DEFECTS,
    max_labelled: int = MAX_LABELLED,
    gibberish_defect: str | None = "low_quality",
) -> DataFrame:
    """Return the rows of ``docs`` that pass the rules of ``classify_quality``, unchanged.

    Every row is classified on its own text and contributes to the priors, even if its id is null
    or duplicated. Rows with the same id and text are kept or dropped together.
    """
    texts = select_texts(
        docs, *_site_keys(host, path), row_digest(docs).alias("digest")
    )
    with text_job(docs.sparkSession, "quality") as persist:
        classified = _classify_texts(
            texts, labels, defects, max_labelled, gibberish_defect, persist
        )
        rejected = classified.where("NOT kept").select("digest").distinct()
        return exclude_by_key(docs, row_digest(docs), materialize(rejected, "rejected"))


def _site_keys(host: Column | str, path: Column | str) -> tuple[Column, Column]:
    site_cols = (col(c) if isinstance(c, str) else c for c in (host, path))
    host_key, path_key = (xxhash64(column, column.isNull()) for column in site_cols)
    return host_key.alias("host"), xxhash64(host_key, path_key).alias("path")


def _classify_texts(
    texts: DataFrame,
    labels: DataFrame,
    defects: Mapping[str, tuple[str, int]],
    max_labelled: int,
    gibberish_defect: str | None,
    persist: PersistFn,
) -> DataFrame:
    """Classify every row, replacing its text with a struct per defect and a ``kept`` flag."""
    encoded_labels = persist(
        _encode_defect_labels(labels, defects).join(texts, "doc_id", "left_semi")
    )
    train_labels = encoded_labels.orderBy(xxhash64("doc_id")).limit(max_labelled)
    train_docs = persist(
        texts.join(broadcast(train_labels), "doc_id").select("doc_id", "text", "marks")
    )
    is_rare = find_rare_trigrams(texts)
    models = fit_defect_models(
        deduplicate_by_id(train_docs), list(defects), is_rare, gibberish_defect
    )

    flagged = texts.withColumn("has_text", col("text").rlike(r"\S").eqNullSafe(True))
    logit_ddl = "".join(f", logit_{model.name} double" for model in models)
    schema = flagged.drop("text").schema.toNullable().toDDL() + logit_ddl
    scored = flagged.mapInArrow(partial(_score, models, is_rare), schema)
    labelled = scored.join(encoded_labels, "doc_id", "left")
    observations = persist(_with_observations(labelled, models, list(defects)))
    observations = _with_priors(observations, [model.name for model in models], persist)

    verdicts = {model.name: _build_verdict(model) for model in models}
    null_verdict = lit(None).cast(_VERDICT_SCHEMA)
    classified = observations.withColumns(
        {name: verdicts.get(name, null_verdict) for name in defects}
    )
    max_probability = greatest(lit(0.0), *(col(name).probability for name in defects))
    return classified.withColumn("kept", col("has_text") & (max_probability <= 0.5))


def _encode_defect_labels(
    labels: DataFrame, defects: Mapping[str, tuple[str, int]]
) -> DataFrame:
    flags = (
        F.max((col(column) == value).cast("int")) for column, value in defects.values()
    )
    flags = array(*(coalesce(flag, lit(-1)) for flag in flags)).cast("array<tinyint>")
    by_id = labels.groupBy(col("doc_id").cast("bigint").alias("doc_id"))
    return by_id.agg(flags.alias("marks")).where(array_max("marks") >= 0)


def _score(
    models: Sequence[DefectModel], is_rare: np.ndarray, batches: Batches
) -> Batches:
    for chunk in iter_text_chunks(batches):
        scored = chunk.drop_columns("text")
        for model, logits in zip(models, defect_logits(models, is_rare, chunk["text"])):
            scored = scored.append_column(f"logit_{model.name}", pa.array(logits))
        yield scored


def _with_observations(
    scored: DataFrame, models: Sequence[DefectModel], defect_names: Sequence[str]
) -> DataFrame:
    """Add ``seen_<defect>``: the label if present, otherwise the classifier's probability."""
    for model in models:
        label = col("marks")[defect_names.index(model.name)]
        logit = col(f"logit_{model.name}")
        observed = when(label >= 0, label).otherwise(_sigmoid(logit))
        scored = scored.withColumn(f"seen_{model.name}", observed)
    return scored.drop("marks")


def _with_priors(
    df: DataFrame, defect_names: Sequence[str], persist: PersistFn
) -> DataFrame:
    """Add the prior columns ``global_<defect>``, ``host_<defect>`` and ``path_<defect>``."""
    if not defect_names:
        return df
    rates = df.agg(*(avg(f"seen_{name}") for name in defect_names)).first()
    df = df.withColumns(
        {f"global_{name}": lit(rate) for name, rate in zip(defect_names, rates)}
    )
    with_host_priors = persist(
        _with_smoothed_priors(df, defect_names, "host", "global", persist)
    )
    return _with_smoothed_priors(
        with_host_priors, defect_names, "path", "host", persist
    )


def _with_smoothed_priors(
    df: DataFrame,
    defect_names: Sequence[str],
    level: str,
    parent: str,
    persist: PersistFn,
) -> DataFrame:
    """Add each row's leave-one-out beta-binomial posterior within its ``level`` group."""
    aggs = {
        name: _aggregate_group_stats(col(f"seen_{name}"), col(f"{parent}_{name}"))
        for name in defect_names
    }
    group_stats = persist(
        df.groupBy(level).agg(*(expr.alias(name) for name, expr in aggs.items()))
    )
    strengths = group_stats.agg(
        *(_estimate_prior_strength(col(name)) for name in defect_names)
    ).first()
    posteriors = {
        f"{level}_{name}": (
            (col(name).seen - col(f"seen_{name}") + strength * col(f"{parent}_{name}"))
            / (col(name).n - 1 + strength)
        )
        for name, strength in zip(defect_names, strengths)
    }
    return df.join(group_stats, level).withColumns(posteriors).drop(*defect_names)


def _aggregate_group_stats(observed: Column, prior: Column) -> Column:
    return struct(
        count("*").cast("double").alias("n"),
        F.sum(observed).alias("seen"),
        avg(prior).alias("prior"),
        (F.sum(observed - prior) ** 2 - F.sum((observed - prior) ** 2)).alias(
            "covariation"
        ),
    )


def _estimate_prior_strength(stats: Column) -> Column:
    """Estimate the prior strength by the method of moments: 1 / intraclass correlation - 1."""
    max_covariation = stats.n * (stats.n - 1) * stats.prior * (1 - stats.prior)
    correlation = try_divide(F.sum(stats.covariation), F.sum(max_covariation))
    min_strength, max_strength = _PRIOR_STRENGTH
    return greatest(
        1 / greatest(correlation, lit(1 / max_strength)) - 1, lit(min_strength)
    )


def _build_verdict(model: DefectModel) -> Column:
    base_log_odds = log(model.base_rate / (1 - model.base_rate))
    evidence = col(f"logit_{model.name}") - base_log_odds
    prior = col(f"path_{model.name}")
    prior_odds = greatest(prior, lit(_PRIOR_FLOOR)) / greatest(
        1 - prior, lit(_PRIOR_FLOOR)
    )
    probability = _sigmoid(evidence + F.log(prior_odds))
    return struct(evidence, col(f"host_{model.name}"), prior, probability).cast(
        _VERDICT_SCHEMA
    )


def _sigmoid(logit: Column) -> Column:
    return 1 / (1 + exp(-logit))
