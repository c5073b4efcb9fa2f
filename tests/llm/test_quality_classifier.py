"""Test the quality classifier's held-out accuracy and prior shrinkage."""

import math
import random
from collections import defaultdict
from itertools import permutations
from statistics import fmean

import pytest

from tests.llm.support import (
    collect_by_id,
    with_conflicting_columns,
    documents,
    generate_random_text,
    read_table_rows,
)
from tests.support import collect_records, table
from tickwright.llm.corpus import TABLE_SCHEMAS, read_corpus_table
from tickwright.llm.quality_classifier import classify_quality
from tickwright.llm.queries import quality_verdicts


def test_predicts_held_out_labels(spark, large_dir):
    docs, labels = (
        read_corpus_table(spark, large_dir, name) for name in ("documents", "labels")
    )
    predictions = collect_by_id(
        classify_quality(
            with_conflicting_columns(docs), labels.where("doc_id % 3 != 0")
        )
    )
    held_out = [
        (x, predictions[x["doc_id"]])
        for x in collect_records(labels.where("doc_id % 3 = 0"))
    ]
    n_quality_correct = sum(
        (row["low_quality"]["probability"] <= 0.5) == x["quality"]
        for x, row in held_out
    )
    n_toxic_correct = sum(
        (row["toxic"]["probability"] > 0.5) == x["toxic"] for x, row in held_out
    )
    assert min(n_quality_correct, n_toxic_correct) > 0.98 * len(held_out)
    clean_doc_decisions = [
        row["kept"] for x, row in held_out if x["quality"] and not x["toxic"]
    ]
    assert sum(clean_doc_decisions) > 0.99 * len(clean_doc_decisions)


def test_classifies_every_document_and_rejects_blank_text(spark, corpus, corpus_dir):
    predictions = collect_by_id(quality_verdicts(spark, corpus_dir))
    assert predictions.keys() == {doc["doc_id"] for doc in corpus}
    assert all(0 <= row["quality_probability"] <= 1 for row in predictions.values())
    assert not any(
        predictions[d["doc_id"]]["kept"]
        for d in corpus
        if not (d["text"] or "").strip()
    )


def test_rejects_gibberish_but_keeps_non_latin_scripts_and_long_prose(
    spark, corpus, corpus_dir
):
    rng = random.Random(3)
    labels = read_table_rows(corpus_dir, "labels")
    clean_ids = {x["doc_id"] for x in labels if x["quality"] > x["toxic"]}
    clean_docs = [
        doc for doc in corpus if doc["doc_id"] in clean_ids and len(doc["text"]) > 400
    ][:50]

    def randomize_letters(text, alphabet):
        """Generate synthetic text by replacing each lowercase letter with a random one."""
        return "".join(rng.choice(alphabet) if c.islower() else c for c in text)

    texts = [
        randomize_letters(doc["text"], "bcdfghjklmnpqrstvwxz") for doc in clean_docs
    ]
    texts += [
        randomize_letters(clean_docs[0]["text"], "абвгдежзиклмнопрсту"),
        "\n".join(d["text"] for d in clean_docs),
    ]
    # Spread the documents across sites so predictions depend on the text, not on a site prior.
    extra_docs = [
        {**clean_docs[n % 50], "doc_id": -1 - n, "text": text}
        for n, text in enumerate(texts)
    ]
    docs = documents(spark, corpus + extra_docs)
    predictions = collect_by_id(
        classify_quality(docs, table(spark, TABLE_SCHEMAS["labels"], labels))
    )
    assert [predictions[doc["doc_id"]]["kept"] for doc in extra_docs] == [
        False
    ] * 50 + [True] * 2


def reference_priors(observed, parent_priors, sites):
    """Return leave-one-out site posteriors, with prior strength estimated from within-site pairs."""
    ids_by_site = defaultdict(list)
    for doc_id, site in sites.items():
        ids_by_site[site].append(doc_id)
    covariance_sum = variance_sum = 0
    for doc_ids in ids_by_site.values():
        prior = fmean(parent_priors[n] for n in doc_ids)
        for a, b in permutations(doc_ids, 2):
            covariance_sum += (observed[a] - parent_priors[a]) * (
                observed[b] - parent_priors[b]
            )
            variance_sum += prior * (1 - prior)
    strength = max(2, 1 / max(covariance_sum / variance_sum, 1e-6) - 1)
    leave_one_out = {
        n: [observed[m] for m in ids_by_site[site] if m != n]
        for n, site in sites.items()
    }
    return {
        n: (sum(obs) + strength * parent_priors[n]) / (len(obs) + strength)
        for n, obs in leave_one_out.items()
    }


def test_posteriors_match_reference_and_conflicting_labels_resolve_to_low_quality(
    spark,
):
    rng = random.Random(4)
    sites = {n: (f"host{n % 7}" if n % 7 else None, f"/{n % 3}") for n in range(400)}
    defect_rates = {site: (rng.random() + n % 7) / 8 for n, site in sites.items()}
    defect_flags = {
        n: int(rng.random() < defect_rates[sites[n]]) for n in range(300)
    } | {0: 1}
    labels = [(n, 1 - flag, None) for n, flag in defect_flags.items()] + [(0, 1, None)]
    rows = [
        {
            "doc_id": n,
            "text": generate_random_text(rng, 40),
            "source": host,
            "lang": path,
        }
        for n, (host, path) in sites.items()
    ]
    predictions = collect_by_id(
        classify_quality(
            documents(spark, rows), table(spark, TABLE_SCHEMAS["labels"], labels)
        )
    )

    def compute_posterior(doc_id, prior):
        odds = (
            math.exp(predictions[doc_id]["low_quality"]["evidence"])
            * prior
            / (1 - prior)
        )
        return odds / (1 + odds)

    observed = {
        n: defect_flags.get(n, compute_posterior(n, fmean(defect_flags.values())))
        for n in sites
    }
    global_priors = dict.fromkeys(sites, fmean(observed.values()))
    host_priors = reference_priors(
        observed, global_priors, {n: host for n, (host, _) in sites.items()}
    )
    path_priors = reference_priors(observed, host_priors, sites)
    for n, row in predictions.items():
        expected = [
            host_priors[n],
            path_priors[n],
            compute_posterior(n, path_priors[n]),
        ]
        assert list(row["low_quality"].values())[1:] == pytest.approx(expected)
        assert row["kept"] == (expected[2] <= 0.5)


def test_learns_thousands_of_long_toxic_terms(spark):
    rng = random.Random(5)
    # Synthetic placeholders for offensive words, each with a unique stem.
    toxic_terms = [f"{n:05}{'7' * 80}" for n in range(2000)]
    benign_terms = [f"{n:05}{'7' * 80}" for n in range(2000, 4000)]
    texts = [
        " ".join(rng.sample(toxic_terms if n % 2 else benign_terms, 500))
        for n in range(300)
    ]
    texts += [
        " ".join(terms[n : n + 500])
        for n in range(0, 2000, 500)
        for terms in (benign_terms, toxic_terms)
    ]
    labels = table(
        spark, TABLE_SCHEMAS["labels"], [(n, None, n % 2) for n in range(300)]
    )
    predictions = collect_by_id(classify_quality(documents(spark, texts), labels))
    assert [predictions[n]["kept"] for n in range(300, 308)] == [True, False] * 4
    assert predictions[301]["toxic"]["evidence"] == pytest.approx(
        predictions[307]["toxic"]["evidence"]
    )


def test_large_site_priors_decide_ambiguous_texts_and_sparse_site_priors_shrink(spark):
    rng, docs, labels = random.Random(2), [], []
    # The texts are random, so each site's low-quality label rate is the only signal.
    sites = {
        ("farm", "/a"): (200, 0.95),
        ("farm", "/curated"): (60, 0.05),
        ("farm", None): (0, 0),
        ("library", "/a"): (300, 0.03),
        ("sparse", "/a"): (1, 1),
        (None, None): (0, 0),
    }
    for site_index, ((host, path), (n_docs, defect_rate)) in enumerate(sites.items()):
        site = {"source": host, "lang": path}
        docs.append(
            {
                "doc_id": -1 - site_index,
                "text": generate_random_text(random.Random(0), 60),
                **site,
            }
        )
        for doc_id in range(1000 * site_index, 1000 * site_index + n_docs):
            docs.append(
                {"doc_id": doc_id, "text": generate_random_text(rng, 60), **site}
            )
            labels.append((doc_id, int(rng.random() >= defect_rate), None))
    predictions = classify_quality(
        documents(spark, docs), table(spark, TABLE_SCHEMAS["labels"], labels)
    )
    predictions = collect_by_id(predictions)
    farm, curated, new_path, library, sparse, unknown = (
        predictions[-1 - n] for n in range(len(sites))
    )
    assert [row["kept"] for row in (farm, curated, new_path, library)] == [
        False,
        True,
        False,
        True,
    ]

    global_rate = 1 - sum(quality for _, quality, _ in labels) / len(labels)
    assert unknown["low_quality"]["path_prior"] == pytest.approx(global_rate, abs=0.01)
    assert (
        global_rate
        < sparse["low_quality"]["host_prior"]
        < farm["low_quality"]["host_prior"]
    )
    priors = new_path["low_quality"]
    assert priors["path_prior"] == pytest.approx(priors["host_prior"])
    assert farm["toxic"] is None


def test_handles_duplicate_and_null_ids_single_class_labels_and_empty_tables(spark):
    rows = [
        {"doc_id": 1, "text": "a"},
        {"doc_id": 1, "text": "a"},
        {"text": "b"},
        {"doc_id": 2},
    ]
    labels = [(1, 1, 0), (1, 1, 0), (None, 0, 1), (2, None, None)]
    single_class_df = table(spark, TABLE_SCHEMAS["labels"], labels)
    predictions = collect_by_id(
        classify_quality(documents(spark, rows), single_class_df)
    )
    assert {doc_id: row["kept"] for doc_id, row in predictions.items()} == {
        1: True,
        2: False,
    }
    assert classify_quality(documents(spark, []), single_class_df.limit(0)).count() == 0
