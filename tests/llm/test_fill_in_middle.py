"""Test fill-in-the-middle against a string-based reference, and check that it round-trips."""

import hashlib
import random
import re

import pytest
from pyspark.sql.functions import col

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    with_conflicting_columns,
    documents,
)
from tests.support import collect_column, collect_records
from tickwright.llm import piece_table
from tickwright.llm.fill_in_middle import (
    InfillSettings,
    fill_in_middle,
    apply_fill_in_middle,
    restore_text,
)
from tickwright.llm.queries import infill_report

UNIT_PATTERNS = {
    "word": r"[A-Za-z]+|[^A-Za-z]",
    "character": r"(?s).",
    "line": r"[^\n]*\n|[^\n]+",
}


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def reference_infill(doc_id, text, settings=InfillSettings()):
    text = text or ""
    units = re.findall(UNIT_PATTERNS[settings.unit], text)
    digest = sha256(f"{settings.seed}:{'' if doc_id is None else doc_id}")
    h1, h2, h3, h4 = (int(digest[start : start + 8], 16) for start in range(0, 32, 8))
    mid_start, mid_end = sorted(h % (len(units) + 1) for h in (h1, h2))
    prefix, middle, suffix = map(
        "".join, (units[:mid_start], units[mid_start:mid_end], units[mid_end:])
    )
    p, m, s = (
        sentinel + part
        for sentinel, part in zip(settings.sentinels, (prefix, middle, suffix))
    )
    if (
        not text
        or h3 % 100 >= settings.percent
        or any(x in text for x in settings.sentinels)
    ):
        return len(units), "plain", None, None, text
    form, output = (
        ("spm", s + p + m) if h4 % 100 < settings.spm_percent else ("psm", p + s + m)
    )
    return len(units), form, len(prefix), len(middle), output


def extract_infill_result(row):
    return (
        row["n_units"],
        row["form"],
        row["prefix_chars"],
        row["middle_chars"],
        row["output"],
    )


def generate_edge_case_texts():
    """Generate texts with letters, adjacent ASCII, multibyte characters and partial sentinels."""
    rng = random.Random(3)
    fragments = [*"aZ@[`{ \n\r\x00é😀<>PSM|", "<P", "M>", "é"]
    random_texts = (
        "".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(600)
    )
    return [
        *EDGE_CASE_TEXTS,
        "a <P> b",
        "<S>",
        "x<M>",
        "ü word\n" * 400_000,
        *random_texts,
    ]


def test_report_contains_output_and_original_digests(spark, corpus, corpus_dir):
    report = collect_by_id(infill_report(spark, corpus_dir))
    assert len(report) == len(corpus)
    for doc in corpus:
        *metadata, output = reference_infill(doc["doc_id"], doc["text"])
        expected = (doc["doc_id"], *metadata, sha256(output), sha256(doc["text"] or ""))
        assert tuple(report[doc["doc_id"]].values()) == expected
    assert {row["form"] for row in report.values()} == {"plain", "psm", "spm"}


@pytest.mark.parametrize(
    "settings",
    [
        InfillSettings(),
        InfillSettings(100, 50, "character", 7, "«pre»", "<|middle|>", "\x01"),
        InfillSettings(50, 100, "line"),
    ],
    ids=lambda settings: settings.unit,
)
def test_outputs_match_reference_and_round_trip(spark, tmp_path, settings):
    texts = generate_edge_case_texts()
    examples = fill_in_middle(documents(spark, texts).repartition(2), settings)
    examples.drop("text", "pieces").write.parquet(str(tmp_path / "examples"))
    restored = restore_text(col("output"), col("form"), settings)
    rows = collect_by_id(
        spark.read.parquet(str(tmp_path / "examples")).withColumn("restored", restored)
    )
    for doc_id, text in enumerate(texts):
        assert extract_infill_result(rows[doc_id]) == reference_infill(
            doc_id, text, settings
        )
        assert rows[doc_id]["restored"] == (text or "")


def test_pieces_cover_both_buffers_once_and_streamed_digest_matches_output(spark):
    settings = InfillSettings(percent=100)
    examples = fill_in_middle(documents(spark, ["één twee drie"] * 30), settings)
    digest = piece_table.streamed_sha256(col("pieces"), *settings.buffers())
    for row in collect_records(examples.withColumn("digest", digest)):
        covered = [
            (p["buffer"], p["start"] + n)
            for p in row["pieces"]
            for n in range(p["length"])
        ]
        assert sorted(covered) == [(0, n) for n in range(15)] + [
            (1, n) for n in range(9)
        ]
        assert row["digest"] == sha256(row["output"])


def test_preserves_row_count_and_other_columns(spark):
    rows = [
        (1, "a b c d"),
        (1, "a b c d"),
        (1, "e f"),
        (None, "g h i"),
        (-4, "j k"),
        (5, None),
    ]
    docs = documents(
        spark, [{"doc_id": i, "text": text, "lang": "en"} for i, text in rows]
    )
    docs = with_conflicting_columns(docs).selectExpr(
        "*", "1 AS form", "2 AS output", "3 AS pieces"
    )
    expected = sorted(reference_infill(*doc)[-1] for doc in rows)
    assert sorted(collect_column(fill_in_middle(docs), "output")) == expected
    transformed_df = apply_fill_in_middle(docs)
    assert sorted(collect_column(transformed_df, "text")) == expected
    assert collect_records(transformed_df.drop("text")) == collect_records(
        docs.drop("text")
    )


def test_plan_has_no_shuffle_and_splits_text_once(spark, capsys):
    examples = fill_in_middle(documents(spark, ["a b"]))
    examples.explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan and plan.count("locate(") == 1
    assert collect_records(fill_in_middle(documents(spark, []))) == []


@pytest.mark.parametrize("middle", ["", "<P>", "x<S>x", "##", ">m"])
def test_rejects_ambiguous_sentinels(middle):
    with pytest.raises(ValueError, match="told apart"):
        InfillSettings(before_middle=middle)
