"""Test secret scanning against reference regexes, and the scan ledger. All credentials are fake."""

import hashlib
import re

from tests.llm.support import collect_by_id, with_conflicting_columns, documents
from tests.support import collect_records, table
from tickwright.llm.queries import secret_report
from tickwright.llm.secret_scan import (
    GENERIC_RULES,
    ScanLedger,
    SecretRule,
    scan_secrets,
)

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def find_generic_secret_spans(text):
    matches = [
        *(
            ("assign", m)
            for m in re.finditer(ASSIGNMENT_PATTERN, text, re.I | re.A)
            if len(m[2]) >= 12
        ),
        *(("access", m) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18),
        *(("hex", m) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16),
    ]
    matches.sort(key=lambda match: match[1].start())
    return [f"{kind}:{match.start()}:{match.end()}" for kind, match in matches]


def spans(row):
    return [tuple(secret.values()) for secret in row["secrets"]]


def test_report_matches_reference_regexes(spark, corpus, corpus_dir):
    report = collect_by_id(secret_report(spark, corpus_dir))
    assert len(report) == len(corpus) and any(
        row["n_assign"] for row in report.values()
    )
    for doc in corpus:
        expected, row = (
            find_generic_secret_spans(doc["text"] or ""),
            report[doc["doc_id"]],
        )
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert row["n_assign"] + row["n_access"] + row["n_hex"] == len(expected)
        assert set(expected) <= set(row["spans"].split(","))


def test_spans_use_code_point_offsets_and_short_matches_are_dropped(spark, tmp_path):
    cases = {
        "😀 TOKEN = '0123456789abcdef'": [("assign", 2, 27), ("hex", 11, 27)],
        "AKIA" + "Z" * 13 + " AKIA" + "Z" * 14: [("access", 18, 36)],
        "token=secret:mmmmmmmmmmmmmmmm": [],
        "to\u212aen=mmmmmmmmmmmmmmmm": [],
        "ghp_" + "Z" * 36: [("github", 0, 40)],
        "db://user:hunter22@host": [("url_password", 2, 19)],
        "z" * 3_000_000 + "f" * 16: [("hex", 3_000_000, 3_000_016)],
        None: [],
    }
    scanned_df = scan_secrets(
        with_conflicting_columns(documents(spark, cases)), ScanLedger(str(tmp_path))
    )
    results = collect_records(scanned_df.select("version.*", "secrets"), "doc_id")
    assert [spans(row) for row in results] == list(cases.values())


def test_scans_only_new_blob_and_rule_version_pairs(spark, tmp_path):
    ledger = ScanLedger(str(tmp_path))
    secret_text = "password: correct-horse-battery"

    def scan(rows, rules):
        history_df = table(spark, "path string, revision int, text string", rows)
        results = collect_records(
            scan_secrets(history_df, ledger, rules, ("path", "revision"))
        )
        n_pairs = sum(
            len(entry["rule_versions"]) for entry in collect_records(ledger.read(spark))
        )
        return len(results), sum(bool(row["secrets"]) for row in results), n_pairs

    history = [
        ("a", 1, secret_text),
        ("a", 1, secret_text),
        ("a", 2, "clean"),
        (None, None, secret_text),
    ]
    assert scan([], GENERIC_RULES) == (0, 0, 0)
    assert scan(history, GENERIC_RULES) == (4, 3, 6)
    (tmp_path / "run-that-was-stopped").mkdir()
    history += [("b", 1, secret_text), ("b", 2, None), ("b", 3, "")]
    assert scan(history, GENERIC_RULES) == (7, 4, 9)
    revised_rules = (SecretRule("assign", "clean"), *GENERIC_RULES[1:])
    assert scan(history, revised_rules) == (7, 1, 12)
    assert scan(history, GENERIC_RULES) == (7, 4, 12)
