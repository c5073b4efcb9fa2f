"""Test license detection and inheritance. All files and authors are fictional."""

import random
import textwrap

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    collect_by_id,
    with_conflicting_columns,
    generate_random_text,
)
from tests.support import collect_column, table
from tickwright.llm import license_scan
from tickwright.llm.license_scan import UNIDENTIFIED, TemplateIndex, scan_licenses
from tickwright.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES

FILES_SCHEMA = "doc_id bigint, path string, text string"


def make_license_header(license_id):
    license_text = " ".join(max(TEMPLATES[license_id], key=len).split())
    body = textwrap.indent(textwrap.fill(license_text, 72), " * ")
    return f"/*\n * Copyright 2020 Ada Example. All rights reserved.\n *\n{body}\n */\nint x;"


def scan(spark, files, *scan_args):
    rows = [(doc_id, *file) for doc_id, file in enumerate(files)]
    results = collect_by_id(
        scan_licenses(
            with_conflicting_columns(table(spark, FILES_SCHEMA, rows)), *scan_args
        )
    )
    return [results[doc_id] for doc_id in range(len(files))]


def test_sparse_cosine_similarity_matches_dense():
    index = TemplateIndex(TEMPLATES)
    text = "code under the GNU Lesser Public License, v3"
    vectors = [
        index.vector(t) for texts in ([text], *TEMPLATES.values()) for t in texts
    ]
    terms = sorted(set().union(*vectors))
    dense = np.array([[vector.get(term, 0) for term in terms] for vector in vectors])
    assert np.linalg.norm(dense, axis=1) == pytest.approx(1)
    assert index.nearest(text)[0] == pytest.approx((dense[1:] @ dense[0]).max())


def test_detects_wrapped_headers_and_notices_at_any_position(spark):
    filler = generate_random_text(random.Random(13), 50_000)
    cases = {make_license_header(name): name for name in TEMPLATES} | {
        f"{filler}\nLicensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        f"{filler}. Released under the MIT licence. {filler}": "MIT",
        "// SPDX-License-Identifier: GPL-2.0": "GPL-2.0",
        f"{filler}\nAll rights reserved.": ALL_RIGHTS_RESERVED,
        "They lost their driving license and need permission to travel.": None,
        "": None,
        None: None,
    }
    actual = scan(spark, [("src/file.c", text) for text in cases])
    assert [row["license"] for row in actual] == list(cases.values())


def test_inherits_from_nearest_license_file(spark):
    tree = {
        "LICENSE": (make_license_header("MIT"), "MIT", "license_file"),
        "a/deep/down/x.c": ("code", "MIT", "inherited"),
        "a/lib/COPYING.txt": (
            "GNU GENERAL PUBLIC LICENSE\nVersion 3",
            "GPL-3.0",
            "license_file",
        ),
        "/a//lib/sub/y.c": (None, "GPL-3.0", "inherited"),
        "a/library/y.c": ("", "MIT", "inherited"),
        "a/lib/z.c": (make_license_header("ISC"), "ISC", "header"),
        "a/lib/license.py": ("code", "GPL-3.0", "inherited"),
        "b/LICENCE.md": ("Ask us first.", UNIDENTIFIED, "license_file"),
        "b/w.c": ("code", UNIDENTIFIED, "inherited"),
        "c/LICENSE-B": ("ISC License", "ISC", "license_file"),
        "c/LICENSE-A": ("BSD 2-Clause License", "BSD-2-Clause", "license_file"),
        "c/v.c": ("code", "BSD-2-Clause", "inherited"),
        None: ("code", None, None),
    }
    actual = scan(spark, [(path, text) for path, (text, *_) in tree.items()])
    assert [(row["license"], row["origin"]) for row in actual] == [
        x[1:] for x in tree.values()
    ]
    assert actual[3]["license_path"] == "a/lib/COPYING.txt"


def test_bundled_licenses_do_not_override_project_license(spark):
    separator = "\n" * 8
    bundle = f"{make_license_header('BSD-3-Clause')}{separator}GNU General Public License, version 3{separator}MIT License"
    custom_terms = (
        f"All rights reserved.{separator}{generate_random_text(random.Random(14), 200)}"
    )
    tree = {
        "a/LICENSE": (bundle, "BSD-3-Clause", "GPL-3.0,MIT"),
        "a/x.c": ("code", "BSD-3-Clause", ""),
        "b/LICENSE": (custom_terms, UNIDENTIFIED, ""),
        "c/LICENSE": ("All rights reserved.", ALL_RIGHTS_RESERVED, ""),
        "d/COPYING": (
            "GNU LIBRARY GENERAL PUBLIC LICENSE\nVersion 2, June 1991",
            "LGPL-2.0",
            "",
        ),
    }
    actual = scan(spark, [(path, text) for path, (text, *_) in tree.items()])
    assert [(x["license"], x["other_licenses"]) for x in actual] == [
        x[1:] for x in tree.values()
    ]


def test_inherited_license_does_not_mask_unknown_negated_or_additional_licenses(spark):
    dual_license_text = "Released under the MIT License.\nLicensed under CC BY-NC 4.0."
    cases = {
        dual_license_text: ("MIT", "CC-BY-NC-4.0"),
        "// SPDX-License-Identifier: SSPL-1.0": (UNIDENTIFIED, ""),
        "# Licensed under GPLv3\nAll rights reserved.": (UNIDENTIFIED, ""),
        "This file is not licensed under the MIT License.": (UNIDENTIFIED, ""),
        "/* SPDX-License-Identifier: MIT OR Apache-2.0 */": ("MIT", "Apache-2.0"),
        "SPDX-License-Identifier: (GPL-2.0-only WITH a-note) AND X-1": (
            "GPL-2.0",
            UNIDENTIFIED,
        ),
    }
    _, *actual = scan(
        spark,
        [
            ("LICENSE", make_license_header("MIT")),
            *(("src/x.c", text) for text in cases),
        ],
    )
    assert [(row["license"], row["other_licenses"]) for row in actual] == list(
        cases.values()
    )


def test_custom_template_matches_without_license_keywords(spark):
    custom_templates = {
        "Tea-1.0": ["Do as you like with this, and bring me tea if we ever meet."]
    }
    files = [
        ("a.c", f"int x;\n// {custom_templates['Tea-1.0'][0]}\nint y;"),
        ("b.c", "Bring tea."),
    ]
    assert [row["license"] for row in scan(spark, files, custom_templates)] == [
        "Tea-1.0",
        None,
    ]


@pytest.mark.parametrize("threshold", [0.4, 0.7])
def test_prefiltering_matches_exhaustive_scoring(corpus, threshold):
    index = TemplateIndex(TEMPLATES)
    rng = random.Random(15)
    template_words = [text.split() for texts in TEMPLATES.values() for text in texts]
    texts = [
        " ".join(word for word in words if rng.random() < 0.8)
        for words in template_words
    ]
    texts += [doc["text"] for doc in corpus[:150]] + [
        make_license_header(name) for name in ("MIT", "GPL-3.0")
    ]
    finder = license_scan._NoticeFinder(index, threshold)
    n_matches = 0
    for text, is_candidate in zip(texts, finder.are_cued(pa.array(texts))):
        spans = license_scan._find_passage_spans(text, 3 * index.most_words)
        scored = (
            (*index.nearest(text[start:end])[::-1], start, end) for start, end in spans
        )
        expected = [match for match in scored if match[1] >= threshold]
        assert (list(finder.similar(text)) if is_candidate else []) == expected
        n_matches += len(expected)
    assert n_matches > 200


def test_preserves_duplicate_rows_without_join_fanout(spark):
    rows = [(None, "LICENSE", "MIT License")] * 2 + [(1, "x", "")]
    assert (
        collect_column(scan_licenses(table(spark, FILES_SCHEMA, rows)), "license")
        == ["MIT"] * 3
    )
    assert scan_licenses(table(spark, FILES_SCHEMA, [])).count() == 0
