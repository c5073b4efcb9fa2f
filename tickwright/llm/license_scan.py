"""License detection from a file's own notice, falling back to the nearest ancestor license file.

The full text is searched, since notices appear at the end as often as at the top. Sentences, lines,
line pairs and runs of consecutive paragraphs are compared with the templates by cosine similarity
of sparse TF-IDF vectors. Candidates are pruned only if they provably cannot reach the threshold.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import lru_cache, partial
from itertools import pairwise
from math import hypot, log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    array_size,
    col,
    explode,
    length,
    lit,
    max_by,
    min_by,
    sequence,
    split,
    struct,
    transform,
    when,
    zeroifnull,
)

from tickwright.llm.arrays import Batches, lengths_to_offsets, iter_text_chunks
from tickwright.llm.corpus import join_aggregate, text_job, select_texts
from tickwright.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from tickwright.sources.storage import materialize

# The SPDX value for license terms that could not be identified.
UNIDENTIFIED = "NOASSERTION"

_LICENSE_FILE_PATTERN = (
    r"(?i)(^|/)(un)?(licen[cs]e|copying)([-_][^/]*|\.(txt|md|rst|lesser))?$"
)
_WORD_PATTERN = re.compile(r"\d+(?:\.\d+)+|[^\W_]+")
_LINE_PATTERN = re.compile(r"(?m)^[^\n]*?[^\W_].*")
_SENTENCE_PATTERN = re.compile(r"\S.*?(?:[.!?](?=\s)|$)", re.MULTILINE)
_SPDX_EXPRESSION_PATTERN = re.compile(r"(?i)SPDX-License-Identifier:([-\w.+() \t]*)")
_SPDX_ID_PATTERN = re.compile(r"(?i)\bWITH\s+[-\w.]+|\b(?:OR|AND)\s|(\w[-\w.]*)")
# Phrases that declare license terms, whether or not they match a template.
_DECLARATION_PATTERN = re.compile(
    r"(?im)licen[cs]ed under|(?:released|distributed|available) under\b.{0,80}licen[cs]e"
    r"|^[^\w\n]*licen[cs]e: *[^\W\d]"
)
_NEGATION_PATTERN = re.compile(
    r"(?im)\b(?:not|no longer) (?:licen[cs]ed|released|distributed|available) under\b"
    r".*?(?:[.!?;](?=\s)|$)"
)
# Maximum word count of a run of paragraphs, as a multiple of the longest template's.
_MAX_PASSAGE_TO_TEMPLATE_RATIO = 3
_PASSAGE_CACHE_SIZE = 4096
_MAX_CACHED_PASSAGE_LENGTH = 4096
_LICENSE_MATCHES_SCHEMA = (
    "doc_id bigint, path string, is_license_file boolean, license string, similarity double, "
    "other_licenses array<string>"
)


class _LicenseMatch(NamedTuple):
    """A license notice and its character span. ``similarity`` is None for unidentified licenses."""

    license: str
    similarity: float | None
    start: int
    end: int


class TemplateIndex:
    """An inverted index of the templates' normalized TF-IDF vectors over unigrams and bigrams."""

    def __init__(self, templates: Mapping[str, Sequence[str]]):
        self._licenses = [name for name in sorted(templates) for _ in templates[name]]
        # Count document frequency per license, so IDF is unaffected by how many templates each has.
        vocabularies = (
            set().union(*map(_count_terms, texts)) for texts in templates.values()
        )
        doc_freq = Counter(term for vocabulary in vocabularies for term in vocabulary)
        self._idf = {
            term: 1 + log(len(templates) / count) for term, count in doc_freq.items()
        }
        texts = [text for name in sorted(templates) for text in templates[name]]
        self.names = {name.lower(): name for name in templates}
        self.most_words = max(
            (len(_WORD_PATTERN.findall(text)) for text in texts), default=0
        )
        self._vectors = [self.vector(text) for text in texts]
        self._postings = defaultdict(list)
        for template_id, vector in enumerate(self._vectors):
            for term, weight in vector.items():
                self._postings[term].append((template_id, weight))

    def vector(self, text: str) -> dict[str, float]:
        """Return L2-normalized sublinear TF-IDF weights. Unseen terms get the minimum IDF."""
        weights = {
            t: (1 + log(n)) * self._idf.get(t, 1) for t, n in _count_terms(text).items()
        }
        norm = hypot(*weights.values())
        return {term: weight / norm for term, weight in weights.items()}

    def nearest(self, text: str) -> tuple[float, str | None]:
        """Return the highest cosine similarity and its license, breaking ties by license name."""
        similarities = Counter()
        for term, weight in self.vector(text).items():
            for template_id, template_weight in self._postings.get(term, ()):
                similarities[template_id] += weight * template_weight
        if not similarities:
            return 0.0, None
        best_id = max(sorted(similarities), key=similarities.get)
        return round(similarities[best_id], 12), self._licenses[best_id]

    def ceiling(self, text: str) -> float:
        """Return an upper bound on the cosine similarity of any passage in ``text``.

        The bound is the largest norm of a template vector restricted to the terms in ``text``.
        """
        squared_norms = Counter()
        for term in _count_terms(text).keys() & self._postings.keys():
            for template_id, weight in self._postings[term]:
                squared_norms[template_id] += weight * weight
        return round(max(squared_norms.values(), default=0) ** 0.5, 12)

    def cues(self, min_similarity: float) -> list[str]:
        """Return keywords for prefiltering texts.

        A text must contain at least one of them for its ``ceiling`` to reach ``min_similarity``.
        """
        keywords = set()
        for vector in sorted(self._vectors, key=len):
            # Prefer long words, which tend to be rare in ordinary text.
            words = (term for term in vector if " " not in term)
            for word in sorted(
                words, key=lambda word: (-len(word), -self._idf[word], word)
            ):
                uncovered_weights = (
                    vector[term] for term in vector if keywords.isdisjoint(term.split())
                )
                if round(hypot(*uncovered_weights), 12) < min_similarity:
                    break
                keywords.add(word)
        return sorted(keywords)


def scan_licenses(
    files: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    min_similarity: float = 0.7,
) -> DataFrame:
    """Return the ``license``, ``similarity`` and ``origin`` for each (doc_id, path, text) row.

    The origin is ``license_file`` or ``header`` for a match in the file's own text. Otherwise it is
    ``inherited``, and ``license_path`` points to the license file in the nearest enclosing
    directory that has one. If there are several, the most similar is used, with ties broken by
    path. A license file that matches no template yields ``NOASSERTION``, so unknown terms override
    licenses higher in the tree. If no license is found, all four columns are null.

    A text that declares unrecognized terms or negates a license also yields ``NOASSERTION`` instead
    of inheriting. Each identifier in an SPDX expression counts as a separate notice.

    In a license file the first notice takes precedence, since notices for bundled code follow the
    project's own. In other files the most similar notice is used, with ties broken by position. The
    remaining non-overlapping notices are sorted and comma-joined in ``other_licenses``. An "all
    rights reserved" notice applies only if nothing else is stated.

    Null text has no notice, and a null path inherits nothing. Every row is returned, including
    duplicates and null IDs. Other columns are ignored, and empty input returns no rows.
    """
    is_license_file = (
        col("path")
        .rlike(_LICENSE_FILE_PATTERN)
        .eqNullSafe(True)
        .alias("is_license_file")
    )
    identify = partial(_identify_licenses, TemplateIndex(templates), min_similarity)
    identified = select_texts(files, "path", is_license_file).mapInArrow(
        identify, _LICENSE_MATCHES_SCHEMA
    )
    with text_job(files.sparkSession, "license-scan"):
        scanned = materialize(identified, "licenses").withColumn(
            "directory", _parent_directory(col("path"))
        )

    origin = when(col("is_license_file"), "license_file").otherwise("header")
    license_info = when(
        col("license").isNotNull(), _build_license_struct(origin)
    ).otherwise(col("inherited"))
    resolved = join_aggregate(
        scanned, _resolve_inherited_licenses(scanned), "directory", "left"
    ).withColumn("found", license_info)
    other_licenses = array_join("other_licenses", ",").alias("other_licenses")
    return resolved.select("doc_id", "path", "found.*", other_licenses)


def _resolve_inherited_licenses(scanned: DataFrame) -> DataFrame:
    """Resolve the inherited license once per distinct directory rather than per file."""
    sort_key = struct(-zeroifnull("similarity"), "path", "license")
    directory_licenses = (
        scanned.where("is_license_file")
        .groupBy(col("directory").alias("ancestor"))
        .agg(min_by(_build_license_struct(lit("inherited")), sort_key).alias("finding"))
    )
    ancestors = (
        scanned.select("directory")
        .distinct()
        .withColumn("ancestor", explode(_ancestor_directories()))
    )
    nearest_license = max_by("finding", length("ancestor")).alias("inherited")
    return (
        join_aggregate(ancestors, directory_licenses, "ancestor")
        .groupBy("directory")
        .agg(nearest_license)
    )


def _build_license_struct(origin: Column) -> Column:
    return struct(
        "license",
        "similarity",
        origin.alias("origin"),
        col("path").alias("license_path"),
    )


def _parent_directory(path: Column) -> Column:
    parts = split(path, "/")
    return array_join(array_remove(F.slice(parts, 1, array_size(parts) - 1), ""), "/")


def _ancestor_directories() -> Column:
    """Return ``directory`` and all its ancestors, including the root (the empty string)."""
    parts = array_remove(split("directory", "/"), "")
    depths = sequence(lit(0), array_size(parts))
    return transform(depths, lambda depth: array_join(F.slice(parts, 1, depth), "/"))


def _identify_licenses(
    index: TemplateIndex, min_similarity: float, batches: Batches
) -> Batches:
    finder = _NoticeFinder(index, min_similarity)
    for chunk in iter_text_chunks(batches):
        is_license_file = chunk["is_license_file"].to_numpy(zero_copy_only=False)
        licenses = [
            UNIDENTIFIED if is_license else None for is_license in is_license_file
        ]
        similarities = [None] * len(chunk)
        other_licenses = [[]] * len(chunk)
        for row in np.flatnonzero(finder.are_cued(chunk["text"])):
            if matches := finder.ranked(
                chunk["text"][row].as_py(), is_license_file[row]
            ):
                licenses[row], similarities[row], *_ = matches[0]
                other_licenses[row] = sorted(
                    {m.license for m in matches} - {licenses[row], ALL_RIGHTS_RESERVED}
                )
        yield (
            chunk.drop_columns("text")
            .append_column("license", pa.array(licenses, pa.string()))
            .append_column("similarity", pa.array(similarities, pa.float64()))
            .append_column(
                "other_licenses", pa.array(other_licenses, pa.list_(pa.string()))
            )
        )


class _NoticeFinder:
    """Finds license notices in one task's texts, caching lookups because passages often repeat."""

    def __init__(self, index: TemplateIndex, min_similarity: float):
        self._index = index
        self._min_similarity = min_similarity
        self._cues = frozenset(index.cues(min_similarity))
        self._nearest = lru_cache(_PASSAGE_CACHE_SIZE)(index.nearest)

    def are_cued(self, texts: pa.Array) -> np.ndarray:
        """Return a mask of texts whose keywords indicate a possible notice or declaration."""
        keywords = (
            re.escape(keyword).replace("license", "licen[cs]e")
            for keyword in sorted(self._cues)
        )
        keyword_patterns = (
            f"{word}(?:[^a-z]|$)" if word[-1].isalpha() else word for word in keywords
        )
        pattern = "|".join(["licen[cs]e", *keyword_patterns])
        has_keyword = pc.match_substring_regex(texts, pattern, ignore_case=True)
        return has_keyword.fill_null(False).to_numpy(zero_copy_only=False)

    def ranked(self, text: str, is_license_file: bool) -> list[_LicenseMatch]:
        """Return the non-overlapping notices, with the primary license first."""
        matches = [
            *self._named(text),
            *_find_unidentified_notices(_NEGATION_PATTERN, text),
        ]
        candidates = [
            *self.similar(text),
            *_find_unidentified_notices(_DECLARATION_PATTERN, text),
        ]
        is_covered = np.zeros(len(text), bool)
        for match in matches:
            is_covered[match.start : match.end] = True
        for match in sorted(candidates, key=_match_sort_key):
            if not is_covered[match.start : match.end].any():
                is_covered[match.start : match.end] = True
                matches.append(match)
        if not is_license_file:
            return sorted(matches, key=_match_sort_key)

        grants = [
            match
            for match in matches
            if match.license not in (ALL_RIGHTS_RESERVED, UNIDENTIFIED)
        ]
        if grants:
            return sorted(grants, key=lambda match: match.start)
        # Unknown licenses often say "all rights reserved" before granting some rights, so require
        # the whole file to match a template.
        similarity, name = self._index.nearest(text)
        return [_LicenseMatch(name, similarity, 0, len(text))] * (
            similarity >= self._min_similarity
        )

    def similar(self, text: str) -> Iterator[_LicenseMatch]:
        """Yield a match for each passage whose similarity to a template meets the threshold."""
        if self._index.ceiling(text) < self._min_similarity:
            return
        is_keyword_start = np.zeros(len(text), bool)
        for word in _WORD_PATTERN.finditer(text):
            is_keyword_start[word.start()] = _normalize_text(word[0]) in self._cues
        for start, end in _find_passage_spans(
            text, _MAX_PASSAGE_TO_TEMPLATE_RATIO * self._index.most_words
        ):
            if is_keyword_start[start:end].any():
                is_cacheable = end - start < _MAX_CACHED_PASSAGE_LENGTH
                find_nearest = self._nearest if is_cacheable else self._index.nearest
                similarity, name = find_nearest(text[start:end])
                if similarity >= self._min_similarity:
                    yield _LicenseMatch(name, similarity, start, end)

    def _named(self, text: str) -> Iterator[_LicenseMatch]:
        for expression in _SPDX_EXPRESSION_PATTERN.finditer(text):
            for spdx_id in filter(None, _SPDX_ID_PATTERN.findall(expression[1])):
                key = (
                    spdx_id.lower()
                    .rstrip(".")
                    .removesuffix("-only")
                    .removesuffix("-or-later")
                )
                name = self._index.names.get(key)
                yield _LicenseMatch(
                    name or UNIDENTIFIED, name and 1.0, *expression.span()
                )


def _find_unidentified_notices(
    pattern: re.Pattern, text: str
) -> Iterator[_LicenseMatch]:
    return (
        _LicenseMatch(UNIDENTIFIED, None, *match.span())
        for match in pattern.finditer(text)
    )


def _match_sort_key(match: _LicenseMatch) -> tuple[bool, float, int]:
    return match.license == ALL_RIGHTS_RESERVED, -(match.similarity or 0), match.start


def _find_passage_spans(text: str, max_words: int) -> list[tuple[int, int]]:
    """Return the spans of sentences, lines, line pairs, and paragraph runs up to ``max_words``."""
    lines = [line.span() for line in _LINE_PATTERN.finditer(text)]
    spans = {
        *lines,
        *(sentence.span() for sentence in _SENTENCE_PATTERN.finditer(text)),
    }
    spans.update((start, end) for (start, _), (_, end) in pairwise(lines))
    paragraphs = []
    for start, end in lines:
        is_adjacent = paragraphs and paragraphs[-1][1] + 1 == start
        paragraphs.append((paragraphs.pop()[0] if is_adjacent else start, end))
    word_offsets = lengths_to_offsets(
        [len(_WORD_PATTERN.findall(text, *span)) for span in paragraphs]
    )
    for first, (start, _) in enumerate(paragraphs):
        stop = (
            np.searchsorted(word_offsets, word_offsets[first] + max_words, "right") - 1
        )
        spans.update((start, end) for _, end in paragraphs[first:stop])
    return sorted(spans)


def _normalize_text(text: str) -> str:
    return text.lower().replace("licence", "license")


def _count_terms(text: str) -> Counter:
    words = _WORD_PATTERN.findall(_normalize_text(text))
    return Counter([*words, *map(" ".join, pairwise(words))])
