"""Fill-in-the-middle (FIM) examples: move a span of each text to the end, delimited by sentinels.

Each document starts as a piece table with a single piece. Two seeded split points divide it into
prefix, middle and suffix, three more pieces reference the sentinels, and a *form* is a permutation
of the six. No shuffle is needed, and the output depends only on the document's id, its text and the
seed, so task retries are deterministic.

See Bavarian et al., "Efficient Training of Language Models to Fill in the Middle", 2022.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, permutations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    conv,
    lit,
    octet_length,
    sha2,
    struct,
    substring,
    substring_index,
    when,
)

from tickwright.llm import piece_table
from tickwright.llm.arrays import iter_text_chunks, unpack_binary
from tickwright.llm.corpus import select_texts
from tickwright.llm.piece_table import Piece

PLAIN, PSM, SPM = "plain", "psm", "spm"

_TEXT_BUFFER, _SENTINEL_BUFFER = range(2)
_PREFIX, _MIDDLE, _SUFFIX, _BEFORE_PREFIX, _BEFORE_MIDDLE, _BEFORE_SUFFIX = range(6)
_N_PARTS = 3
_SEGMENT_ORDERS = {
    PSM: (_BEFORE_PREFIX, _PREFIX, _BEFORE_SUFFIX, _SUFFIX, _BEFORE_MIDDLE, _MIDDLE),
    SPM: (_BEFORE_SUFFIX, _SUFFIX, _BEFORE_PREFIX, _PREFIX, _BEFORE_MIDDLE, _MIDDLE),
}
_SPLIT_FIELDS = (
    "n_units",
    "prefix_bytes",
    "middle_bytes",
    "prefix_chars",
    "middle_chars",
)


def _character_start_mask(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 != 0x80


def _word_start_mask(data: np.ndarray) -> np.ndarray:
    lower = data | 0x20
    is_letter = (lower >= ord("a")) & (lower <= ord("z"))
    return _character_start_mask(data) & ~(is_letter & np.roll(is_letter, 1))


def _line_start_mask(data: np.ndarray) -> np.ndarray:
    return np.roll(data == ord("\n"), 1)


_START_MASK_BY_UNIT = {
    "character": _character_start_mask,
    "word": _word_start_mask,
    "line": _line_start_mask,
}


@dataclass(frozen=True)
class InfillSettings:
    """FIM settings: transform ``percent`` of documents, ``spm_percent`` of those suffix-first.

    Texts are split on ``unit`` boundaries. A unit is a character, a line including its line feed,
    or a word, defined as a run of ASCII letters or any other single character.
    """

    percent: int = 90
    spm_percent: int = 20
    unit: str = "word"
    seed: int = 1
    before_prefix: str = "<P>"
    before_middle: str = "<M>"
    before_suffix: str = "<S>"

    def __post_init__(self) -> None:
        if self.unit not in _START_MASK_BY_UNIT:
            raise ValueError(
                f"The unit must be one of {', '.join(_START_MASK_BY_UNIT)}, not {self.unit}"
            )
        has_nested = any(a in b for a, b in permutations(self.sentinels, 2))
        pairs = product(self.sentinels, repeat=2)
        has_overlap = any(
            b.startswith(a[start:]) for a, b in pairs for start in range(1, len(a))
        )
        if has_nested or has_overlap:
            raise ValueError(
                "Sentinels that contain or overlap each other could not be told apart"
            )

    @property
    def sentinels(self) -> tuple[str, str, str]:
        """The sentinels that precede the prefix, middle and suffix."""
        return self.before_prefix, self.before_middle, self.before_suffix

    def buffers(self) -> tuple[Column, Column]:
        """Return the buffers referenced by the ``pieces`` column of ``fill_in_middle``."""
        return col("text"), lit("".join(self.sentinels))


def fill_in_middle(
    docs: DataFrame, settings: InfillSettings = InfillSettings()
) -> DataFrame:
    """Return doc_id, text, n_units, form, prefix_chars, middle_chars, pieces and output per row.

    A text stays plain, with null lengths, if it is not sampled, is null or empty, or contains a
    sentinel. Otherwise the split points can fall anywhere in the text; equal split points give an
    empty middle. Each input row produces one output row, so duplicates are preserved, and all null
    ids are sampled as the same id. Other columns are ignored, and empty input returns no rows.
    """
    infill_df = _with_infill_columns(select_texts(docs), settings)
    length_cols = (
        when(col("form") != PLAIN, col("cuts")[name]).alias(name)
        for name in ("prefix_chars", "middle_chars")
    )
    return infill_df.select(
        "doc_id", "text", "cuts.n_units", "form", *length_cols, "pieces", "output"
    )


def apply_fill_in_middle(
    docs: DataFrame, settings: InfillSettings = InfillSettings()
) -> DataFrame:
    """Replace ``text`` in ``docs`` with its FIM output, leaving all other columns unchanged."""
    infill_df = _with_infill_columns(
        select_texts(docs, struct("*").alias("row")), settings
    )
    updated_row = col("row").withField("text", col("output"))
    return infill_df.select(updated_row.alias("row")).select("row.*")


def restore_pieces(
    output: Column, form: Column, settings: InfillSettings = InfillSettings()
) -> Column:
    """Return the original text as pieces of the buffer ``output``, or null for an unknown form.

    Splits the output into its six pieces at the sentinels, then applies the inverse permutation.
    """
    sentinel_offsets = [
        octet_length(substring_index(output, sentinel, 1))
        for sentinel in settings.sentinels
    ]
    sentinel_lengths = [len(sentinel.encode()) for sentinel in settings.sentinels]

    def restore_order(order: tuple[int, ...]) -> list[Piece]:
        parts, pieces = order[1::2], []
        ends = (*(sentinel_offsets[part] for part in parts[1:]), octet_length(output))
        for part, end in zip(parts, ends):
            pieces += Piece(
                0, sentinel_offsets[part], end - sentinel_offsets[part]
            ).split(sentinel_lengths[part])
        return piece_table.permuted(pieces, piece_table.invert_permutation(order))[
            :_N_PARTS
        ]

    return _select_by_form(form, Piece(0, 0, octet_length(output)), restore_order)


def restore_text(
    output: Column, form: Column, settings: InfillSettings = InfillSettings()
) -> Column:
    """Reconstruct the exact original text from an output of ``fill_in_middle``."""
    return piece_table.render_text(restore_pieces(output, form, settings), output)


def _with_infill_columns(texts: DataFrame, settings: InfillSettings) -> DataFrame:
    """Add ``cuts``, ``form``, ``pieces`` and ``output``, and fill null texts with empty strings."""
    text, splits = col("text"), col("cuts")
    hash_key = concat_ws("", lit(f"{settings.seed}:"), col("doc_id").cast("string"))
    first_split_hash, second_split_hash, sample_hash, form_hash = (
        conv(substring("lots", 1 + 8 * n, 8), 16, 10).cast("bigint") for n in range(4)
    )
    is_plain = (text == "") | (sample_hash % 100 >= settings.percent)
    for sentinel in settings.sentinels:
        is_plain |= text.contains(sentinel)
    form = (
        when(is_plain, PLAIN)
        .when(form_hash % 100 < settings.spm_percent, SPM)
        .otherwise(PSM)
    )

    text_piece = Piece(_TEXT_BUFFER, 0, octet_length(text))
    prefix, rest = text_piece.split(splits.prefix_bytes)
    lengths = [len(sentinel.encode()) for sentinel in settings.sentinels]
    sentinel_pieces = (
        Piece(_SENTINEL_BUFFER, *span)
        for span in zip(accumulate(lengths, initial=0), lengths)
    )
    segments = [prefix, *rest.split(splits.middle_bytes), *sentinel_pieces]
    pieces = _select_by_form(
        col("form"), text_piece, partial(piece_table.permuted, segments)
    )
    return (
        texts.withColumns(
            {"text": coalesce(text, lit("")), "lots": sha2(hash_key, 256)}
        )
        .withColumns(
            {
                "cuts": _compute_splits(
                    text, first_split_hash, second_split_hash, settings.unit
                ),
                "form": form,
            }
        )
        .withColumn("pieces", pieces)
        .withColumn(
            "output", piece_table.render_text(col("pieces"), *settings.buffers())
        )
    )


def _select_by_form(
    form: Column, plain_piece: Piece, build_pieces: Callable[[tuple], list[Piece]]
) -> Column:
    case_expr = when(form == PLAIN, piece_table.pieces_to_column([plain_piece]))
    for name, order in _SEGMENT_ORDERS.items():
        case_expr = case_expr.when(
            form == name, piece_table.pieces_to_column(build_pieces(order))
        )
    return case_expr


def _compute_splits(
    text: Column, first_hash: Column, second_hash: Column, unit: str
) -> Column:
    """Return a ``_SPLIT_FIELDS`` struct, with each split after ``hash % (n_units + 1)`` units."""
    start_mask_fn = _START_MASK_BY_UNIT[unit]

    def compute_batch_splits(
        texts: pa.Array, first_hashes: pa.Array, second_hashes: pa.Array
    ) -> pa.Array:
        batch = pa.record_batch(
            {"text": texts, "first": first_hashes, "second": second_hashes}
        )
        return pa.concat_arrays(
            [
                _compute_chunk_splits(chunk, start_mask_fn)
                for chunk in iter_text_chunks([batch])
            ]
        )

    schema = ", ".join(f"{name} bigint" for name in _SPLIT_FIELDS)
    return arrow_udf(compute_batch_splits, schema)(text, first_hash, second_hash)


def _compute_chunk_splits(
    chunk: pa.RecordBatch, start_mask_fn: Callable[[np.ndarray], np.ndarray]
) -> pa.Array:
    data, offsets = unpack_binary(chunk["text"], np.uint8)
    is_boundary = np.append(start_mask_fn(data), True)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    unit_offsets = np.searchsorted(boundaries, offsets)
    n_units = np.diff(unit_offsets)

    split_points = np.sort(
        [chunk[name].to_numpy() % (n_units + 1) for name in ("first", "second")], 0
    )
    byte_offsets = np.vstack(
        [offsets[:-1], boundaries[unit_offsets[:-1] + split_points]]
    )
    char_offsets = byte_offsets - np.searchsorted(
        np.flatnonzero(~_character_start_mask(data)), byte_offsets
    )
    lengths = (*np.diff(byte_offsets, axis=0), *np.diff(char_offsets, axis=0))
    return pa.StructArray.from_arrays([n_units, *lengths], _SPLIT_FIELDS)
