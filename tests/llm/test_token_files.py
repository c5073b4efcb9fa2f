"""Test lossless round trips of Elias-Fano sequences and token files."""

import io
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    with_conflicting_columns,
    documents,
    generate_random_text,
)
from tests.support import collect_records
from tickwright.llm import token_files
from tickwright.llm.elias_fano import EliasFano
from tickwright.llm.queries import (
    VOCABULARY_FILE,
    token_file_index,
    write_and_index_tokens,
)
from tickwright.llm.tokenizing import TextEncoder, Tokenization, read_tokenizer

CHARACTER_STRATEGY = st.characters(codec="utf-8") | st.sampled_from(" \n\t'sΣ́.1")


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_str(read_tokenizer(VOCABULARY_FILE))


@pytest.fixture(scope="module")
def word_encoder():
    return TextEncoder(Tokenization(read_tokenizer(VOCABULARY_FILE), 1, by_word=True))


def reference_token_ids(tokenizer, text, eos_id=1):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_id]


@pytest.mark.parametrize("length", [0, 1, 255, 256, 257, 3000])
@pytest.mark.parametrize("universe", [1, 100, 10**7, 2**64])
def test_elias_fano_round_trips_arbitrary_ranges(length, universe):
    rng = random.Random(length)
    values = sorted(rng.randrange(universe) for _ in range(length))
    encoded = EliasFano.read(
        io.BytesIO(EliasFano.encode(np.array(values, np.uint64)).to_bytes())
    )
    ranges = [sorted(rng.choices(range(length + 1), k=2)) for _ in range(50)]
    for start, stop in [(0, length), *ranges]:
        assert encoded.values(start, stop).tolist() == values[start:stop]


def test_encoded_boundary_size_is_near_optimal():
    boundaries = np.cumsum(np.random.default_rng(0).integers(1, 2000, 100_000))
    bits_per_value = 8 * len(EliasFano.encode(boundaries).to_bytes()) / len(boundaries)
    assert bits_per_value < np.log2(1000) + 2.2


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.text(CHARACTER_STRATEGY), min_size=1))
def test_per_word_encoding_matches_full_text_encoding(tokenizer, word_encoder, texts):
    ids, lengths = word_encoder.encode(pa.array(texts))
    expected = [reference_token_ids(tokenizer, text) for text in texts]
    assert (ids.tolist(), lengths.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )


def test_token_files_contain_all_documents_in_id_order(
    spark, corpus, corpus_dir, tokenizer
):
    offset = 0
    for doc, row in zip(
        corpus,
        collect_records(token_file_index(spark, corpus_dir), "start"),
        strict=True,
    ):
        ids = np.array(reference_token_ids(tokenizer, doc["text"]), "<u4")
        assert list(row.values()) == [doc["doc_id"], offset, len(ids), zlib.crc32(ids)]
        offset += len(ids)


def test_handles_edge_case_doc_ids_32_bit_tokens_many_shards_and_orphaned_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(token_files, "_ENCODE_BYTES", 100)
    monkeypatch.setattr(token_files, "_READ_TOKENS", 50)
    tokenizer_json = read_tokenizer("byte_bpe_50k.json")
    rng = random.Random(3)
    rows = [
        (None, "a"),
        (None, "b"),
        (-(2**63), "c"),
        (7, "x"),
        (7, "x"),
        (7, "y<|endoftext|>"),
    ]
    rows += [
        *enumerate(EDGE_CASE_TEXTS, 10),
        *((n, generate_random_text(rng, 20)) for n in range(100, 200)),
    ]
    rows += [(2**63 - 1, "greatest")]
    docs = documents(
        spark, [{"doc_id": n, "text": t} for n, t in rng.sample(rows, len(rows))]
    )
    output_dir = tmp_path / "a folder"
    tokenization = Tokenization(tokenizer_json, 70_000)
    token_files.write_token_files(
        with_conflicting_columns(docs), str(output_dir), tokenization, shard_tokens=200
    )
    assert len(list(output_dir.glob("*.ids"))) > 20
    # Simulate a partial file left by a failed task.
    (output_dir / "tokens-00000000-000000-lost.ids").write_bytes(b"\xff" * 9)

    actual = collect_records(
        token_files.read_token_files(spark, str(output_dir)), "start"
    )
    tokenizer = Tokenizer.from_str(tokenizer_json)
    assert [
        (row["doc_id"], np.frombuffer(row["ids"], "<u4").tolist()) for row in actual
    ] == [
        (doc_id, reference_token_ids(tokenizer, text, 70_000)) for doc_id, text in rows
    ]
    with pytest.raises(FileExistsError):
        token_files.write_token_files(docs, str(output_dir), tokenization)


def test_empty_input_produces_no_shards(spark):
    assert write_and_index_tokens(documents(spark, [])).count() == 0
