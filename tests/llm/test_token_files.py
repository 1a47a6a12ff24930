import io
import os
import random
import struct
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from fieldtally.llm.seekable import DamagedFile, FrameReader, FrameWriter
from fieldtally.llm.token_files import read_token_files, write_token_files
from fieldtally.llm.tokenizing import TokenEncoder
from tests.llm.corpus import documents, make_edge_case_rows, make_prose
from tests.support import to_multiset


def tokenizer_path(filename="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def reference_token_ids(texts, filename="word_bpe_49k.json", end_id=2):
    tokenizer = Tokenizer.from_file(tokenizer_path(filename))
    return [
        (*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id)
        for text in texts
    ]


def ids_of(row):
    return tuple(np.frombuffer(row.token_ids, "<u4").tolist())


@pytest.fixture(scope="module")
def encoder(spark):
    return TokenEncoder(spark, tokenizer_path(), end_id=2, by_word=True)


def test_documents_round_trip_in_doc_id_order(spark, encoder, tmp_path):
    rows = [
        *((n * 7919 % 200, make_prose(n, n)) for n in range(200)),
        *make_edge_case_rows(),
    ]
    manifest = write_token_files(
        documents(spark, rows), str(tmp_path), encoder, shard_tokens=2000
    ).collect()
    stored_rows = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    expected = zip(
        (row[0] for row in rows), reference_token_ids(row[1] for row in rows)
    )
    assert to_multiset((row.doc_id, ids_of(row)) for row in stored_rows) == to_multiset(
        expected
    )
    assert [row.doc_id for row in stored_rows] == [
        None,
        None,
        *sorted(row[0] for row in rows if row[0] is not None),
    ]
    assert [row.start for row in stored_rows] == np.cumsum(
        [0, *(row.n_tokens for row in stored_rows[:-1])]
    ).tolist()

    concatenated_shards = b"".join(
        (tmp_path / shard.file_path).read_bytes() for shard in sorted(manifest)
    )
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(concatenated_shards, read_across_frames=True)
        .read()
    )
    assert len(manifest) > 20
    assert tuple(np.frombuffer(decompressed, "<u2").tolist()) == sum(
        map(ids_of, stored_rows), ()
    )


@pytest.mark.parametrize("doc_id", [None, 7])
def test_skewed_doc_id_is_split_across_write_tasks(
    spark, encoder, tmp_path, monkeypatch, doc_id
):
    monkeypatch.setattr("fieldtally.llm.token_files.tasks_for", lambda docs: 4)
    docs = documents(spark, [(doc_id, make_prose(n, 10)) for n in range(200)])
    shard_sizes = [
        shard.n_documents
        for shard in write_token_files(docs, str(tmp_path), encoder).collect()
    ]
    assert sum(shard_sizes) == 200 and max(shard_sizes) < 100
    assert read_token_files(spark, str(tmp_path), doc_ids=[7]).count() == (
        200 if doc_id else 0
    )


def test_doc_id_lookup_reads_only_matching_frames(spark, encoder, tmp_path):
    manifest = write_token_files(
        documents(spark, [(n, make_prose(n)) for n in range(400)]),
        str(tmp_path),
        encoder,
    )
    first_shard, *_, last_shard = (
        Path(tmp_path, shard.file_path) for shard in sorted(manifest.collect())
    )
    # Deliberately corrupt the first document and empty the last shard.
    first_shard.write_bytes(
        first_shard.read_bytes()[:30] + b"damage" + first_shard.read_bytes()[36:]
    )
    last_shard.write_bytes(b"")
    (row,) = read_token_files(spark, str(tmp_path), doc_ids={1, 5000}).collect()
    assert (row.doc_id, row.start, ids_of(row)) == (
        1,
        len(reference_token_ids([make_prose(0)])[0]),
        reference_token_ids([make_prose(1)])[0],
    )
    with pytest.raises(PythonException, match="DamagedFile"):
        read_token_files(spark, str(tmp_path), doc_ids=[0]).collect()


def test_rerun_overwrites_table_even_with_empty_input(spark, tmp_path):
    uint32_encoder = TokenEncoder(
        spark, tokenizer_path("byte_bpe_50k.json"), end_id=70_000
    )
    write_token_files(
        documents(spark, [(1, " two  words\n")]), str(tmp_path), uint32_encoder
    )
    stored_rows = read_token_files(spark, str(tmp_path)).collect()
    assert list(map(ids_of, stored_rows)) == reference_token_ids(
        [" two  words\n"], "byte_bpe_50k.json", 70_000
    )
    write_token_files(documents(spark, []), str(tmp_path), uint32_encoder)
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_by_word_encoding_matches_reference_tokenizer(encoder):
    rng = random.Random(0)
    fragments = [
        *" \t\n\x0b\x0c\r\x1c\x85  ́ͅΣİeA'st1.😀\x00",
        "<|endoftext|>",
        "'ll",
        "ᄀ",
        "ᅡ",
    ]
    texts = ["".join(rng.choices(fragments, k=n % 30)) for n in range(3000)]
    texts += [
        f"{char} A{char}, {char}b. {char}{char}!?" for char in map(chr, range(0x1000))
    ]
    assert [
        tuple(np.frombuffer(token_ids, "<u2").tolist())
        for token_ids in encoder.encode(pa.array(texts))
    ] == reference_token_ids(texts)


def test_by_word_encoding_rejects_whitespace_preserving_tokenizer(spark):
    with pytest.raises(ValueError, match="white space"):
        TokenEncoder(spark, tokenizer_path("byte_bpe_50k.json"), end_id=2, by_word=True)


def test_tokenizer_is_loaded_only_on_executors(spark, tmp_path, monkeypatch):
    monkeypatch.delattr("fieldtally.llm.tokenizing.Tokenizer")
    encoder = TokenEncoder(spark, tokenizer_path(), end_id=2, by_word=True)
    write_token_files(documents(spark, [(1, make_prose(1))]), str(tmp_path), encoder)
    assert list(
        map(ids_of, read_token_files(spark, str(tmp_path)).collect())
    ) == reference_token_ids([make_prose(1)])


def test_bit_flips_and_truncation_never_silently_corrupt_frames():
    payloads = [b"first" * 20, b"", b"third"]
    stream = io.BytesIO()
    writer = FrameWriter(stream)
    for payload in payloads:
        writer.add(payload)
    writer.finish(b"note")
    original = stream.getvalue()
    assert struct.unpack("<IBI", original[-9:]) == (4, 0x80, 0x8F92EAB1)

    def read_frames(data):
        reader = FrameReader(io.BytesIO(data))
        return [*reader.frames(range(3)), reader.note]

    assert read_frames(original) == [*payloads, b"note"]
    for position in range(len(original)):
        for corrupted in (
            original[:position],
            original[:position]
            + bytes([original[position] ^ 4])
            + original[position + 1 :],
        ):
            try:
                assert read_frames(corrupted) == read_frames(original)
            except DamagedFile:
                pass
