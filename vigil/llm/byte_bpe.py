"""Byte-level BPE encoding and decoding with a sentencepiece model made from a rank file.

A rank file lists every token's bytes with its rank, which is also its id.  The model is
written directly from it: each byte becomes one printable character, each token one piece
scored by its negative rank, and text is taken as it is (identity normalisation), so the
best-scored merge is always the lowest-ranked one.  A text is cut by the split pattern,
each part is encoded on its own, and decoding maps the ids back to their bytes.

Defined results for odd input: a NULL or empty text has no tokens and decodes to nothing;
texts of any length are encoded whole; repeated rows get equal ids; an empty table gives
an empty result.  Result columns replace input columns of the same name.
"""

from __future__ import annotations

import base64
import hashlib
import os
import struct
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import sentencepiece_model_pb2

from vigil.llm.inputs import map_batches, read_corpus_table

#: Split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"
#: Memory for encoded parts, about, before a worker forgets them and starts afresh.
CACHED_BYTES = 32_000_000
#: Memory that a remembered part takes beside its characters and ids.
PART_BYTES = 200
TEXTS_AT_ONCE = 100


def byte_characters() -> list[str]:
    """A printable, non-blank character for each of the 256 bytes."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


def read_ranks(lines: bytes) -> list[bytes]:
    """The tokens of a rank file in the order of their ids."""
    ranked = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines.splitlines())}
    return [ranked[i] for i in range(len(ranked))]


def serialize_model(tokens: list[bytes]) -> bytes:
    """A sentencepiece BPE model whose piece ids are the ranks; the unknown piece that it must have comes last."""
    model = sentencepiece_model_pb2.ModelProto()
    piece = model.SentencePiece
    characters = dict(enumerate(byte_characters()))
    for rank, token in enumerate(tokens):
        model.pieces.add(piece=token.decode("latin-1").translate(characters), score=-float(rank), type=piece.NORMAL)
    model.pieces.add(piece="<unk>", score=0.0, type=piece.UNKNOWN)
    model.trainer_spec.unk_id = len(tokens)
    model.trainer_spec.model_type = model.trainer_spec.BPE
    model.trainer_spec.vocab_size = len(model.pieces)
    model.normalizer_spec.name = "identity"
    for option in ("add_dummy_prefix", "remove_extra_whitespaces", "escape_whitespaces"):
        setattr(model.normalizer_spec, option, False)
    return model.SerializeToString()


class ByteBpe:
    """Encodes texts to ids, held as little-endian unsigned 32-bit integers, and back."""

    def __init__(self, lines: bytes):
        self.tokens = read_ranks(lines)
        self.whole = {token: i for i, token in enumerate(self.tokens)}
        self.model = sentencepiece.SentencePieceProcessor(model_proto=serialize_model(self.tokens))
        self.characters = dict(enumerate(byte_characters()))
        self.split = regex.compile(PATTERN).findall
        self.known: dict[str, bytes] = {}
        self.known_bytes = 0

    def forget(self) -> None:
        self.known.clear()
        self.known_bytes = 0

    def _learn(self, parts: set[str]) -> None:
        """Encode new parts; one that is a token itself needs no merges."""
        merged = []
        for part in parts:
            rank = self.whole.get(part.encode())
            if rank is None:
                merged.append(part)
            else:
                self.known[part] = rank.to_bytes(4, "little")
        mapped = [part.encode().decode("latin-1").translate(self.characters) for part in merged]
        for part, pieces in zip(merged, self.model.encode(mapped, num_threads=1) if mapped else [], strict=True):
            self.known[part] = struct.pack(f"<{len(pieces)}I", *pieces)
        self.known_bytes += sum(PART_BYTES + len(part) + len(self.known[part]) for part in parts)

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """The ids of each text, in order.  New parts of some texts at a time go to the model together."""
        texts = iter(texts)
        while cut := [self.split(text) for text in islice(texts, TEXTS_AT_ONCE)]:
            if self.known_bytes > CACHED_BYTES:
                self.forget()
            self._learn({part for parts in cut for part in parts if part not in self.known})
            yield from (b"".join(map(self.known.__getitem__, parts)) for parts in cut)

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def _codec(lines: bytes) -> ByteBpe:
    return ByteBpe(lines)


def _rank_lines(rank_file: str) -> bytes:
    with open(rank_file, "rb") as file:
        return file.read()


def _mapped(rows: DataFrame, rank_file: str, schema: str, convert) -> DataFrame:
    """``rows`` with the columns that ``convert(codec, batch)`` returns; the rank file goes to workers as a broadcast."""
    shared = rows.sparkSession.sparkContext.broadcast(_rank_lines(rank_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for batch in batches:
            yield convert(codec, batch)
        codec.forget()  # the worker may wait for its next task for long

    return map_batches(rows, run, schema)


def _schema_with(rows: DataFrame, **added: str) -> str:
    kept = [f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in rows.schema if f.name not in added]
    return ", ".join(kept + [f"{name} {kind}" for name, kind in added.items()])


def _batch_with(batch: pa.RecordBatch, **added: pa.Array) -> pa.RecordBatch:
    kept = {name: batch.column(i) for i, name in enumerate(batch.schema.names) if name not in added}
    return pa.RecordBatch.from_pydict(kept | added)


def _texts(batch: pa.RecordBatch) -> Iterator[str]:
    return (value.as_py() or "" for value in batch.column("text"))


def _id_lists(encoded: list[bytes]) -> pa.Array:
    ends = np.cumsum([0, *(len(x) // 4 for x in encoded)], dtype="int32")
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(encoded), "<u4").astype("int32")))


def encode_documents(documents: DataFrame, rank_file: str) -> DataFrame:
    """``documents`` with the ids of each whole ``text`` in ``token_ids``."""
    def convert(codec: ByteBpe, batch: pa.RecordBatch) -> pa.RecordBatch:
        return _batch_with(batch, token_ids=_id_lists(list(codec.encode(_texts(batch)))))

    return _mapped(documents, rank_file, _schema_with(documents, token_ids="array<int>"), convert)


def encode_and_compare(documents: DataFrame, rank_file: str) -> DataFrame:
    """``documents`` with ``token_ids``, their number ``n_tokens``, and whether they decode to the very same text.

    Both ways run in one Python worker, so a task needs no second one.
    """
    def convert(codec: ByteBpe, batch: pa.RecordBatch) -> pa.RecordBatch:
        encoded = list(codec.encode(_texts(batch)))
        exact = [codec.decode(ids) == text.encode() for ids, text in zip(encoded, _texts(batch), strict=True)]
        sizes = pa.array([len(ids) // 4 for ids in encoded], pa.int32())
        return _batch_with(batch, token_ids=_id_lists(encoded), n_tokens=sizes, decodes_exactly=pa.array(exact, pa.bool_()))

    schema = _schema_with(documents, token_ids="array<int>", n_tokens="int", decodes_exactly="boolean")
    return _mapped(documents, rank_file, schema, convert)


def decode_documents(encoded: DataFrame, rank_file: str) -> DataFrame:
    """``encoded`` with the bytes of each row's ``token_ids`` in ``decoded``; NULL ids decode to nothing."""
    def convert(codec: ByteBpe, batch: pa.RecordBatch) -> pa.RecordBatch:
        lists = batch.column("token_ids").fill_null([])
        ids, ends = lists.values.to_numpy(zero_copy_only=False).astype("<u4"), lists.offsets.to_pylist()
        rows = (ids[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:], strict=True))
        return _batch_with(batch, decoded=pa.array([codec.decode(ids) for ids in rows], pa.binary()))

    return _mapped(encoded, rank_file, _schema_with(encoded, decoded="binary"), convert)


def round_trip_digests(documents: DataFrame, rank_file: str) -> DataFrame:
    """Encode and decode each whole text: ``doc_id``, its number of tokens and the SHA-256 of ids and decoded bytes."""
    def convert(codec: ByteBpe, batch: pa.RecordBatch) -> pa.RecordBatch:
        encoded = list(codec.encode(_texts(batch)))
        return pa.RecordBatch.from_pydict({
            "doc_id": batch.column("doc_id"),
            "n_tokens": pa.array([len(ids) // 4 for ids in encoded], pa.int64()),
            "ids_sha256": [hashlib.sha256(ids).hexdigest() for ids in encoded],
            "decoded_sha256": [hashlib.sha256(codec.decode(ids)).hexdigest() for ids in encoded],
        })

    schema = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    return _mapped(documents.select("doc_id", "text"), rank_file, schema, convert)


def document_token_digests(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Round trip of every row of ``documents`` by the rank file in ``tokenizer_dir`` (default: ``TOKENIZER_DIR``)."""
    rank_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    return round_trip_digests(read_corpus_table(spark, root, "documents"), rank_file)
