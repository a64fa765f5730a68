"""Byte-level BPE through a sentencepiece model built from a rank file."""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType
from sentencepiece import sentencepiece_model_pb2 as model_pb2

#: Splits a text into the pieces that are encoded separately.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
#: Distinct words whose ids a task remembers; each takes about 200 bytes.
CACHE_WORDS = 200_000
TEXTS_AT_ONCE = 256
CHARACTERS = {b: 0x100 + b for b in range(256)}


def read_vocabulary(path: str) -> list[bytes]:
    """The tokens of a rank file (base64 token and rank per line), by rank."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    if sorted(ranks) != list(range(len(ranks))):
        raise ValueError(f"the ranks in {path} are not 0 to {len(ranks) - 1}")
    return [ranks[i] for i in range(len(ranks))]


def as_characters(data: bytes) -> str:
    """Each byte as one character that no normalisation touches."""
    return data.decode("latin-1").translate(CHARACTERS)


def sentencepiece_model(vocabulary: list[bytes]) -> bytes:
    """A serialised BPE model: a merge's score is its negative rank, so the lowest rank goes first."""
    model = model_pb2.ModelProto()
    for rank, token in enumerate(vocabulary):
        model.pieces.add(piece=as_characters(token), score=-rank)
    model.pieces.add(piece="<unk>", score=0, type=model_pb2.ModelProto.SentencePiece.UNKNOWN)
    trainer, normalizer = model.trainer_spec, model.normalizer_spec
    trainer.model_type = model_pb2.TrainerSpec.BPE
    trainer.vocab_size = len(model.pieces)
    trainer.unk_id, trainer.bos_id, trainer.eos_id, trainer.pad_id = len(vocabulary), -1, -1, -1
    normalizer.name = "identity"
    normalizer.add_dummy_prefix = normalizer.remove_extra_whitespaces = normalizer.escape_whitespaces = False
    return model.SerializeToString()


class Encoder:
    """Encodes texts; ids are kept as little-endian 32-bit integers.

    A space between two other characters always begins a piece, so the words after such
    spaces are encoded once each and remembered.  A text with other runs of white space is
    split as a whole.
    """

    def __init__(self, vocabulary: list[bytes], model: bytes):
        self.split = regex.compile(SPLIT_PATTERN)
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        # A piece that is a token itself gets its id, whether or not merges lead to it.
        self.whole = {token: np.int32(rank).tobytes() for rank, token in enumerate(vocabulary)}
        self.words: dict[str, bytes | None] = {}

    def encoded(self, texts: list[str]) -> list[bytes]:
        """The ids of texts, each split by itself."""
        pieces = [self.split.findall(text) for text in texts]
        new = list(set().union(*pieces))
        data = [piece.encode() for piece in new]
        known = dict(zip(new, map(self.whole.get, data)))
        merged = [i for i, d in enumerate(data) if d not in self.whole]
        found = self.processor.encode([as_characters(data[i]) for i in merged], num_threads=1)
        known.update((new[i], array("i", ids).tobytes()) for i, ids in zip(merged, found))
        return [b"".join(map(known.__getitem__, own)) for own in pieces]

    def __call__(self, texts: list[str]) -> list[np.ndarray]:
        words = [text.split(" ") for text in texts]
        if len(self.words) > CACHE_WORDS:
            self.words.clear()
        new = list(set().union(*words).difference(self.words))
        inner = [w for w in new if w and not w[0].isspace() and not w[-1].isspace()]
        self.words.update(dict.fromkeys(new))
        self.words.update(zip(inner, self.encoded([" " + w for w in inner])))
        result = [list(map(self.words.__getitem__, own[1:])) for own in words]
        by_word = [i for i, own in enumerate(words) if None not in result[i] and self.words[own[0]] is not None]
        for i, first in zip(by_word, self.encoded([words[i][0] for i in by_word])):
            result[i].insert(0, first)
        rest = sorted(set(range(len(texts))).difference(by_word))
        for i, ids in zip(rest, self.encoded([texts[i] for i in rest])):
            result[i] = [ids]
        return [np.frombuffer(b"".join(own), np.int32) for own in result]


def encode(docs: DataFrame, vocabulary: list[bytes], decoded: str | None = None) -> DataFrame:
    """Add or replace ``ids``: the token ids of every text, an array of integers.

    The text is split by ``SPLIT_PATTERN`` and each piece merged by itself, lowest rank
    first; there are no special tokens.  Null and empty texts have no ids; repeated rows
    get equal results.

    With ``decoded``, a column of that name holds the bytes that the ids stand for.  The process that
    encodes also decodes, while :func:`decoder` takes a second Python process for each task.
    """
    added = [StructField("ids", ArrayType(IntegerType())), *([StructField(decoded, BinaryType())] if decoded else [])]
    docs = docs.select(*(c for c in docs.columns if c.lower() not in {f.name.lower() for f in added}))
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, sentencepiece_model(vocabulary)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, token = Encoder(*shared.value), shared.value[0].__getitem__
        for whole in batches:
            for start in range(0, whole.num_rows, TEXTS_AT_ONCE):
                batch = whole.slice(start, TEXTS_AT_ONCE)
                ids = encoder([text or "" for text in batch["text"].to_pylist()])
                offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                values = [pa.ListArray.from_arrays(offsets, np.concatenate(ids))]
                if decoded:
                    values.append(pa.array([b"".join(map(token, own.tolist())) for own in ids], pa.binary()))
                yield pa.RecordBatch.from_arrays([*batch.columns, *values],
                                                 names=[*batch.schema.names, *(f.name for f in added)])

    return docs.mapInArrow(run, StructType([*docs.schema.fields, *added]))


def decoder(vocabulary: list[bytes], separator: bytes = b""):
    """A column function from token ids to the bytes that they stand for; null gives null."""
    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        token = vocabulary.__getitem__
        return pa.array([None if own is None else separator.join(map(token, own.values.to_numpy().tolist()))
                         for own in ids], pa.binary())

    return decode


def id_writer(vocabulary: list[bytes]):
    """A column function from token ids to decimal numbers with one space between."""
    return decoder([str(i).encode() for i in range(len(vocabulary))], b" ")
