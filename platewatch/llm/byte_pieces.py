"""Byte-level BPE encoding and decoding through a sentencepiece model.

A rank file (base64 token, rank per line) is turned into a sentencepiece BPE
model without any training: every byte becomes one printable character, every
token a piece scored by its negative rank, and normalisation is the identity.
Sentencepiece then merges the best-scored pair first, leftmost on ties, which
is the order in which a byte-level BPE merges its lowest rank.  Texts are cut by
a split pattern first and each match is encoded on its own; decoding maps ids
back to their bytes.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame

from platewatch.llm.batches import map_texts

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Space-delimited chunks whose ids a worker remembers, as the memory that they take; later new ones are encoded each time.
REMEMBERED_BYTES = 64 * 2 ** 20
# What a chunk takes beside its letters and ids.
CHUNK_BYTES = 200
# New chunks encoded together, and characters of text handled together.
CHUNKS_AT_ONCE = 20_000
CHARS_AT_ONCE = 1_000_000

LOOSE_SPACE = re.compile(r" (?:\s|$)|\x00")
BEFORE_WORD = re.compile(r"(?= \S)")


def byte_characters() -> list[str]:
    """One character per byte: printable Latin-1 bytes stand for themselves, the rest follow from U+0100."""
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(byte if byte in own else next(others)) for byte in range(256)]


def read_ranks(rank_file: str) -> list[bytes]:
    """Tokens of a rank file in rank order; ranks must run from 0 without gaps."""
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    tokens = sorted(ranks, key=ranks.get)
    if [ranks[token] for token in tokens] != list(range(len(tokens))):
        raise ValueError(f"{rank_file}: ranks do not run from 0 without gaps")
    return tokens


def serialise_model(tokens: list[bytes]) -> bytes:
    """The sentencepiece model whose piece ids are the ranks of ``tokens``."""
    from sentencepiece import sentencepiece_model_pb2 as proto

    chars = byte_characters()
    model = proto.ModelProto()
    for rank, token in enumerate(tokens):
        model.pieces.add(piece="".join(chars[b] for b in token), score=-rank,
                         type=proto.ModelProto.SentencePiece.NORMAL)
    model.pieces.add(piece="<unk>", score=0, type=proto.ModelProto.SentencePiece.UNKNOWN)
    model.trainer_spec.model_type = proto.TrainerSpec.BPE
    model.trainer_spec.vocab_size = len(model.pieces)
    model.trainer_spec.unk_id = len(tokens)
    model.trainer_spec.bos_id = model.trainer_spec.eos_id = model.trainer_spec.pad_id = -1
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = False
    model.normalizer_spec.remove_extra_whitespaces = False
    model.normalizer_spec.escape_whitespaces = False
    return model.SerializeToString()


class ByteCodec:
    """Encodes texts to ranks and decodes ranks to bytes."""

    def __init__(self, tokens: list[bytes], model: bytes, pattern: str = SPLIT_PATTERN) -> None:
        self.tokens = tokens
        self._model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self._split = regex.compile(pattern)
        self._to_chars = dict(enumerate(byte_characters()))
        self._known: dict[str, bytes] = {}
        self._free = REMEMBERED_BYTES
        # A match that is itself a token is that token, even where no merges lead to it.
        pieces = [self._as_piece(token) for token in tokens]
        self._whole = {piece: [rank] for rank, (piece, ids) in enumerate(
            zip(pieces, self._model.encode(pieces, num_threads=1), strict=True)) if ids != [rank]}

    def _as_piece(self, data: bytes) -> str:
        return data.decode("latin-1").translate(self._to_chars)

    def _encode_chunks(self, chunks: list[str]) -> dict[str, bytes]:
        """The ids of each chunk as 32-bit numbers."""
        matches = [[chunk] if chunk[1:].isalpha() and chunk[0] == " " else self._split.findall(chunk)
                   for chunk in chunks]
        pieces = [self._as_piece(match.encode()) for found in matches for match in found]
        ids = self._model.encode(pieces, num_threads=1)
        if self._whole:
            ids = [self._whole.get(piece, own) for piece, own in zip(pieces, ids, strict=True)]
        data = np.fromiter(chain.from_iterable(ids), np.int32).tobytes()
        ends = np.cumsum([0, *map(len, ids)])[np.cumsum([0, *map(len, matches)])] * 4
        return {chunk: data[start:end] for chunk, start, end in zip(chunks, ends[:-1].tolist(), ends[1:].tolist(), strict=True)}

    def _remember(self, ids: dict[str, bytes]) -> None:
        for chunk, own in ids.items():
            self._free -= CHUNK_BYTES + len(chunk) + len(own)
            if self._free < 0:
                break
            self._known[chunk] = own

    @staticmethod
    def _chunks_of(text: str) -> list[str]:
        """Cut before every space that a non-space follows; the pattern never matches across such a place."""
        if LOOSE_SPACE.search(text) is None:
            return text.replace(" ", "\x00 ").split("\x00")
        return BEFORE_WORD.split(text)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text.  Chunks met before are looked up, new ones encoded together."""
        found, start = [], 0
        while start < len(texts):
            end, chars = start + 1, len(texts[start])
            while end < len(texts) and chars + len(texts[end]) <= CHARS_AT_ONCE:
                chars += len(texts[end])
                end += 1
            cut = [self._chunks_of(text) for text in texts[start:end]]
            ids = {chunk: self._known.get(chunk) for chunk in set().union(*cut)}
            new = iter([chunk for chunk, own in ids.items() if own is None])
            while part := list(islice(new, CHUNKS_AT_ONCE)):
                encoded = self._encode_chunks(part)
                ids.update(encoded)
                if self._free > 0:
                    self._remember(encoded)
            found += [np.frombuffer(b"".join(map(ids.__getitem__, chunks)), np.int32) for chunks in cut]
            start = end
        return found

    def decode(self, ids: list[int] | np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.asarray(ids).tolist()))


@lru_cache(maxsize=2)
def _codec(model: bytes, tokens: tuple[bytes, ...], pattern: str) -> ByteCodec:
    return ByteCodec(list(tokens), model, pattern)


def encode_texts(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text",
                 pattern: str = SPLIT_PATTERN, decoded: bool = False) -> DataFrame:
    """(id, token_ids): the ranks of every whole text, in one pass without a shuffle.

    With ``decoded`` a column of that name has the bytes that the ids stand for, from the
    same pass.  The rank file is read on the driver and sent to the workers (its size is
    fixed by the vocabulary).  NULL and empty texts give an empty array; repeated rows are
    encoded one by one; very long texts are encoded whole, and a worker takes memory in
    proportion to the longest; other columns are not read; an empty table gives no rows.
    """
    tokens = tuple(read_ranks(rank_file))
    model = serialise_model(list(tokens))

    def rows(texts: list[str]) -> list[pa.Array]:
        codec = _codec(model, tokens, pattern)
        ids = codec.encode(texts)
        offsets = np.concatenate([[0], np.cumsum([len(i) for i in ids])]).astype(np.int32)
        columns = [pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids)))]
        return [*columns, pa.array(map(codec.decode, ids), pa.binary())] if decoded else columns

    return map_texts(docs, id_col, text_col, "token_ids array<int>" + ", decoded binary" * decoded, rows)


def decode_ids(encoded: DataFrame, rank_file: str, id_col: str = "doc_id",
               ids_col: str = "token_ids") -> DataFrame:
    """``encoded``'s id and token ids with ``decoded``, the bytes they stand for (NULL ids: no bytes)."""
    tokens = read_ranks(rank_file)
    schema = encoded.select(id_col, ids_col).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(1)
            values, decoded = lists.values.to_numpy(zero_copy_only=False), []
            offsets = lists.offsets.to_numpy()
            for row in range(batch.num_rows):
                ids = values[offsets[row]:offsets[row + 1]] if lists[row].is_valid else ()
                decoded.append(b"".join(map(tokens.__getitem__, ids)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(decoded, pa.binary())],
                                             [id_col, ids_col, "decoded"])

    return encoded.select(id_col, ids_col).mapInArrow(run, schema.add("decoded", "binary"))
