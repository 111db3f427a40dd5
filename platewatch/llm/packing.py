"""Packing documents into training sequences by power-of-two decomposition.

Each tokenised document is cut into pieces of the longest allowed length and
then one piece per binary digit of the rest: 4096 + 4096 + 512 + 2, for
instance.  A piece is a whole sequence, so nothing is padded and no sequence
crosses documents; sequences of equal length form a bucket, from which batches
are drawn.  Every document is cut on its own: there is no shuffle, and a large
group of equal documents costs no more than the same number of others.
"""

from __future__ import annotations

import os
import zlib
from collections import ChainMap
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewatch.llm.batches import map_texts

END_OF_DOCUMENT = 2

# Words whose ids a worker remembers; later new ones are encoded each time.
REMEMBERED_WORDS = 600_000


class WordEncoder:
    """Encodes texts with a tokenizer that drops white space, word by word.

    No token of such a tokenizer crosses a blank or a line break, so each distinct
    word is encoded once and its ids are reused.
    """

    def __init__(self, tokenizer_json: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        words = [text.replace("\n", " ").split(" ") for text in texts]
        new = list(set().union(*words).difference(self._known))
        encoded = self._tokenizer.encode_batch_fast(new, add_special_tokens=False)
        found = {word: np.array(e.ids, "<u4").tobytes() for word, e in zip(new, encoded, strict=True)}
        if len(self._known) < REMEMBERED_WORDS:
            self._known.update(found)
            found = self._known
        else:
            found = ChainMap(self._known, found)
        return [b"".join(map(found.__getitem__, own)) for own in words]


@lru_cache(maxsize=2)
def _encoder(tokenizer_json: str) -> WordEncoder:
    return WordEncoder(tokenizer_json)


def binary_lengths(n_tokens: int, max_length: int) -> list[int]:
    """Lengths of a document's pieces, longest first: ``max_length`` repeated, then the rest's binary digits."""
    whole, rest = divmod(n_tokens, max_length)
    return [max_length] * whole + [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]


def pack_documents(docs: DataFrame, tokenizer_file: str, max_length: int = 4096,
                   end_id: int = END_OF_DOCUMENT, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece: id, start, length, token_ids, ids_crc32, doc_tokens, sequence_id, offset.

    ``token_ids`` holds the piece's ids as little-endian unsigned 32-bit integers,
    ``start`` counts its document's ids before it, and ``doc_tokens`` all of them,
    the closing ``end_id`` included.  Each piece fills the sequence
    ``sequence_id`` from ``offset`` 0, and ``length``, a power of two, names its
    bucket; write with ``partitionBy("length")`` to store the buckets apart.

    A NULL or empty text is the closing id alone; repeated rows are packed one by
    one.  The tokenizer must drop white space.  Sequence ids follow from a row's
    place in its partition and are unique within one result.
    """
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError("max_length must be a power of two")
    with open(tokenizer_file, encoding="utf-8") as lines:
        tokenizer_json = lines.read()
    end = np.array([end_id], "<u4").tobytes()

    def rows(texts: list[str]) -> list[pa.Array]:
        pieces, ends = [], []
        for ids in _encoder(tokenizer_json).encode(texts):
            ids, start = ids + end, 0
            for length in binary_lengths(len(ids) // 4, max_length):
                piece = ids[4 * start:4 * (start + length)]
                pieces.append((start, length, piece, zlib.crc32(piece), len(ids) // 4))
                start += length
            ends.append(len(pieces))
        columns = [pa.array(values, kind) for values, kind in zip(
            zip(*pieces, strict=True), (pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64()), strict=True)]
        names = ["start", "length", "token_ids", "ids_crc32", "doc_tokens"]
        return [pa.ListArray.from_arrays(pa.array([0, *ends], pa.int32()),
                                         pa.StructArray.from_arrays(columns, names))]

    schema = "pieces array<struct<start:bigint,length:bigint,token_ids:binary,ids_crc32:bigint,doc_tokens:bigint>>"
    return (map_texts(docs, id_col, text_col, schema, rows)
            .select(id_col, F.inline("pieces"))
            .withColumn("sequence_id", F.monotonically_increasing_id())
            .withColumn("offset", F.lit(0).cast("long")))
