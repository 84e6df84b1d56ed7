"""Packing of tokenized documents into sequences of a fixed length.

Each partition packs online with a fixed number of open sequences.  The tail of a document
goes to the open sequence that it fills best.  When it fits none and no more may be opened,
the fullest one is filled up with the head of the tail and emitted.  What is still open at
the end of the partitions is merged in a last step.
"""

from __future__ import annotations

import base64
import json
import os
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polarity.llm.arrow import small_batches
from polarity.llm.storage import written

RANKS_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
#: How byte_bpe_50k splits text before merging bytes.
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: White space that the pattern's look-ahead can't take at once.
LONG_BLANK = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{100000,}")
SEQUENCE_TOKENS = 1024
SEPARATOR = 0
OPEN_SEQUENCES = 16
#: Partitions whose open sequences are merged together.
MERGED_PARTITIONS = 256
PIECES = {"doc_id": pa.int64(), "start": pa.int64(), "length": pa.int64(),
          "ids_crc32": pa.int64(), "doc_tokens": pa.int64(), "sequence_id": pa.int64(),
          "offset": pa.int64(), "ids": pa.binary()}
PIECES_DDL = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
              "sequence_id long, offset long, ids binary")


class Vocabulary(NamedTuple):
    """Ranks of the byte pairs, as read from their file, and (string, id) of each added token."""

    ranks: bytes
    added: tuple[tuple[str, int], ...]


@lru_cache(maxsize=2)
def byte_tokenizer(vocabulary: Vocabulary) -> tiktoken.Encoding:
    """Byte-level BPE for whole texts, with the added tokens as special tokens."""
    pairs = (line.split() for line in vocabulary.ranks.splitlines())
    return tiktoken.Encoding(
        "byte_bpe_50k", pat_str=PATTERN, special_tokens=dict(vocabulary.added),
        mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})


def read_ranks(folder: str | None = None) -> Vocabulary:
    """The vocabulary in ``folder``, by default the one TOKENIZER_DIR names."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, TOKENIZER_FILE), encoding="utf-8") as file:
        added = tuple((token["content"], token["id"]) for token in json.load(file)["added_tokens"])
    with open(os.path.join(folder, RANKS_FILE), "rb") as file:
        return Vocabulary(file.read(), added)


def encode_text(text: str, vocabulary: Vocabulary) -> list[int]:
    """Token ids of a whole text; the string of an added token gives that token.

    Very long white space is taken out of the pattern's hands.  It is one piece, but for its
    last character, which goes to the text that follows, if any.
    """
    tokenizer = byte_tokenizer(vocabulary)
    ids: list[int] = []
    at = 0
    for blank in LONG_BLANK.finditer(text):
        end = blank.end()
        if end < len(text) and not text.startswith(tuple(t for t, _ in vocabulary.added), end):
            end -= 1
        ids += tokenizer.encode(text[at:blank.start()], allowed_special="all")
        ids += tokenizer._encode_single_piece(text[blank.start():end])
        at = end
    return ids + tokenizer.encode(text[at:], allowed_special="all")


@dataclass
class _Sequence:
    used: int = 0
    pieces: list[tuple] = field(default_factory=list)


class Packer:
    """Bounded-space best-fit packing; ``done`` holds the rows of finished sequences."""

    def __init__(self, first_id: int, length: int = SEQUENCE_TOKENS, most_open: int = OPEN_SEQUENCES):
        self.next_id, self.length, self.most_open = first_id, length, most_open
        self.open: list[_Sequence] = []
        self.done: list[tuple] = []

    def add(self, doc_id: int | None, start: int, ids: np.ndarray, doc_tokens: int) -> None:
        """Place a run of a document's tokens, cut where a sequence is full."""
        at = 0
        while at < len(ids):
            left = len(ids) - at
            if left >= self.length:
                target = _Sequence()
            else:
                fitting = [s for s in self.open if self.length - s.used >= left]
                if not fitting and len(self.open) < self.most_open:
                    fitting = [_Sequence()]
                    self.open += fitting
                target = max(fitting or self.open, key=lambda s: s.used)
            taken = ids[at:at + self.length - target.used]
            target.pieces.append((doc_id, start + at, taken, doc_tokens, target.used))
            target.used += len(taken)
            at += len(taken)
            if target.used == self.length:
                self._emit(target)
                self.open = [s for s in self.open if s is not target]

    def close(self, keep_ids: bool) -> None:
        """Emit what is still open, with its ids if it is to be packed again."""
        for sequence in self.open:
            self._emit(sequence, keep_ids)
        self.open = []

    def _emit(self, sequence: _Sequence, keep_ids: bool = False) -> None:
        for doc_id, start, ids, doc_tokens, offset in sequence.pieces:
            raw = ids.astype("<u4").tobytes()
            self.done.append((doc_id, start, len(ids), zlib.crc32(raw), doc_tokens, self.next_id,
                              offset, raw if keep_ids else None))
        self.next_id += 1

    def batch(self) -> pa.RecordBatch:
        """The finished rows so far, as an Arrow batch; they are then forgotten."""
        columns = zip(*self.done, strict=True) if self.done else [[]] * len(PIECES)
        arrays = [pa.array(c, kind) for c, kind in zip(columns, PIECES.values(), strict=True)]
        self.done = []
        return pa.RecordBatch.from_arrays(arrays, list(PIECES))


def pack_documents(docs: DataFrame, ranks: Vocabulary, length: int = SEQUENCE_TOKENS,
                   most_open: int = OPEN_SEQUENCES) -> DataFrame:
    """Tokenize whole documents, end each with the separator and pack them.

    Reads ``doc_id`` and ``text`` (null counts as empty: the separator alone; the string of
    an added token gives that token) and returns a row for each piece: ``doc_id``, ``start`` and ``length`` in the document's
    ``doc_tokens`` tokens, ``ids_crc32``, ``sequence_id`` and ``offset`` there.  Every token
    lies in one piece; offsets leave no gap.  All sequences are full but the last one of
    each merge, one for MERGED_PARTITIONS partitions.  Repeated rows are packed each.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(TaskContext.get().partitionId() << 32, length, most_open)
        for batch in small_batches(batches):
            for row in batch.to_pylist():
                ids = np.array([*encode_text(row["text"] or "", ranks), SEPARATOR], np.uint32)
                packer.add(row["doc_id"], 0, ids, len(ids))
            yield packer.batch()
        packer.close(keep_ids=True)
        yield packer.batch()

    def merge(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        packer = Packer((1 << 62) + (key[0].as_py() << 32), length, most_open=1)
        rows = table.sort_by([("sequence_id", "ascending"), ("offset", "ascending")])
        for row in rows.to_pylist():
            packer.add(row["doc_id"], row["start"], np.frombuffer(row["ids"], "<u4"),
                       row["doc_tokens"])
        packer.close(keep_ids=False)
        return pa.Table.from_batches([packer.batch()])

    packed = written(docs.select("doc_id", "text").mapInArrow(pack, PIECES_DDL), "packed")
    group = F.shiftright("sequence_id", 32) / F.lit(MERGED_PARTITIONS)
    merged = (packed.where("ids IS NOT NULL").groupBy(F.floor(group).alias("merge"))
              .applyInArrow(merge, PIECES_DDL))
    return packed.where("ids IS NULL").union(merged).drop("ids")
