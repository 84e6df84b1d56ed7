"""SimHash near-duplicates: exact comparison of all fingerprints, tile by tile.

Fingerprints are put into cells by the population counts of their parts.  Two
fingerprints that differ in at most ``radius`` bits have counts that differ by at most
``radius`` in sum, so only tiles of such cells are compared; every other pair of tiles
is skipped unseen.  The comparison itself is a numpy exclusive-or with bit counts.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from polarity.llm.components import connected_components
from polarity.llm.storage import written
from polarity.llm.tiles import links_within_radius

SHINGLE_WORDS = 3
RADIUS = 2
HASH_SEED = 42
#: Parts of 16 bits whose population counts name a fingerprint's cell.
PARTS = 4
PART_BITS = 64 // PARTS


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit fingerprint: a bit is set if it is set in over half of the shingles' hashes.

    Words are split at ASCII white space after lower-casing A-Z.  A text with fewer words
    than a shingle is one shingle; a text without words has fingerprint zero.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(s, HASH_SEED) for s in shingles), dtype="<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
    return int(np.packbits(majority, bitorder="little").view("<i8")[0])


def simhash_column(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of a text column as a signed long."""
    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return fingerprint(text)


def _cell(fingerprint: Column, radius: int) -> Column:
    """Population counts of the parts as one number, with room for steps of ``radius``."""
    base = PART_BITS + 2 * radius + 1
    mask = (1 << PART_BITS) - 1
    total = F.lit(0)
    for part in range(PARTS):
        bits = F.shiftrightunsigned(fingerprint, part * PART_BITS).bitwiseAND(F.lit(mask))
        total = total + (F.bit_count(bits) + radius) * base ** part
    return total.cast("long")


def _steps(radius: int) -> tuple[int, ...]:
    """Steps between cells whose counts differ by ``radius`` or less; one of each opposite pair."""
    base = PART_BITS + 2 * radius + 1
    moves = (m for m in product(range(-radius, radius + 1), repeat=PARTS)
             if sum(map(abs, m)) <= radius)
    return tuple(s for m in moves if (s := sum(d * base ** i for i, d in enumerate(m))) >= 0)


def fingerprint_links(fingerprints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links that connect all fingerprints within ``radius`` bits of each other.

    ``fingerprints`` has the long column ``fingerprint``, each value once.
    """
    prints = fingerprints.select(
        _cell(F.col("fingerprint"), radius).alias("cell"), F.col("fingerprint").alias("id"),
        F.unhex(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"))
    return links_within_radius(prints, radius, _steps(radius))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                          radius: int = RADIUS) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Reads ``doc_id`` and ``text``; returns one row per input row with ``doc_id``,
    ``fingerprint`` (long) and ``component_id``, the smallest doc_id of the group.  Null,
    empty and blank texts have fingerprint zero and are linked like any other; repeated
    rows share a group; rows with a null doc_id never name a group that has other ids.
    Copies meet in one row per fingerprint before any comparison.
    """
    marked = written(docs.select("doc_id", simhash_column(F.col("text"), shingle_words)
                                 .alias("fingerprint")), "fingerprints")
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc"))
    roots = connected_components(fingerprint_links(distinct.select("fingerprint"), radius))
    rooted = (distinct.join(roots, F.col("fingerprint") == F.col("node"), "left")
              .select("fingerprint", "first_doc",
                      F.coalesce("root", "fingerprint").alias("root")))
    smallest = rooted.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    groups = rooted.join(smallest, "root").select("fingerprint", "component_id")
    return marked.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                         radius: int = RADIUS) -> DataFrame:
    """Keep the document with the smallest doc_id of each near-duplicate group.

    Rows with a null doc_id and rows that repeat a kept doc_id stay.
    """
    groups = near_duplicate_groups(docs, shingle_words, radius)
    dropped = groups.where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
