"""Document fingerprints: weighted term hashes vote on the sign of each bit.

Fingerprints near each other are found with permuted block tables.  Two fingerprints that
differ in fewer bits than there are blocks agree in a whole block, and so meet in the table
that has this block in front.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from polarity.llm.components import connected_components
from polarity.llm.tiles import links_within_radius

BITS = 128
BLOCKS = 8
BLOCK_DIGITS = BITS // 4 // BLOCKS
#: Texts with a hundredth of their words replaced mostly differ in 7 bits or fewer; texts with
#: little in common differ in 20 or more.
RADIUS = BLOCKS - 1


def document_fingerprint(text: str | None) -> bytes:
    """Fingerprint of a whole text; similar texts differ in few bits.

    Terms are lower-cased words; a term counts by one plus the logarithm of its frequency,
    so that neither common words nor long texts drown the rest.  Null, empty and blank
    texts have no terms and give zero.
    """
    terms = Counter((text or "").lower().encode("utf-8", "replace").split())
    if not terms:
        return bytes(BITS // 8)
    hashes = b"".join(map(xxhash.xxh3_128_digest, terms))
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(len(terms), -1), axis=1)
    weights = 1 + np.log(np.fromiter(terms.values(), np.float32, len(terms)))
    votes = weights @ bits.astype(np.float32)
    return np.packbits(2 * votes > weights.sum()).tobytes()


def fingerprint_column(text: Column) -> Column:
    """The fingerprint of a text column as lower-case hexadecimal digits."""
    @F.pandas_udf("string")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([document_fingerprint(t).hex() for t in texts], dtype=object)

    return fingerprint(text)


def likeness(one: Column, other: Column) -> Column:
    """Share of equal bits: 1 for equal fingerprints, about a half for unrelated texts."""
    apart = F.lit(0)
    for at in range(1, BITS // 4, 8):
        words = (F.conv(F.substring(c, at, 8), 16, 10).cast("long") for c in (one, other))
        apart = apart + F.bit_count(next(words).bitwiseXOR(next(words)))
    return 1 - apart / F.lit(float(BITS))


def similar_groups(prints: DataFrame) -> DataFrame:
    """Group the documents whose fingerprints are linked by RADIUS differing bits or fewer.

    Reads ``doc_id`` and ``fingerprint``; returns ``fingerprint`` (each once) with
    ``group_id``, the smallest doc_id reachable.  Rows without a doc_id join no group.
    Copies meet in one row before the tables are built.
    """
    distinct = (prints.where("doc_id IS NOT NULL").groupBy("fingerprint")
                .agg(F.min("doc_id").alias("id")))
    blocks = [F.conv(F.substring("fingerprint", 1 + k * BLOCK_DIGITS, BLOCK_DIGITS), 16, 10)
              .cast("long") for k in range(BLOCKS)]
    tables = F.array(*(block * BLOCKS + k for k, block in enumerate(blocks)))
    cells = distinct.select(F.explode(tables).alias("cell"), "id",
                            F.unhex("fingerprint").alias("fingerprint"))
    roots = connected_components(links_within_radius(cells, RADIUS))
    return (distinct.join(roots, F.col("id") == F.col("node"), "left")
            .select("fingerprint", F.coalesce("root", "id").alias("group_id")))
