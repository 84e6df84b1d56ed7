"""Operators on documents, against brute force over small rows made up for the tests."""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2
from tokenizers import Tokenizer

from polarity.llm import packing, piece_encoding
from polarity.llm.fingerprints import (
    BITS,
    RADIUS,
    document_fingerprint,
    fingerprint_column,
    similar_groups,
)
from polarity.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups, simhash
from polarity.llm.quality_model import QualityModel, fit_quality_model, quality_score
from polarity.llm.quality_rules import keep_good_documents, measure_documents
from polarity.llm.substring_dedup import cut_repeated_passages, remove_repeated_passages
from polarity.llm.tiles import links_within_radius

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PASSAGE = " ".join(f"shared{i}" for i in range(70))
LONG = " ".join(f"w{i % 977}x{i % 13}" for i in range(20_000))
TEXTS = [
    None, "", " \t\n ", "one", "One  one", "a b c", "A B C", LONG, LONG, f"{LONG} end",
    f"start here {PASSAGE} and on", f"{PASSAGE}", f"other {PASSAGE[:300]}", "x\x00y \x85 z　q",
    "▁ ▁▁ a ▁b  c ", "😀 日本語 é é", "word " * 60, "line one\nline one\n\nline one\nb",
    "<s> </s> <unk> <|endoftext|>", "#### $$$$ | | <<>>", " lead", "trail  ", "\r\n", "x" * 3000,
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(3 * i, t, "made up", len(t or "")) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, starts string, n_chars long")


@pytest.fixture(scope="module")
def texts():
    return {3 * i: t or "" for i, t in enumerate(TEXTS)}


def _groups(prints, radius):
    """Smallest reachable id by plain search over all pairs."""
    ids, parent = sorted(prints), {i: i for i in prints}
    for _ in ids:
        for i in ids:
            for j in ids:
                if (prints[i] ^ prints[j]).bit_count() <= radius:
                    parent[i] = parent[j] = min(parent[i], parent[j])
    return parent


def test_near_duplicate_groups(docs, texts):
    found = near_duplicate_groups(docs).collect()
    prints = {i: simhash(t) & (1 << 64) - 1 for i, t in texts.items()}
    assert {r.doc_id: r.component_id for r in found} == _groups(prints, 2)
    kept = {r.doc_id for r in drop_near_duplicates(docs).collect()}
    assert kept == set(_groups(prints, 2).values())


def test_fingerprints_count_the_votes_of_all_shingles(spark, texts):
    shingles = []
    for doc_id, text in texts.items():
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
        some = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
        shingles += [(doc_id, s) for s in some]
    # Spark's own hash function is the same XXH64 with seed 42.
    hashes = defaultdict(list)
    for doc_id, value in spark.createDataFrame(shingles, "doc_id long, s string").select(
            "doc_id", F.xxhash64("s")).collect():
        hashes[doc_id].append(value)
    for doc_id, text in texts.items():
        votes = [sum(h >> bit & 1 for h in hashes[doc_id]) for bit in range(64)]
        want = sum(1 << bit for bit, n in enumerate(votes) if 2 * n > len(hashes[doc_id]))
        assert simhash(text) & (1 << 64) - 1 == want


def test_similar_groups_find_planted_neighbours(spark):
    near = bytearray(document_fingerprint("a text of its own"))
    rows = []
    for i in range(6):  # each differs from the one before in seven bits
        rows.append((i, bytes(near).hex()))
        for bit in range(7):
            near[(5 * i + 3 * bit) % 16] ^= 1 << i
    rows += [(9, document_fingerprint("something else").hex()), (None, "00" * 16)]
    found = similar_groups(spark.createDataFrame(rows, "doc_id long, fingerprint string"))
    assert {r.fingerprint: r.group_id for r in found.collect()} == \
        {print_: 0 if i < 9 else 9 for i, print_ in rows if i is not None}


def test_similar_groups_join_edited_texts(spark):
    rows = []
    for text in range(20):  # made-up texts, each with copies that have other words in places
        words = [f"word{text}x{i}" for i in range(500)]
        for copy, replaced in enumerate((0, 1)):
            edited = [f"new{copy}{w}" for w in words[:replaced]] + words[replaced:]
            rows.append((10 * text + copy, document_fingerprint(" ".join(edited)).hex()))
    prints = spark.createDataFrame(rows, "doc_id long, fingerprint string")
    found = {r.fingerprint: r.group_id for r in similar_groups(prints).collect()}
    assert [found[p] for _, p in rows] == [i // 10 * 10 for i, _ in rows]


def test_similar_groups_miss_no_pair_within_the_radius(spark):
    random = np.random.default_rng(5)
    rows = []
    for i in range(300):
        bits = random.integers(0, 2, BITS, np.uint8)
        rows.append((2 * i, np.packbits(bits).tobytes().hex()))
        bits[random.choice(BITS, RADIUS, replace=False)] ^= 1
        rows.append((2 * i + 1, np.packbits(bits).tobytes().hex()))
    prints = spark.createDataFrame(rows, "doc_id long, fingerprint string")
    found = {r.fingerprint: r.group_id for r in similar_groups(prints).collect()}
    assert [found[p] for _, p in rows] == [i // 2 * 2 for i, _ in rows]


@pytest.mark.parametrize("n", [2, 1024, 1025, 2100])
def test_all_fingerprints_of_a_cell_are_compared(spark, n):
    prints = spark.range(n).selectExpr("7L AS cell", "id", "unhex(repeat('0f', 32)) AS fingerprint")
    links = links_within_radius(prints, 0).collect()
    assert {i for link in links for i in link} == set(range(n))


def test_fingerprints_of_edited_texts_stay_near(spark):
    words = [f"word{i}" for i in range(200)]
    df = spark.createDataFrame([(" ".join(words),), (" ".join(words[:190]),), ("else " * 9,)], "t string")
    one, near, far = (int(r[0], 16) for r in df.select(fingerprint_column(F.col("t"))).collect())
    assert (one ^ near).bit_count() < 20 < (one ^ far).bit_count()


def test_pieces_match_the_library(docs, texts):
    model = piece_encoding.read_model()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    encoded = piece_encoding.decode_documents(piece_encoding.encode_documents(docs, model), model)
    for row in encoded.collect():
        text = texts[row.doc_id]
        assert row.token_ids == library.encode(text)
        assert row.decoded == library.decode(row.token_ids)
        raw = text.encode()
        assert b"".join(raw[a:b] for a, b in zip(row.starts, row.ends, strict=True)) == raw


def test_spans_are_equal_with_and_without_normalising(texts):
    short, full = (piece_encoding.SpanEncoder(piece_encoding.read_model()) for _ in range(2))
    assert short.only_spaces
    full.only_spaces = False
    for text in texts.values():
        for one, other in zip(short.encode(text), full.encode(text), strict=True):
            assert one.tolist() == other.tolist()


@pytest.mark.parametrize("squeeze", [True, False])
def test_pieces_with_a_character_map(texts, squeeze):
    rules = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_normalizer_spec()
    proto = sentencepiece_model_pb2.ModelProto.FromString(piece_encoding.read_model())
    proto.normalizer_spec.ParseFromString(rules)
    proto.normalizer_spec.remove_extra_whitespaces = squeeze
    model = proto.SerializeToString()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    encoder = piece_encoding.SpanEncoder(model)
    for text in [*texts.values(), "Ａｂｃ　ｄｅ ﬁ ①②", "…½ ™"]:
        assert encoder.encode(text)[0].tolist() == library.encode(text)
    ids, starts, ends = encoder.encode("ﬁ Ａ")
    assert (starts[0], ends[-1]) == (0, len("ﬁ Ａ".encode()))


def test_packing_keeps_every_token_once(docs, texts):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in packing.pack_documents(docs.repartition(3), packing.read_ranks()).collect():
        pieces[row.doc_id].append(row)
        sequences[row.sequence_id].append((row.offset, row.length))
    for doc_id, text in texts.items():
        ids = np.array([*library.encode(text, add_special_tokens=False).ids, 0], "<u4")
        at = 0
        for row in sorted(pieces[doc_id], key=lambda r: r.start):
            assert (row.start, row.doc_tokens) == (at, len(ids))
            at += row.length
            assert row.ids_crc32 == zlib.crc32(ids[row.start:at].tobytes())
        assert at == len(ids)
    totals = []
    for runs in sequences.values():
        runs.sort()
        assert [o for o, _ in runs] == [sum(n for _, n in runs[:i]) for i in range(len(runs))]
        totals.append(sum(n for _, n in runs))
    assert max(totals) == 1024 and sum(n < 1024 for n in totals) <= 1


def test_repeated_passages(docs, texts):
    seen, want = set(), {}
    for doc_id, text in sorted(texts.items()):
        words = WORD.findall(text)
        windows = [tuple(words[i:i + 50]) for i in range(len(words) - 49)]
        gone = {j for i, w in enumerate(windows) if w in seen for j in range(i, i + 50)}
        seen.update(windows)
        want[doc_id] = len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)
    found = remove_repeated_passages(docs).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in found} == want
    cut = {r.doc_id: r.text for r in cut_repeated_passages(
        docs.withColumn("n_words", F.lit("own")).withColumn("copied", F.lit(7))).collect()
           if (r.n_words, r.copied, r.starts) == ("own", 7, "made up")}
    assert all((cut[i] or "") == (texts[i] if not n else kept) for i, (_, n, kept) in want.items())


def test_repeated_passages_with_one_id_for_two_texts(spark):
    rows = [(1, LONG), (1, LONG), (2, LONG), (2, "short"), (None, LONG), (3, f"own {PASSAGE}")]
    found = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"))
    removed = sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in found.collect())
    assert removed == [(0, 20_000, 0), (1, 20_000, 0), (1, 20_000, 0), (2, 1, 0),
                       (2, 20_000, 20_000), (3, 71, 0)]


def test_quality_measures(docs, texts):
    for row in measure_documents(docs).collect():
        text = texts[row.doc_id]
        words = WORD.findall(text)
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        often = Counter(windows)
        repeated = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 5)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"),
            len(lines) - len(set(lines)), len(repeated))
        assert row.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
        assert not (row.base_failed and row.kept)
    kept = {r.doc_id for r in measure_documents(docs).where("kept").collect()}
    assert {r.doc_id for r in keep_good_documents(docs).collect()} == kept


def test_quality_model_separates_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    unseen = F.col("doc_id") % 4 == 0
    model = fit_quality_model(docs, labels.where(~unseen))
    scored = docs.join(labels.where(unseen), "doc_id").select(
        "quality", quality_score(F.col("text"), model).alias("score")).collect()
    right = sum((r.score >= 0.3) == (r.quality == 1) for r in scored)
    assert right / len(scored) > 0.93
    assert 0 <= model.score(None) == model.score("") <= 1


@pytest.mark.parametrize("length", [0, 3, 8, 263, 264, 700])
def test_quality_scores_equal_a_direct_convolution(length):
    model = QualityModel.untrained(seed=3)
    raw = bytes(97 + i * i % 23 for i in range(length))
    count = max(1, -(-(length - 7) // 256))
    padded = raw.ljust(256 * count + 7, b"\0")
    evidence = []
    for chunk in range(count):
        pooled = []
        for f in range(model.filters.shape[2]):
            responses = [sum(float(model.filters[k, padded[at + k], f]) for k in range(8))
                         for at in range(256 * chunk, 256 * (chunk + 1))]
            pooled.append(max(0.0, max(responses) + float(model.bias[f])))
        inner = [max(0.0, sum(p * float(w) for p, w in zip(pooled, column, strict=True)) + float(b))
                 for column, b in zip(model.hidden.T, model.hidden_bias, strict=True)]
        evidence.append(sum(x * float(w) for x, w in zip(inner, model.out, strict=True))
                        + float(model.out_bias[0]))
    want = 1 / (1 + np.exp(-sum(evidence) / count))
    assert model.score(raw.decode()) == pytest.approx(want, abs=1e-4)


def test_empty_tables(docs):
    none = docs.limit(0)
    for job in (near_duplicate_groups, drop_near_duplicates, remove_repeated_passages,
                measure_documents, keep_good_documents):
        assert job(none).count() == 0
    assert packing.pack_documents(none, packing.read_ranks()).count() == 0


def test_long_white_space_is_encoded_like_short(monkeypatch):
    vocabulary = packing.read_ranks()
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert len(packing.encode_text("a" + " " * 1_000_000 + "b", vocabulary)) > 2
    monkeypatch.setattr(packing, "LONG_BLANK", re.compile(packing.LONG_BLANK.pattern.replace("100000", "3")))
    for text in ["a   b", "a    ", "    ", "\n\n\n\nx", "a \t\n b  c", "a    <|endoftext|>    b", "x     1    !",
                 "a　　　　b", "  a   \x1c   b"]:
        assert packing.encode_text(text, vocabulary) == library.encode(text, add_special_tokens=False).ids
