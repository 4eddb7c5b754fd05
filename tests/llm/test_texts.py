"""Operators on texts, each against a plain version or a round trip."""

from __future__ import annotations

import os
import random
import time
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_pb2

from lexprofile.llm.components import connected_components
from lexprofile.llm.personal_data import KINDS, candidate_spans, masked, with_personal_data
from lexprofile.llm.pieces import PieceCodec, decoded, encoded, read_model
from lexprofile.llm.repeats import repeated_passages
from lexprofile.llm.simhash import fingerprint_of, near_duplicates
from lexprofile.llm.toxicity import fit_toxicity, maximal_segments, with_toxicity

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    value = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    return value - (1 << 64) if value >> 63 else value


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(1)
    words = [f"w{i}" for i in range(400)]
    texts: list[str | None] = [None, "", " \n", "one", "One two", "one two"]
    for _ in range(40):
        base = rng.choices(words, k=rng.randint(3, 300))
        for _ in range(rng.randint(1, 12)):
            copy = list(base)
            copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    rows = [(i * 7 % 997, t, "x") for i, t in enumerate(texts)]
    rows += rows[-3:]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component string")
    found = near_duplicates(docs).collect()
    prints = np.array([plain_fingerprint(r[1]) for r in rows], dtype=np.int64).view(np.uint64)
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 2
    least = np.array([r[0] for r in rows])
    while (lower := np.array([least[row].min() for row in near])).tolist() != least.tolist():
        least = lower
    want = Counter(zip([r[0] for r in rows], prints.view(np.int64).tolist(), least.tolist(), strict=True))
    assert Counter((r["doc_id"], r["fingerprint"], r["component_id"]) for r in found) == want
    firsts = [r for r in found if r["is_first"]]
    assert len(firsts) == len(set(least.tolist())) and all(r["doc_id"] == r["component_id"] for r in firsts)
    assert near_duplicates(docs.limit(0)).count() == 0


def test_fingerprint_of_long_text():
    text = " ".join(str(i) for i in range(70_000))
    assert fingerprint_of(text.encode(), 3) == plain_fingerprint(text)


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(200, 260)] + [(7, 7), (1, 2), (2, 1)]
    df = spark.createDataFrame([*links, (None, 3)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(df).collect()}
    want = {i: 100 for i in range(100, 161)} | {i: 5 for i in [5, *range(200, 260)]} | {1: 1, 2: 1}
    assert found == want


STRICT = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text: str) -> list[tuple[int, int, str]]:
    found = []
    for kind, pattern in STRICT.items():
        for match in re.finditer(pattern, text):
            digits = [int(c) for c in match[0] if c in "0123456789"]
            if kind == "ip" and any(int(p) > 255 for p in match[0].split(".")):
                continue
            if kind == "phone" and not 10 <= len(digits) <= 15:
                continue
            if kind == "card":
                doubled = [d * 2 - 9 * (d > 4) for d in digits[-2::-2]]
                if not 14 <= len(digits) <= 19 or (sum(digits[::-2]) + sum(doubled)) % 10:
                    continue
            found.append((match.start(), match.end(), kind))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


# Invented contact details and numbers, made up for the test.
FRAGMENTS = [
    "a@b.com", "_foo@x.org", "1.2.3.4", ".5.6.7.8", "300.1.1.1", "4111 1111 1111 1111", "+1 (275) 555-7228",
    "4111111111111111", " ", "-", ".", "x", "é", "😀", "12", "+", "@", "(", ")", "\n", "5500-0000-0000-0004",
    "me (at) home (dot) org", "call 212 555-1234", "007.1.2.003",
]


def test_strict_spans_match_plain_search(spark):
    rng = random.Random(3)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 12))) for _ in range(1500)]
    texts += ["", None, "9" * 20_000, "1-" * 9_000, "a." * 30_000 + "@", "no data here " * 5_000]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    for row in with_personal_data(docs).collect():
        strict = [(s["start"], s["end"], s["kind"]) for s in row["personal_data"] if s["strict"]]
        assert strict == plain_spans(row["text"] or ""), row["text"][:200]
    assert with_personal_data(docs.limit(0)).count() == 0


def test_spans_with_short_groups_are_found(spark):
    # Invented numbers and address, made up for the test.
    texts = {
        "Call +33 6 12 34 56 78 today": [(5, 22, "phone", True)],
        "41 11 11 11 11 11 11 11": [(0, 23, "card", True)],
        "at a:b:c:d:e:f:1a:2": [(3, 19, "ip", False)],
    }
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    for row in docs.select("text", candidate_spans(F.col("text")).alias("spans")).collect():
        assert [(s["start"], s["end"], s["kind"], s["strict"]) for s in row["spans"]] == texts[row["text"]]
    found = with_personal_data(docs).select(masked(F.col("text"), F.col("personal_data")).alias("m")).collect()
    assert {"Call <phone> today", "<card>"} <= {r["m"] for r in found}


def test_masking_replaces_spans(spark):
    # Invented address and number, made up for the test.
    docs = spark.createDataFrame([("é mail a@b.com or 10.0.0.1.",), ("nothing",), (None,)], "text string")
    found = with_personal_data(docs).select(masked(F.col("text"), F.col("personal_data")).alias("m"))
    assert [r["m"] for r in found.collect()] == ["é mail <email> or <ip>.", "nothing", None]


def plain_repeats(texts: list[str | None], window: int) -> list[tuple[int, int, str]]:
    split = [(t or "").split(" ") if t else [] for t in texts]
    split = [[w for w in words if w] for words in split]
    counts = Counter(tuple(w[i : i + window]) for w in split for i in range(len(w) - window + 1))
    found = []
    for words in split:
        keep = [True] * len(words)
        for i in range(len(words) - window + 1):
            if counts[tuple(words[i : i + window])] > 1:
                keep[i : i + window] = [False] * window
        left = [w for w, k in zip(words, keep, strict=True) if k]
        found.append((len(words), len(words) - len(left), " ".join(left)))
    return found


def test_repeated_passages_match_brute_force(spark):
    rng = random.Random(1)
    words = [f"w{i}" for i in range(5000)]
    texts = ["a " * 36, "a " * 35, "a b " * 30, None, "", " ".join(words[:34])]
    passages = [rng.choices(words, k=rng.choice([33, 34, 35, 36, 50, 90])) for _ in range(12)]
    for _ in range(250):
        text = []
        for _ in range(rng.randint(0, 4)):
            text += rng.choices(words, k=rng.randint(0, 40)) + (rng.choice(passages) if rng.random() < 0.6 else [])
        texts.append(" ".join(text))
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, copies int")
    found = sorted(repeated_passages(docs).collect(), key=lambda r: r["doc_id"])
    for row, text, (n, removed, left) in zip(found, texts, plain_repeats(texts, 35), strict=True):
        assert (row["n_words"], row["n_removed"], row["copies"]) == (n, removed, 1)
        assert row["kept_text"] == (left if removed else None), text
    assert repeated_passages(docs.limit(0)).count() == 0


@pytest.fixture(scope="module")
def codecs():
    return PieceCodec(read_model(MODEL)), sentencepiece.SentencePieceProcessor(model_file=MODEL)


def test_long_words_are_not_remembered(codecs):
    codec, library = codecs
    text = "x7" * 500 + " " + "ab" * 5000 + " short"
    assert codec.encode(text).tolist() == library.encode(text)
    assert max(map(len, [*codec.known, *codec.known_before])) <= 64


def test_models_with_pieces_of_the_user_are_refused():
    proto = model_pb2.ModelProto.FromString(read_model(MODEL))
    proto.pieces[-1].type = model_pb2.ModelProto.SentencePiece.USER_DEFINED
    with pytest.raises(ValueError, match="defined by the user"):
        PieceCodec(proto.SerializeToString())


def test_pieces_match_the_library(codecs):
    own, library = codecs
    rng = random.Random(5)
    texts = ["", " ", "  a  b ", "\n\n a\tb", "<s> <unk> </s>", "▁a ▁ b", "日本語 梦 😀😀", "\x00\x01é́", "a" * 3000, "²."]
    texts += ["".join(rng.choices(" ab theinrgo▁ 1.é\n😀-ionst_", k=rng.randint(1, 60))) for _ in range(1500)]
    texts += [" " * i + "x" for i in range(70)]
    for text in texts:
        ids = own.encode(text)
        assert ids.tolist() == library.encode(text)
        assert own.decode(ids) == library.decode(ids.tolist())
    for _ in range(300):
        ids = [rng.choice([rng.randint(0, 31_999), rng.randint(3, 258)]) for _ in range(rng.randint(0, 6))]
        assert own.decode(np.array(ids, dtype=np.int32)) == library.decode(ids)


def test_encoding_and_decoding_columns(spark):
    docs = spark.createDataFrame([("Hello  world\n",), ("",), (None,)], "text string")
    model = read_model(MODEL)
    ids = docs.select("text", encoded(spark, "text", model).alias("ids"))
    rows = ids.select("text", F.size("ids").alias("n"), decoded(spark, "ids", model).alias("back")).collect()
    assert [r["back"] for r in rows] == ["Hello  world\n", "", ""] and [r["n"] > 0 for r in rows] == [True, False, False]


def test_personal_data_in_a_text_with_thousands_of_matches(spark):
    # Addresses made up for the test.
    lines = [f"{i}: é 10.{i % 250}.{i // 250}.7, me{i}@mail.example 10.1.{i % 9}.300" for i in range(20_000)]
    docs = spark.createDataFrame([(1, "\n".join(lines))], "doc_id long, text string")
    row = with_personal_data(docs).select("*", masked(F.col("text"), F.col("personal_data")).alias("m")).first()
    assert len(row["personal_data"]) == 40_000
    for span in row["personal_data"][::999]:
        found = row["text"][span["start"] : span["end"]]
        assert found.startswith("10." if span["kind"] == "ip" else "me") and found[-1] in "7e"
    assert row["m"] == "\n".join(f"{i}: é <ip>, <email> 10.1.{i % 9}.300" for i in range(20_000))


def test_maximal_segments_match_their_definition():
    def best(scores: list[int], offset: int) -> list[tuple[int, int, int]]:
        """The best segment, the shortest of equals, and the same on both sides of it."""
        options = [(sum(scores[i:j]), i - j, i, j) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)]
        if not options or max(options)[0] <= 0:
            return []
        total, _, i, j = max(options, key=lambda o: (o[0], o[1], -o[2]))
        return [*best(scores[:i], offset), (offset + i, offset + j, total), *best(scores[j:], offset + j)]

    rng = random.Random(8)
    for _ in range(500):
        scores = [rng.choice([-3, -2, -1, 1, 2, 4]) + rng.random() / 8 for _ in range(rng.randint(0, 14))]
        found = [(a, b, round(s, 6)) for a, b, s in maximal_segments(scores)]
        assert found == [(a, b, round(s, 6)) for a, b, s in best(scores, 0)]


def test_maximal_segments_of_a_very_long_text_take_little_time():
    started = time.process_time()
    for scores in ([1.0, -1.5] * 150_000, [1.5, -1.0] * 150_000, [2.0, -3.0] * 75_000 + [2.0, -1.0] * 75_000):
        found = maximal_segments(scores)
        assert len(found) == {-1.5: 150_000, -1.0: 1, -3.0: 75_001}[scores[1]]
    assert time.process_time() - started < 10


def test_toxicity_on_held_out_documents(spark):
    rng = random.Random(9)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(2000)]
    rows = []
    for i in range(1200):
        text, toxic = rng.choices(words, k=rng.randint(5, 150)), i % 8 == 0
        for _ in range(4 * toxic):
            # Stand-ins for offensive words, made up for the test.
            text.insert(rng.randrange(len(text)), rng.choice(["zorkish", "Zorkly!", "quibbed"]))
        rows.append((i, " ".join(text), int(toxic)))
    docs = spark.createDataFrame([*rows, (5000, None, None), (5001, "", None)], "doc_id long, text string, toxic int")
    model = fit_toxicity(docs, docs.where("doc_id % 4 <> 0 or doc_id % 16 = 0"))
    found = {r["doc_id"]: r for r in with_toxicity(docs, model).collect()}
    right = [(found[i]["toxicity"] >= 0.3) == bool(toxic) for i, _, toxic in rows if i % 4 == 0 and i % 16]
    assert sum(right) >= 0.98 * len(right)
    assert all(found[i]["passages"] == [] and found[i]["toxicity"] < 0.3 for i in (5000, 5001))
    nothing = fit_toxicity(docs.limit(0), docs.limit(0))
    assert with_toxicity(docs, nothing).where("toxicity between 0 and 1").count() == len(rows) + 2
