"""Phrases, licences and token alignment against plain versions, on small rows built here.

All texts are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from storepulse.llm import license_scan, phrases, token_alignment

SHAPE = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SHAPE)


def plain_collocations(rows, longest, least, first, inside_percent) -> list[tuple]:
    counts: dict[str, Counter] = {}
    for _, text, lang in rows:
        count = counts.setdefault(lang or "und", Counter())
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            count[()] += len(words)
            count.update(tuple(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        wanted = {p for p in f if len(p) > 1 and f[p] >= least}
        scored = []
        for p in wanted:
            inside = lambda q: any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1))
            if any(len(q) > len(p) and 100 * f[q] >= inside_percent * f[p] and inside(q) for q in wanted):
                continue
            score, k = min((1000 * f[p] * f[()] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, rank, phrase.decode(), -a, l, r, f[()], -score)
                for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:first], 1)]
    return sorted(out)


@pytest.mark.parametrize("least,first,inside", [(3, 40, 100), (5, 1000, 60)])
def test_collocations_equal_a_full_count(spark, nothing, monkeypatch, least, first, inside):
    monkeypatch.setattr(phrases, "PARTITION_BYTES", 3000)
    monkeypatch.setattr(phrases, "BUFFER_BYTES", 2000)
    rng = random.Random(1)
    words = ["Der", "la", "café", "of", "the", "x" * 40, "new", "york", "日本", "a"]
    rows = [(i, "".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\t", ", ", "\n"]) for _ in range(rng.randint(0, 90))), rng.choice(["en", "fr", None]))
            for i in range(120)]
    rows += [(200, None, "en"), (201, "", None), (202, " .\n, ", "en"), (203, "new york " * 400, "en"), (203, "new york " * 400, "en"), (204, "one", "xx")]
    found = phrases.collocations(spark.createDataFrame(rows, SHAPE), 5, least, first, inside).collect()
    assert sorted(tuple(r) for r in found) == plain_collocations(rows, 5, least, first, inside)
    assert phrases.collocations(nothing).count() == 0


def test_summaries_keep_every_frequent_key_with_few_counters():
    rng = np.random.default_rng(3)
    stream = np.concatenate([rng.integers(0, 1 << 32, 60_000), np.repeat(np.arange(40), 50), np.repeat(np.arange(40, 60), 20)]).astype(np.uint32)
    rng.shuffle(stream)
    summary = phrases.FrequentKeys(least=50, capacity=2 * len(stream) // 50)
    for part in np.array_split(stream, 70):
        summary.add(*np.unique(part, return_counts=True))
    kept = summary.survivors()
    assert set(range(40)) <= set(kept.tolist()) and len(kept) < 200 and summary.capacity == 2 * len(stream) // 50
    # With far too few counters it grows instead of losing keys.
    summary = phrases.FrequentKeys(least=50, capacity=4)
    for part in np.array_split(stream, 70):
        summary.add(*np.unique(part, return_counts=True))
    assert set(range(40)) <= set(summary.survivors().tolist())


def test_counts_travel_in_small_rows_and_merge_in_any_order():
    rng = random.Random(4)
    text = "new york " * 300 + " ".join(str(rng.randrange(10**12)) for _ in range(150_000))
    texts = pa.RecordBatch.from_arrays([pa.array([text]), pa.array([7], pa.int64())], names=["text", "seed"])
    sent = list(phrases._summarise(iter([texts]), 2, 3))
    rows = [row for batch in sent for row in batch.to_pylist()]
    assert max(len(row["keys"]) for row in rows) <= 1 << 17
    rng.shuffle(rows)
    kept = [row for batch in phrases._merge(iter([pa.RecordBatch.from_pylist(rows, sent[0].schema)]), 200, 5000) for row in batch.to_pylist()]
    assert sorted(row["part"] for row in kept) == [0, 1, 2]
    # "new", "york", "new york" and "york new"
    assert sum(len(row["keys"]) // 4 for row in kept) == 4


def test_licences_are_found_where_they_are_named_or_stated(spark, nothing):
    mit = next(text for label, text in license_scan.NOTICES if label == "mit" and len(text) > 99)
    reworded = mit.replace("free of charge, ", "").replace("deal in", "deal freely in")
    rng = random.Random(2)
    noise = " ".join(rng.choice(mit.split()) for _ in range(3000))
    texts = [
        "Released under the MIT License. mit-LICENSE, Apache License 2.0", "CC BY-NC 4.0, and the GNU General\nPublic License", f"intro {mit} outro",
        f"{noise[:300]} {reworded} {noise[:200]}", noise, None, "", "one", "the license of mit", "gnu general public", "é mit licenseé", mit[:len(mit) // 2]]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], SHAPE)
    found = {r.doc_id: r for r in license_scan.scan_licenses(docs).collect()}
    base = {label: phrase.split() for label, phrase in license_scan.PHRASES}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        places = [(at, label) for label, p in base.items() for at in range(len(words)) if words[at:at + len(p)] == p]
        r = found[i]
        assert (r.n_words, r.n_phrases, r.phrase_labels) == (len(words), len(places), ",".join(sorted({label for _, label in places})))
        assert (r.first_word, r.last_word) == ((min(places)[0], max(places)[0]) if places else (None, None))
    assert [found[i].labels for i in range(12)] == ["apache,mit", "cc-by,cc-by-nc,gpl", "mit", "mit", *[""] * 8]
    assert found[2].score == 1 and 0.8 <= found[3].score < 1 and found[4].score == 0
    assert license_scan.scan_licenses(nothing).count() == 0


def test_aligned_groups_stand_for_the_same_bytes(spark, nothing):
    import sentencepiece
    from tokenizers import Tokenizer
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    texts = ["Tokenizers differ, e.g. in unbelievably long words.", " two  spaces\n\n", "日本語 🎉 é", "<|endoftext|> <s> </s>", None, "", "a ▁ b", "antidisestablishmentarianism " * 300,
             "Tokenizers differ", "Tokenizers differ"]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], SHAPE).withColumn("N_A", F.lit("a clashing name"))
    aligned = token_alignment.align_tokens(docs, definition, model)
    found = {r.doc_id: r for r in token_alignment.weigh_links(aligned, token_alignment.count_links(aligned)).collect()}
    links = {r.doc_id: [divmod(x, 1 << 32) for x in r.links] for r in aligned.collect()}
    count = Counter(x for row in links.values() for x in row)
    best = {b: max(n for (_, other), n in count.items() if other == b) for _, b in count}
    a_side, b_side = Tokenizer.from_str(definition), sentencepiece.SentencePieceProcessor(model_proto=model)
    a_side.encode_special_tokens = True
    for i, text in enumerate(texts):
        r = found[i]
        if not text or "▁" in text:
            assert (r.n_a, r.n_b, r.groups, r.n_best, r.count_sum) == (0, 0, "", 0, 0)
            continue
        groups = [[[int(x) for x in side.split(",")] for side in g.split("|")] for g in r.groups.split(";")]
        a, b = ([x for g in groups for x in g[k]] for k in (0, 1))
        assert a == a_side.encode(f" {text}", add_special_tokens=False).ids and b == b_side.encode(text)
        assert (r.n_a, r.n_b) == (len(a), len(b)) and links[i] == [(x[-1], y[-1]) for x, y in groups]
        # Groups are as small as can be: no ends meet inside one.
        raw = token_alignment.Aligner(definition, model) if i == 0 else raw
        ends = [set(np.cumsum(lengths[ids]).tolist()) for lengths, ids in ((raw.a_lengths, a), (raw.b_lengths, b))]
        assert len(ends[0] & ends[1]) == len(groups)
        assert r.n_best == sum(count[x] == best[x[1]] for x in links[i]) and r.count_sum == sum(count[x] for x in links[i])
    assert token_alignment.align_tokens(nothing, definition, model).count() == 0
