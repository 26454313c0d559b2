"""Periodic runs against the definition, applied to every stretch. All texts are made up."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from barlake.llm import periodic_runs


def plain_runs(words, shortest=24):
    """All (start, length, period), by comparing every word with the one a lag later."""
    found = {}
    for lag in range(1, len(words) // 3 + 1):
        start = 0
        for i in range(len(words) - lag + 1):
            if i == len(words) - lag or words[i] != words[i + lag]:
                if i - start + lag >= max(shortest, 3 * lag):
                    found.setdefault((start, i + lag), lag)
                start = i + 1
    return sorted((s, e - s, p) for (s, e), p in found.items())


def collapsed(words, runs):
    gone = {i for s, n, p in runs for i in range(s + p, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def texts():
    rng = random.Random(3)
    out = [None, "", " \n", "x " * 23, "x " * 24, "a b " * 12 + "a", "x y " * 400 + "z " * 30]
    for k in range(150):
        alphabet = [f"w{i}" for i in range(rng.choice([2, 3, 9, 40]))]
        words = []
        for _ in range(rng.randint(1, 5)):
            words += rng.choices(alphabet, k=rng.randint(0, 40))
            words += (rng.choices(alphabet, k=rng.randint(1, 30)) * 6)[: rng.randint(1, 150)]
        out.append(rng.choice([" ", "\n", "\t ", "\x0b"]).join(words))
    return out + out[-3:]


def test_runs_match_the_definition(spark):
    rows = [(k, t, [1], "") for k, t in enumerate(texts())]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, runs array<int>, best string")
    found = {r.doc_id: r for r in periodic_runs.collapse_runs(documents).collect()}
    digest = {r.doc_id: r for r in periodic_runs.runs_digest(documents).collect()}
    several = 0
    for doc_id, text, *_ in rows:
        words = (text or "").split()
        runs = plain_runs(words)
        several += len(runs) > 1
        assert [tuple(r) for r in found[doc_id].runs] == runs
        assert found[doc_id].text == collapsed(words, runs)
        row = digest[doc_id]
        best = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=(None,) * 3)
        assert (row.n_runs, row.start, row.length, row.period) == (len(runs), *best)
        assert row.exponent_milli == (1000 * best[1] // best[2] if runs else None)
        listed = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
        assert row.runs_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert row.collapsed_sha256 == hashlib.sha256(found[doc_id].text.encode()).hexdigest()
    assert several > 10


def test_lags_scanned_in_several_goes(monkeypatch):
    monkeypatch.setattr(periodic_runs, "PROBES", 50)
    for text in texts():
        _, words = np.unique((text or "").split(), return_inverse=True)
        hashes = periodic_runs.mix(words.astype(np.uint64) + np.uint64(1))
        found = periodic_runs.find_runs(hashes, np.zeros(len(words), int), 24) if len(words) else ([],) * 3
        assert [tuple(map(int, r)) for r in zip(*found)] == plain_runs(words.tolist())


def test_splitting_ends_where_every_word_is_frequent():
    codes = np.array([1, 2] * 12 + [7] + [3] * 30 + [9, 9] + [4, 5, 6] * 2)
    starts, lengths = periodic_runs.surviving_segments(codes, np.zeros(len(codes), int), 24)
    assert sorted(zip(starts.tolist(), lengths.tolist())) == [(0, 24), (25, 30)]


def test_no_documents(spark):
    nothing = spark.createDataFrame([], "doc_id bigint, text string")
    assert periodic_runs.runs_digest(nothing).count() == 0
