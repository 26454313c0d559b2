"""Quality rules against a plain version. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter
from math import log2

import pytest

from barlake.llm import quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, lang string, n_words string"


def plain_words(text):
    """Words without case and closing punctuation; those without letters and digits are empty."""
    lower = [re.sub(r"[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]
    return ["".join(c if ord(c) > 127 or c.isalnum() else "-" for c in w).rstrip("-") for w in lower]


def plain_classes(text):
    def kind(c):
        return (0 if "a" <= c <= "z" else 1 if "A" <= c <= "Z" else 2 if "0" <= c <= "9"
                else 3 if c in ".,;:'\"()-?" else 4 if ord(c) < 128 else 5)
    return Counter(kind(c) for c in "".join(WORD.findall(text or "")))


def divergence(p, q):
    p, q = [{k: v / sum(h.values()) for k, v in h.items() if v} for h in (p, q)]
    middle = {k: (p.get(k, 0) + q.get(k, 0)) / 2 for k in p | q}
    return sum(v * log2(v / middle[k]) for h in (p, q) for k, v in h.items()) / 2


def plain_figures(text):
    text = text or ""
    words = WORD.findall(text)
    lines = [x for x in text.split("\n") if WORD.search(x)]
    windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"),
            len(lines) - len(set(lines)), len(covered))


@pytest.fixture(scope="module")
def rows():
    """Three invented languages, noise, repeated lines, nulls, empty and long texts, repeated rows."""
    rng = random.Random(11)
    out = []
    for lang, common in (("aa", "ka le Mo"), ("bb", "été où ño"), ("cc", "zu x1 y-y")):
        vocabulary = common.split() + [f"{lang}{k}" for k in range(60)]
        weights = [90, 60, 40] + [1] * 60
        for _ in range(25):
            words = rng.choices(vocabulary, weights, k=rng.choice([5, 49, 50, 80, 400]))
            out.append((rng.choice([" ", "  ", "\n", " \x0b"]).join(words) + rng.choice([".", " #|", ""]), lang))
    out += [(" ".join(rng.choices([f"noise{k}%" for k in range(500)], k=120)), rng.choice(["aa", None])) for _ in range(5)]
    out += [("one line of words\n" * 30, "aa"), ("- " * 70, "aa"), (None, "aa"), ("", "bb"), (" \n\t", None)]
    out += [(" ".join(rng.choices([f"w{k}" for k in range(9000)], k=30000)), "bb")]
    return [(k, text, lang, "extra") for k, (text, lang) in enumerate(out + out[:10])]


def test_figures_distances_and_verdicts_match_a_plain_version(spark, rows):
    found = {r["doc_id"]: r for r in quality.judge_quality(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(found) == len(rows)
    words, chars = {}, {}
    for _, text, lang, _ in rows:
        if lang is not None:
            words.setdefault(lang, Counter()).update(plain_words(text))
            chars.setdefault(lang, Counter()).update(plain_classes(text))
    references = quality.language_references(spark.createDataFrame(rows, SCHEMA))
    hashed = {int(w) for w in references.common}
    # Ties at the last place may go to either word, so the plain version takes the chosen ones.
    common = {w for w in set().union(*words.values()) if w and word_hash(w) in hashed}
    for counts in words.values():
        ranked = sorted((n for w, n in counts.items() if w), reverse=True)
        least = ranked[min(quality.COMMON_WORDS, len(ranked)) - 1]
        assert {w for w, n in counts.items() if w and n > least} <= common

    def cells(counter):
        out = Counter()
        for word, n in counter.items():
            out[word if word in common else None] += n
        return out

    for k, text, _, _ in rows:
        row, figures = found[k], plain_figures(text)
        assert tuple(row[f] for f in quality.FIGURES) == figures
        classes, own = plain_classes(text), plain_words(text)
        # A character beyond ASCII counts once, whatever its bytes are.
        far_chars = min(divergence(classes, c) for c in chars.values()) if sum(classes.values()) >= 200 else 0
        far_words = min(divergence(cells(Counter(own)), cells(c)) for c in words.values()) if len(own) >= 50 else 0
        assert row["char_distance"] == pytest.approx(far_chars, abs=1e-9)
        assert row["word_distance"] == pytest.approx(far_words, abs=1e-9)
        failed = figures[0] < 50 or 100 * figures[4] > 50 * figures[0]
        assert row["base_failed"] == failed
        assert row["kept"] == (not failed and far_chars <= quality.MOST_CHAR_DISTANCE
                               and far_words <= quality.MOST_WORD_DISTANCE)


def word_hash(word):
    import numpy as np

    from barlake.llm.words import LETTER_BYTES, find_words

    data = np.frombuffer(word.encode(), np.uint8)
    return int(find_words(data, np.array([0, len(data)]), LETTER_BYTES).hashes[0])


def test_without_languages_only_the_base_rules_decide(spark, rows):
    unknown = spark.createDataFrame([(k, text, None, None) for k, text, _, _ in rows], SCHEMA)
    assert quality.judge_quality(unknown).where("kept = base_failed").count() == 0
