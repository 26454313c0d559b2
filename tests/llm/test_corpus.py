"""Corpus operators against brute-force versions, exact round trips and held-out accuracy.

All texts here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from barlake.llm import (decontamination, language, main_text, mixing, near_copies, personal_data,
                         quality, repeats, token_files, toxicity)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, lang string, source string, _id int, size string"


@pytest.fixture(scope="module")
def texts():
    """Copies, edited copies, nulls, empty and long texts, odd white space; extra clashing columns."""
    rng = random.Random(4)
    words = [f"w{k}" for k in range(400)] + ["The", "the", "émigré", "x", "<|endoftext|>"]
    base = [" ".join(rng.choices(words, k=rng.choice([1, 2, 3, 30, 60, 200]))) for _ in range(60)]
    edited = []
    for text in base[:30]:
        own = text.split()
        for _ in range(len(own) // 60):
            own[rng.randrange(len(own))] = "new"
        edited.append(" ".join(own))
    odd = [None, "", " \n\t ", "one word", "a  b\x0bc", " ".join(words * 40), "x " * 300]
    return base + edited + base[:20] + odd + odd


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(k, t, ("en", None)[k % 2], (None, "a", "b")[k % 3], 0, "") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df):
    return {r[0]: tuple(r)[1:] for r in df.collect()}


@pytest.mark.parametrize("n, threshold", [(3, 0.9), (5, 0.8)])
def test_near_copies_match_all_pairs(documents, texts, n, threshold):
    def grams(text):
        w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(w[k: k + n]) for k in range(max(1, len(w) - n + 1))} if w else set()

    sets = [grams(t) for t in texts]
    root, links = list(range(len(sets))), Counter()
    for j, b in enumerate(sets):
        for i, a in enumerate(sets[:j]):
            if a and len(a & b) >= threshold * len(a | b) - 1e-9:
                links[i] += 1
                links[j] += 1
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    expected = {k: (len(s), root[k], links[k]) for k, s in enumerate(sets)}
    assert by_id(near_copies.near_copies(documents, n, threshold)) == expected


def test_blocks_of_a_large_group_lose_no_link(documents, monkeypatch):
    whole = by_id(near_copies.near_copies(documents, 3, 0.9))
    monkeypatch.setattr(near_copies, "BLOCK_GRAMS", 100)
    assert by_id(near_copies.near_copies(documents, 3, 0.9)) == whole


@pytest.mark.parametrize("window, start", [(20, None), (20, 5), (7, 2)])
def test_repeated_windows_match_a_plain_scan(documents, texts, window, start):
    seen, expected = set(), {}
    for k, text in enumerate(texts):
        words = WORD.findall(text or "")
        gone = set()
        for at in range(len(words) - window + 1):
            key = tuple(words[at: at + window])
            if key in seen:
                gone.update(range(at, at + window))
            seen.add(key)
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        expected[k] = len(words), len(gone), kept
    assert by_id(repeats.remove_repeats(documents, window, start)) == expected


def test_a_mix_meets_its_budgets_exactly(documents, texts):
    rows = mixing.mix_sources(documents, (5, 2, 1), 1.5).collect()
    assert {r["doc_id"]: r["size"] for r in rows} == {k: len(WORD.findall(t or "")) for k, t in enumerate(texts)}
    total = sum(r["size"] for r in rows)
    targets = {r["source"]: (r["target"], r["source_size"]) for r in rows}
    assert sum(t for t, _ in targets.values()) == pytest.approx(1.5 * total)
    for source, (target, size) in targets.items():
        assert target <= 2 * size
        assert sum(r["taken"] for r in rows if r["source"] == source) == round(target)
    assert all(r["taken"] <= 2 * r["size"] for r in rows)
    again = mixing.mix_sources(documents.repartition(2), (5, 2, 1), 1.5)
    assert sorted(map(str, again.collect())) == sorted(map(str, rows))


def test_mixed_documents_keep_those_without_an_id(spark):
    rows = [(None if k % 2 else k, "w " * (k + 1), "ab"[k // 20]) for k in range(40)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    mix = mixing.mix_sources(docs, (5, 1), 1.0)
    expected = Counter()
    for r in mix.collect():
        expected[r["doc_id"], r["size"]] += int(r["taken"] / r["size"] + 0.5)
    got = Counter((r["doc_id"], len(r["text"].split())) for r in mixing.mixed_documents(docs, mix).collect())
    assert got == +expected and any(name is None for name, _ in got)


def test_token_files_hold_what_the_tokenizer_gives(documents, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    start, expected = 0, {}
    for k, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [token_files.END_ID]
        expected[k] = start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    assert by_id(token_files.encoded(documents)) == expected


def test_quality_figures(documents, texts):
    rows = {r["doc_id"]: r for r in quality.judge_quality(documents).collect()}
    for k, text in enumerate(texts):
        words = WORD.findall(text or "")
        assert rows[k]["n_words"] == len(words) and rows[k]["word_chars"] == sum(map(len, words))
        assert not (rows[k]["base_failed"] and rows[k]["kept"])


def test_disguised_personal_data_is_found_in_place():
    cases = {
        "write jane (at) example (dot) org now": "jane (at) example (dot) org",
        "write jane at mail dot example dot org now": "jane at mail dot example dot org",
        "jаne@example.org": "jаne@example.org",
        "call +1 five five five one two three four five six seven": "+1 five five five one two three four five six seven",
    }
    for text, found in cases.items():
        plain, spans = personal_data.find_spans(text)
        assert found in [text[a:b] for a, _, b in spans] and set(plain) <= set(spans)
    for text in ("look at the dot on the map", "meet at home dot he said", "one two three", ""):
        assert personal_data.find_spans(text) == ([], [])


def test_disguises_in_other_languages():
    # Addresses and numbers made up for the test.
    for text, found in [
        ("Kontakt: anna.weber at beispiel punkt de, danke", "anna.weber at beispiel punkt de"),
        ("Schreib an anna (ät) beispiel (punkt) de", "anna (ät) beispiel (punkt) de"),
        ("jean point dupont arobase exemple point fr merci", "jean point dupont arobase exemple point fr"),
        ("escribe a ana arroba ejemplo punto com punto es hoy", "ana arroba ejemplo punto com punto es"),
        ("Ruf +49 eins fünf eins zwei drei vier fünf sechs sieben acht an",
         "+49 eins fünf eins zwei drei vier fünf sechs sieben acht"),
        ("tel +33 six un deux trois quatre cinq six sept huit", "+33 six un deux trois quatre cinq six sept huit"),
        ("llama al +34 seis uno dos tres cuatro cinco seis siete ocho",
         "+34 seis uno dos tres cuatro cinco seis siete ocho"),
    ]:
        assert [text[a:b] for a, _, b in personal_data.find_spans(text)[1]] == [found], text
    for text in ("un point de vue, un point final", "at this point it ends", "el punto de vista y un punto final",
                 "drei Katzen und acht Hunde, null Vögel", "arroba es una medida antigua"):
        assert personal_data.find_spans(text) == ([], []), text
    plain, spans = personal_data.find_spans("+1 (848) 555-1373 Un homme attend")
    assert len(plain) == 1 and spans == plain


def test_disguised_addresses_of_all_countries_and_a_last_spelled_digit():
    # The names, addresses and the number are made up for the test.
    for found in ("jane at example dot ch", "jane at example dot se", "jane at mail dot example dot mx",
                  "jane at mail dot example dot it", "jane dot doe at example dot at", "jane7 at example dot in",
                  "+49 170 555 012 three"):
        text = f"Or so: {found} now"
        assert found in [text[a:b] for a, _, b in personal_data.find_spans(text)[1]], found
    for text in ("Mail jane at example dot be today", "Ask jane at example dot no.", "Ask jane at example dot it"):
        assert len(personal_data.find_spans(text)[1]) == 1, text
    for text in ("look at the dot in the middle", "aim at that dot it moves", "we met at noon dot no later",
                 "look at the dot.", "stare at the dot online.", "he came at ten dot as agreed"):
        assert personal_data.find_spans(text) == ([], []), text


def test_edited_benchmark_items_are_found(spark):
    rng = random.Random(9)
    item = [f"b{k}" for k in range(40)]
    edited = [w if k % 8 else "other" for k, w in enumerate(item)]
    noise = [f"n{k}" for k in range(3000)]
    rows = [(1, " ".join(noise[:90] + item + noise[:50])), (2, " ".join(rng.choices(noise, k=400) + edited)),
            (3, " ".join(rng.choices(noise, k=400))), (4, None), (5, ""), (6, " ".join(item).upper())]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    items = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "b1")], "item_id int, text string")
    got = by_id(decontamination.benchmark_matches(docs, items))
    assert set(got) == {1, 2, 6} and got[1][:2] == (7, 1.0) and 0.5 < got[2][1] < 1
    assert {r["doc_id"] for r in decontamination.without_leaks(docs, items).collect()} == {3, 4, 5}


@pytest.mark.parametrize("share", [0.2, 0.25, 0.3])
def test_heavily_edited_benchmark_items_are_found(spark, share):
    rng = random.Random(11)
    items = [[f"i{k}w{j}" for j in range(50)] for k in range(40)]
    rows = []
    for k, item in enumerate(items):
        changed = {int((j + 0.5) / share) for j in range(int(len(item) * share))}
        edited = [f"new{rng.random()}" if j in changed else w for j, w in enumerate(item)]
        rows.append((k, " ".join(["before"] * 30 + edited + ["after"] * 30)))
        rows.append((100 + k, " ".join(["before"] * 30 + item[:27] + ["after"] * 30)))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    table = spark.createDataFrame([(k, " ".join(i)) for k, i in enumerate(items)], "item_id int, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.benchmark_matches(docs, table).collect()}
    assert found == {(k + add, k) for k in range(40) for add in (0, 100)}
    assert decontamination.without_leaks(docs, table).count() == 0


def test_common_phrases_are_no_seeds(spark):
    rng = random.Random(2)
    phrase = "which of the following is true".split()
    items = [phrase + [f"i{k}w{j}" for j in range(30)] for k in range(20)]
    rows = [(k, " ".join(rng.choices("abcdef", k=30) + phrase)) for k in range(600)]
    rows += [(1000 + k, " ".join(item)) for k, item in enumerate(items)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    table = spark.createDataFrame([(k, " ".join(i)) for k, i in enumerate(items)], "item_id int, text string")
    [known] = decontamination._blocks(docs.select("text"), table, "item_id", "text")
    assert len(known.key) == sum(len(i) - 2 - 4 for i in items)
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.benchmark_matches(docs, table).collect()}
    assert found == {(1000 + k, k) for k in range(20)}


def test_without_labels_no_document_is_toxic(spark, documents):
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    assert toxicity.without_toxic(documents, labels).count() == documents.count()


def test_stages_keep_columns_with_names_like_their_own(documents):
    odd = documents.selectExpr("*", *[f"1 as {c}" for c in ("_word", "_mask", "_at", "_times", "_copy", "_mixed", "_unnamed")])
    assert near_copies.without_near_copies(odd).columns == odd.columns
    assert near_copies.without_near_copies(odd).count() == near_copies.without_near_copies(documents).count()
    mixed = mixing.mixed_documents(odd, mixing.mix_sources(odd, (5, 2, 1), 1.5))
    assert mixed.columns == odd.columns and mixed.count() > 0


def test_toxic_documents_are_told_from_clean_ones(spark, medium_dir):
    docs, labels = (spark.read.parquet(f"{medium_dir}/{t}.parquet") for t in ("documents", "labels"))
    learned = labels.where("doc_id % 3 <> 0")
    truth = labels.where("doc_id % 3 = 0").select("doc_id", (F.col("toxic") == 1).alias("truth"))
    judged = toxicity.toxic_documents(docs, learned).join(truth, "doc_id")
    clean, toxic = (judged.where(F.col("truth") == t).agg(F.avg(F.col("toxic").cast("int"))).first()[0]
                    for t in (False, True))
    assert clean < 0.03 and toxic > 0.5


def test_held_out_languages(spark, medium_dir):
    found = language.corpus_languages(spark, medium_dir).join(
        spark.read.parquet(f"{medium_dir}/documents.parquet").select("doc_id", "lang"), "doc_id")
    assert found.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98


def test_main_text_leaves_the_surroundings_out(spark, medium_dir):
    page = ("<html><head><title>T</title></head><body><nav><ul><li><a href='/'>Home</a></li></ul></nav>"
            "<div class=\"ad\">Buy now.</div><article><h1>A &amp; B</h1><p>First <b>bold</b>ly\n put.<p>Second."
            "</article><footer>&copy; us</footer></body></html>")
    pages = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", "")], "page_id bigint, url string, html string")
    labeller = main_text.learn_blocks(spark.read.parquet(f"{medium_dir}/pages.parquet"))
    got = by_id(main_text.extract_main_text(pages, labeller))
    assert got == {1: ("u", "A & B First boldly put. Second.", 31), 2: (None, "", 0), 3: ("u", "", 0)}


def test_long_attribute_values_stay_out_of_the_text():
    kept = "<article class='main'>kept for later</article>" * 100
    page = (f'<section><div data-html="{kept}"><p>Inside.</p></div><p title="a > b">Beside.</p></section>'
            '<p title="never closed>After.</p>')
    blocks, plain = main_text.read_blocks(page), main_text.read_blocks(
        "<section><div><p>Inside.</p></div><p>Beside.</p></section><p>After.</p>")
    assert blocks == plain and blocks.text == ["Inside.", "Beside.", "After."]


def test_only_what_an_unread_element_holds_is_left_out():
    page = ('<p>One <svg class="icon"/>two <svg width="1"><text>no</text></svg>three.</p><script>no</script>'
            "<select-menu><p>Four.</p></select-menu><title-card>Five.</title-card><svg />Six.")
    assert main_text.read_blocks(page).text == ["One two three.", "Four.", "Five.", "Six."]


def test_the_labeller_learns_from_rare_marked_pages(spark, monkeypatch):
    monkeypatch.setattr(main_text, "SAMPLE", 5)
    rows = [(k, f"<{tag}><p>Text {k}.</p></{tag}>") for k in range(300) for tag in ["article" if k % 50 == 7 else "div"]]
    pages = spark.createDataFrame(rows, "page_id bigint, html string").repartition(3)
    learned = []
    monkeypatch.setattr(main_text.Labeller, "train", lambda self, pages, answers: learned.extend(answers))
    assert main_text.learn_blocks(pages) and len(learned) == 5
    assert main_text.learn_blocks(pages.where("page_id % 50 <> 7")) is None


def test_empty_tables_give_empty_results(spark, nothing):
    items = spark.createDataFrame([], "item_id int, text string")
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    for result in (near_copies.near_copies(nothing), repeats.remove_repeats(nothing),
                   mixing.mix_sources(nothing, (5, 2, 1), 1.5), token_files.encoded(nothing),
                   quality.judge_quality(nothing), personal_data.find_personal_data(nothing),
                   decontamination.benchmark_matches(nothing, items), toxicity.toxic_documents(nothing, labels),
                   language.identify_languages(nothing, language.learn_languages(nothing))):
        assert result.count() == 0
