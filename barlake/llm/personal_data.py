"""Find personal data in texts, also where it is disguised, and say where it stands.

Plain identifiers are found in the text as it is (``plain_spans``). Disguised ones are found by
small transducers that rewrite the text and keep, for every character they put out, the range of
source characters it came from:

* look-alike characters (Cyrillic, Greek, full-width, mathematical ...) become the ASCII
  characters they imitate, and invisible ones vanish;
* digits spelled as words, in English, German, French or Spanish, become digits where several
  follow each other;
* "name (at) host (dot) org" and "name at host dot org" become addresses, as do the forms of the
  other three languages, such as "name arroba host punto es".

The same detectors then run over the rewritten text, and their spans are mapped back, so every
span, disguised or not, counts code points of the source text.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from itertools import accumulate
from typing import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm.tables import map_batches
from barlake.session import read_table

KINDS = ["email", "ip", "card", "phone"]

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
HOST = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"[0-9](?:[ -]?[0-9]){13,}+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NOT_DIGIT = re.compile(r"[^0-9]+")

Span = tuple[int, int, int]  # start, kind's place in KINDS, end


def _emails(text: str) -> Iterator[Span]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL_PART:
            start -= 1
        host = HOST.match(text, at + 1) if start < at else None
        if host:
            done = host.end()
            yield start, 0, done
        at = text.find("@", max(done, at + 1))


def _passes_luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def plain_spans(text: str) -> list[Span]:
    """Identifiers written plainly, by start and then kind; those of one kind never overlap."""
    found = list(_emails(text))
    for m in ADDRESS.finditer(text):
        parts = [p.lstrip("0") for p in m.groups()]
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in parts):
            found.append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        digits = NOT_DIGIT.sub("", m[0])
        if 14 <= len(digits) <= 19 and _passes_luhn(digits):
            found.append((m.start(), 2, m.end()))
    if "+" in text:
        for m in PHONE.finditer(text):
            if 10 <= len(NOT_DIGIT.sub("", m[0])) <= 15:
                found.append((m.start(), 3, m.end()))
    return sorted(found)


# Letters of other scripts and the ASCII letters they look like.
LOOK_ALIKES = dict(zip(
    "АВЕКМНОРСТХУІЈЅаеорсухіјѕԁһԛԝΑΒΕΖΗΙΚΜΝΟΡΤΥΧονιαρ",
    "ABEKMHOPCTXYIJSaeopcyxijsdhqwABEZHIKMNOPTYXoviap",
))
INVISIBLE = frozenset("­​‌‍⁠﻿")

# The digits from 0 to 9 in English, German, French and Spanish, and the English "oh".
SPELLED = {w: str(d) for words in (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
) for d, w in enumerate(words.split())} | {"oh": "0"}
_WORDS = "|".join(sorted(SPELLED.keys() - {"un"}, key=len, reverse=True))
# "un" is mostly an article: it counts next to another spelled digit only, not after a plain number.
_WORDS += rf"|(?<=[a-z] )un|un(?=[ ,-]{{1,2}}(?:{_WORDS}))"
_DIGIT = rf"(?:{_WORDS}|[0-9]+)"
SPELLED_RUN = re.compile(rf"(?<![A-Za-z0-9])\+?{_DIGIT}(?:(?:[ ,-]|, )?(?<![a-z](?=[a-z])){_DIGIT}){{5,}}(?![A-Za-z0-9])", re.I)
SPELLED_WORD = re.compile(_WORDS, re.I)

_AT = r"\s*[(\[{<]\s*(?:at|ät|arobase|arroba|@)\s*[)\]}>]\s*"
_DOT = r"\s*[(\[{<]\s*(?:dot|punkt|point|punto|\.)\s*[)\]}>]\s*"
# Endings that make "name at host dot org" an address: common generic ones and those of countries.
ENDING = "|".join("""com org net edu gov mil int info biz mobi aero coop asia dev app xyz tech gmbh wiki
ac ae af ag ai al ao aq ar au aw ax az ba bb bd bf bg bh bi bj bm bn bo br bs bt bv bw bz ca cc cd cf cg ch ci ck cl
cm cn co cr cu cv cw cx cy cz de dj dk dm dz ec ee eg er es et eu fi fj fk fm fo fr ga gb gd ge gf gg gh gi gl gm gn
gp gq gr gs gt gu gw gy hk hm hn hr ht hu ie il im io iq ir je jm jo jp ke kg kh ki km kn kp kr kw ky kz la lb lc li
lk lr ls lt lu lv ly ma mc md mg mh mk ml mm mn mo mp mq mt mu mv mw mx mz na nc ne nf ng ni nl np nr nu nz om pa pe
pf pg ph pk pl pn pr ps pt pw py qa re ro rs ru rw sa sb sc sd se sg sh si sj sk sl sm sn sr ss st su sv sx sy sz tc
td tf tg th tj tk tl tm tn tr tt tv tw tz ua ug uk us uy uz va vc ve vg vi vn vu wf ws ye yt za zm zw""".split())
# Endings that are also words, as in "the dot in the middle", need more: the address ends its
# clause, has further parts or marks, or follows a word such as "mail".
WORD_ENDING = "|".join("""ad am as at be by do gy id in is it me mr ms my no pm so to
name pro online site shop store cloud blog page news live life world club group space website""".split())
NOT_HOST = "(?!(?:the|an?|this|that|these|those|each|every|any|one|my|your|his|her|its|our|their) )"
CUE = "|".join(f"(?<={cue} )" for cue in ("mail", "mail:", "mail to", "mail me", "contact", "write to", "address", "address:", "address is"))
# An address has few parts; the bounds keep the search linear.
DISGUISED = re.compile(
    rf"(?<![A-Za-z0-9._%+-])(?:({CUE}|(?=[A-Za-z%+-]*[0-9_.]|[A-Za-z%+-]+{_DOT}|[A-Za-z%+-]+ dot ))|)"
    rf"[A-Za-z0-9_%+-]++(?:(?:\.|{_DOT}| dot )[A-Za-z0-9_%+-]++){{0,9}}+"
    rf"(?:(?:{_AT}|@)[A-Za-z0-9-]++(?:(?:{_DOT}|\.| dot )[A-Za-z0-9-]++){{1,9}}"
    rf"| at [A-Za-z0-9-]++(?:(?:{_DOT}| dot )[A-Za-z0-9-]++){{0,9}}(?:{_DOT}| dot )(?:{ENDING})(?![A-Za-z0-9-])"
    rf"| at {NOT_HOST}[A-Za-z0-9-]++(?:(?:{_DOT}| dot )([A-Za-z0-9-]++)){{0,9}}(?:{_DOT}| dot )(?:{WORD_ENDING})(?![A-Za-z0-9-])"
    r"(?(1)|(?(2)|(?=\s*(?:[.,;:!?)\]>\"']|\n|\Z)))))", re.I)
AT_OR_DOT = re.compile(rf"({_AT}| at )|({_DOT}| dot )", re.I)
HAS_DOT = re.compile(r"[(\[{<]\s*(?:at|ät|arobase|arroba|@|dot|punkt|point|punto|\.)\s*[)\]}>]| dot ", re.I)
# Words for "at" and "dot" that only stand together in a spelled-out address.
FOREIGN = re.compile("|".join(
    rf"(?<![A-Za-z0-9._%+-])[A-Za-z0-9_%+-]++(?:(?:\.| {dot} )[A-Za-z0-9_%+-]++){{0,9}}+"
    rf" {at} [A-Za-z0-9-]++(?: {dot} [A-Za-z0-9-]++){{0,8}} {dot} (?:{ENDING}|{WORD_ENDING})(?![A-Za-z0-9-])"
    for at, dot in (("at", "punkt"), ("arobase", "point"), ("arroba", "punto"))), re.I)
FOREIGN_AT_OR_DOT = re.compile(" (at|arobase|arroba) | (punkt|point|punto) ", re.I)
HAS_FOREIGN = re.compile(" arobase | arroba | punkt ")
HAS_SPELLED = re.compile(
    rf"\b(?:{_WORDS})(?:[ ,-]{{1,2}}(?:{_WORDS})|[ ,-]{{0,2}}[0-9])|[0-9][ ,-]{{0,2}}(?:{_WORDS})")


class Rewritten:
    """A text under rewriting, with the source range of each of its characters."""

    def __init__(self, text: str):
        self.text = text
        self.start = range(len(text))
        self.end = range(1, len(text) + 1)

    def put(self, parts: list[tuple[int, int, str]]) -> None:
        """Replace the given ranges (ascending, apart) by the given strings."""
        text, start, end, at = [], [], [], 0
        for a, b, new in parts:
            text += [self.text[at:a], new]
            start += self.start[at:a]
            end += self.end[at:a]
            if new:
                start += [self.start[a]] * len(new)
                end += [self.end[b - 1]] * len(new)
            at = b
        self.text = "".join(text) + self.text[at:]
        self.start = start + list(self.start[at:])
        self.end = end + list(self.end[at:])


def _plain_letter(c: str) -> str:
    if c in INVISIBLE:
        return ""
    if c in LOOK_ALIKES:
        return LOOK_ALIKES[c]
    new = unicodedata.normalize("NFKC", c)
    if new.isascii() and not new.isspace():
        return new
    return str(unicodedata.digit(c)) if c.isdigit() else c


_letters: dict[str, str] = {}


def hidden_spans(text: str) -> list[Span]:
    """Identifiers that only show once the text's disguises are undone, in source positions."""
    new = Rewritten(text)
    changed = False
    if not text.isascii():
        for c in set(text):
            if ord(c) > 127 and c not in _letters:
                _letters[c] = _plain_letter(c)
        odd = {c for c in set(text) if ord(c) > 127 and _letters[c] != c}
        if odd:
            new.put([(k, k + 1, _letters[c]) for k, c in enumerate(text) if c in odd])
            changed = True
    if HAS_SPELLED.search(new.text.lower()):
        parts = []
        for run in SPELLED_RUN.finditer(new.text):
            if SPELLED_WORD.search(run[0]):
                words = list(re.finditer(rf"{_DIGIT}", run[0], re.I))
                for word, after in zip(words, [*words[1:], None]):
                    stop = after.start() if after else word.end()
                    parts.append((run.start() + word.start(), run.start() + stop,
                                  SPELLED.get(word[0].lower(), word[0])))
        if parts:
            new.put(parts)
            changed = True
    for hint, address, words in ((HAS_FOREIGN, FOREIGN, FOREIGN_AT_OR_DOT), (HAS_DOT, DISGUISED, AT_OR_DOT)):
        if hint.search(new.text if hint is HAS_DOT else new.text.lower()):
            parts = [(m.start() + x.start(), m.start() + x.end(), "@" if x[1] else ".")
                     for m in address.finditer(new.text) for x in words.finditer(m[0])]
            if parts:
                new.put(parts)
                changed = True
    if not changed:
        return []
    return [(new.start[a], kind, new.end[b - 1]) for a, kind, b in plain_spans(new.text)]


def find_spans(text: str) -> tuple[list[Span], list[Span]]:
    """(plain spans, all spans). A disguised one counts unless it lies within a plain span."""
    plain = plain_spans(text)
    starts = [a for a, _, _ in plain]
    reach = list(accumulate((b for _, _, b in plain), max))
    extra = []
    for a, kind, b in hidden_spans(text):
        before = bisect_right(starts, a)
        if not before or reach[before - 1] < b:
            extra.append((a, kind, b))
    return plain, sorted(plain + extra)


def joined(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{a}:{b}" for a, kind, b in spans)


def _finder(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, plain, all_ = [[] for _ in KINDS], [], []
        for text in batch.column(1):
            base, spans = find_spans(text.as_py() or "")
            for kind, column in enumerate(counts):
                column.append(sum(s[1] == kind for s in base))
            plain.append(joined(base))
            all_.append(joined(spans))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *[pa.array(c, pa.int64()) for c in counts],
             pa.array(plain, pa.string()), pa.array(all_, pa.string())],
            names=["doc_id", *[f"n_{k}" for k in KINDS], "plain", "spans"])


def find_personal_data(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, the number of plain spans per kind, ``plain`` and ``spans``.

    ``plain`` lists the plainly written identifiers and ``spans`` these and the disguised ones,
    as ``kind:start:end`` joined by commas, in code points, the end exclusive. Null and empty
    texts have none. Repeated rows and rows without an id are kept as they are.
    """
    return documents.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).transform(map_batches,
        _finder, "doc_id bigint, " + ", ".join(f"n_{k} bigint" for k in KINDS) + ", plain string, spans string")


def corpus_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document, the plain spans as a digest."""
    found = find_personal_data(read_table(spark, folder, "documents"))
    return found.select("doc_id", *[f"n_{k}" for k in KINDS],
                        F.sha2(F.col("plain"), 256).alias("base_sha256"), "spans")
