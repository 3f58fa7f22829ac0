"""Personal identifiers in texts, also in disguise.

Plain identifiers are found by fixed patterns: e-mail addresses, IPv4
addresses, payment card numbers with a right check digit, and international
phone numbers. Then small transducers rewrite the text and remember where each
rewritten character came from:

  1. look-alike letters, wide and foreign digits become ASCII, invisible characters go;
  2. three or more spelled digits in a row become digits, "plus" before them a sign;
  3. "(at)", "[dot]" and the like, and "name at host dot org" with a common ending, become marks.

The same patterns run over the rewritten text, and what they find is mapped back
to the source. It is added where no plain identifier of its kind lies.

Spans are in characters of the source text, end exclusive. Null and empty texts
have none. Rows are handled each for itself, so repeated rows repeat their result.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.memory import lean

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A digit run is tried from its start only: long runs take linear time and give the same matches.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def emails(text: str) -> Iterator[tuple[int, int]]:
    at, done = text.find("@"), 0
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (host := HOST.match(text, at + 1)):
            yield start, host.end()
            done = host.end()
        at = text.find("@", max(at + 1, done))


def ip_addresses(text: str) -> Iterator[tuple[int, int]]:
    for m in IP.finditer(text):
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in (part.lstrip("0") for part in m[0].split("."))):
            yield m.span()


def passes_luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def cards(text: str) -> Iterator[tuple[int, int]]:
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 12:
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and passes_luhn(digits):
                yield m.span()


def phones(text: str) -> Iterator[tuple[int, int]]:
    if "+" in text:
        for m in PHONE.finditer(text):
            if 9 <= sum("0" <= c <= "9" for c in m[0]) <= 15:
                yield m.span()


FINDERS: dict[str, Callable[[str], Iterator[tuple[int, int]]]] = {"email": emails, "ip": ip_addresses, "card": cards, "phone": phones}


def plain_spans(text: str) -> list[Span]:
    return [(kind, *span) for kind in KINDS for span in FINDERS[kind](text)]


# Letters of other scripts that look like ASCII ones.
LOOKALIKES = dict(zip("АВЕКМНОРСТУХІЈЅаеорсухіјѕԁӏΑΒΕΖΗΙΚΜΝΟΡΤΥΧοανι", "ABEKMHOPCTYXIJSaeopcyxijsdlABEZHIKMNOPTYXoavi", strict=True))
INVISIBLE = re.compile("[\u00ad\u200b-\u200f\u202a-\u202e\u2060-\u2064\ufeff]+")
# What may need the first transducer: Greek, Cyrillic, foreign digits, styled and wide forms, invisible characters.
FOREIGN = re.compile("[\u00ad\u0370-\u052f\u0660-\u0669\u06f0-\u06f9\u0966-\u096f\u200b-\u200f\u2024\u202a-\u202e\u2060-\u2064\ufe52\ufe6b\ufeff-\uff5e\U0001d400-\U0001d7ff]")

# Digits 0 to 9 as words, in English, German, French and Spanish.
DIGIT_WORDS = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
DIGIT_OF = {word: str(i) for words in DIGIT_WORDS for i, word in enumerate(words.split())} | {"oh": "0"}
DIGIT = "(?:" + "|".join(sorted(DIGIT_OF, key=len, reverse=True)) + ")"
DIGIT_RUN = re.compile(rf"\b(?:plus[ -]+)?{DIGIT}(?:[ ,.-]{{1,2}}{DIGIT}){{2,}}\b", re.IGNORECASE)
WORDS = re.compile(r"\w+")

AT = r"\s{0,3}[\[({<]\s?(?:at|ät|@|arroba|arobase)\s?[\])}>]\s{0,3}"
DOT = r"\s{0,3}[\[({<]\s?(?:dot|punkt|punto|point|\.)\s?[\])}>]\s{0,3}|\s{1,3}dot\s{1,3}"
# Without brackets, only a common ending tells an address from a sentence.
ENDINGS = "com|org|net|edu|gov|info|biz|io|dev|app|eu|uk|de|fr|es|ch|nl|example"
SPOKEN_AT = rf"\s{{1,3}}at\s{{1,3}}(?=[A-Za-z0-9-]+(?:\s{{1,3}}dot\s{{1,3}}[A-Za-z0-9-]+){{0,5}}\s{{1,3}}dot\s{{1,3}}(?:{ENDINGS})\b)"
MARKS = re.compile(rf"(?P<at>{AT}|{SPOKEN_AT})|(?P<dot>{DOT})", re.IGNORECASE)
MAYBE_MARKS = re.compile(r"[\[({<]\s?(?:at|ät|@|arroba|arobase|dot|punkt|punto|point|\.)\s?[\])}>]|\sdot\s", re.IGNORECASE)


class Rewritten:
    """A text after replacements, with the way back to its source."""

    def __init__(self, source: str, edits: list[tuple[int, int, str]]):
        parts, at, shift = [], 0, 0
        self.starts, self.edits = [], []
        for start, end, new in edits:
            parts += [source[at:start], new]
            self.starts.append(start + shift)
            shift += len(new) - (end - start)
            self.edits.append((start, end, end + shift))
            at = end
        self.text = "".join([*parts, source[at:]])

    def source_of(self, start: int, end: int) -> tuple[int, int]:
        """The source characters behind the rewritten characters [start, end)."""

        def back(at: int, side: int) -> int:
            k = bisect_right(self.starts, at) - 1
            if k < 0:
                return at + side
            first, last, new_end = self.edits[k]
            return (last if side else first) if at < new_end else last + at - new_end + side

        return back(start, 0), back(end - 1, 1)


def ascii_edits(text: str) -> list[tuple[int, int, str]]:
    edits = []
    for m in FOREIGN.finditer(text):
        c = m[0]
        digit = unicodedata.decimal(c, None)
        new = "" if INVISIBLE.match(c) else str(digit) if digit is not None else LOOKALIKES.get(c) or unicodedata.normalize("NFKC", c)
        if new != c:
            edits.append((m.start(), m.end(), new))
    return edits


def digit_edits(text: str) -> list[tuple[int, int, str]]:
    return [(m.start(), m.end(), "".join("+" if w == "plus" else DIGIT_OF[w] for w in WORDS.findall(m[0].lower()))) for m in DIGIT_RUN.finditer(text)]


def mark_edits(text: str) -> list[tuple[int, int, str]]:
    if not MAYBE_MARKS.search(text):
        return []
    return [(m.start(), m.end(), "@" if m["at"] else ".") for m in MARKS.finditer(text)]


def disguised_spans(text: str) -> list[Span]:
    """Identifiers that only show after rewriting, at their source characters."""
    steps, now = [], text
    for edits_of in (ascii_edits, digit_edits, mark_edits):
        if edits := edits_of(now):
            steps.append(Rewritten(now, edits))
            now = steps[-1].text
    if not steps:
        return []
    found = []
    for kind, start, end in plain_spans(now):
        for step in reversed(steps):
            start, end = step.source_of(start, end)
        found.append((kind, start, end))
    return found


def identifier_spans(text: str | None) -> list[tuple[str, int, int, bool]]:
    """(kind, start, end, plain) by start, then kind."""
    if not text:
        return []
    plain = plain_spans(text)
    found = [(*span, True) for span in plain]
    for kind, start, end in disguised_spans(text):
        if not any(k == kind and s < end and start < e for k, s, e in plain):
            found.append((kind, start, end, False))
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


SPANS = "array<struct<kind:string,start:bigint,end:bigint,plain:boolean>>"
SPANS_ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("plain", pa.bool_())]))


def find_identifiers(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id and spans of every row; a span's `plain` is false if it was found in disguise."""
    schema = pa.schema([("doc_id", pa.int64()), ("spans", SPANS_ARROW)])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[dict(zip(("kind", "start", "end", "plain"), s, strict=True)) for s in identifier_spans(t)] for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, SPANS_ARROW)], schema=schema)

    rows = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(lean(find), f"doc_id long, spans {SPANS}")


def span_list(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def masked(text: str | None) -> str | None:
    """The text with <EMAIL>, <IP>, <CARD> or <PHONE> in place of identifiers; overlapping ones share the first's mask."""
    parts, at = [], 0
    for kind, start, end, _ in identifier_spans(text):
        if start >= at:
            parts += [text[at:start], f"<{kind.upper()}>"]
        at = max(at, end)
    return "".join([*parts, text[at:]]) if parts else text


def mask_identifiers(docs: DataFrame, text: str = "text") -> DataFrame:
    """The same rows and columns with all identifiers in the text masked."""
    place, names = docs.columns.index(text), docs.columns

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = batch.columns
            columns[place] = pa.array([masked(t) for t in columns[place].to_pylist()], columns[place].type)
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return docs.mapInArrow(lean(mask), docs.schema)
