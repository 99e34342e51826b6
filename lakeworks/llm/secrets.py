"""Finding credentials in texts by patterns and by tests of randomness.

Patterns find assignments to names such as ``password``, access key ids and long hex
strings.  Other strings are judged by how they look: keys are drawn at random from
the alphabet of their encoding, while names, words and numbers are not.  For every
long string, the encoding is inferred and three tests look for departures from
randomness (chi-squared for an even use of the alphabet, the number of runs above and
below its middle, and the correlation of neighbours).  A string that passes them has
a p-value for being ordinary text all the same: its chance by the character pairs of
ordinary strings, divided by its chance as a random key, which is small for short keys
too.  Per document, the Benjamini-Hochberg procedure with weights in proportion to
length picks the strings to report, so that few of them are false however many strings
a text has.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from lakeworks.session import ship_package

ASSIGNMENT = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
KINDS = ("assign", "access", "hex", "random")

#: A long string with its padding; what follows the "=" of an assignment is a string of its own.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{20,}={0,6}")
#: Chance at which a test calls a random string not random, and the share of false reports.
REJECT, FALSE_SHARE = 0.001, 0.01
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|[0-9]+")
#: Encodings, smallest first.
ALPHABETS = (
    "0123456789abcdef",
    "0123456789ABCDEF",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "abcdefghijklmnopqrstuvwxyz0123456789",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_",
)
#: How rare the letters a to z are at the start of a word (first group) and after each letter
#: from a to z, as -10 log10 of their shares in base 36.  Counted in program code and in
#: made-up prose with the letter habits of English, French, German and Spanish.
_RARITY = (
    "cgceadigdqmefdddnc9ahifpsr mgcdkohpdvkac9mgvab8ejnnly aoil7squdbv6ppbjvegnausver bvkq9pt7eyccoq7qsgl9fsvzny bkpe5okj8swesiarwfdfesmqkx "
    "cmecgilngxrag9jhl7abljmemp apmkccmp6wrdqo8qu9gebtpxks dloq4sgdbvqeldgowd9fcmnvun 6iot5wpgazoipgapwffckpkzuq hjdgdigsnyqcd59irgbaxiulzj "
    "8nin3nnnjnjnnn9knngmannnmn fnkk3mioarqeqfkjpjbmipdslr bnph68uw9yubspbmzqefesszcw 8fro4tvvdyskgoa9ysglgxwypy bkda9i9jexliohbmqkc8ijmzss "
    "khecnikyhwkgd5hev8eeakhowu 7tml8humezrbsr9dv9jahoryfz oonnoppopppkpmpnnjko1poppp amii5ogkbylkhcanwdcchlmzit gqep5rocctmknnefqnb7evnxkz "
    "bnkm8ou68zqjondlwbffcsnxgl ghim8ijpgztbd9hdq8caqpsezu 5qqt3qsr9uusnoiruqrsttqtuu aspjdqt56uujofdqvbfprsmrvu dp7obmrnbsshishalij5plrmhr "
    "hhklcnohdssfgce6sh97olfrpp ejhl4nkkankhilfjmkij7mopmk"
).split()
#: Shares of small letters, capitals, digits and signs after each of these, as in program code but
#: with more digits, which file names and links have.
_NEXT_CLASS = ((0.89, 0.03, 0.01, 0.07), (0.28, 0.62, 0.02, 0.08), (0.08, 0.05, 0.67, 0.2), (0.62, 0.18, 0.07, 0.13))
#: Share of letters that follow no habit, as in abbreviations and names.
_ODD_LETTERS = 0.1


def _pair_chances() -> dict[tuple[str, str], float]:
    """Log10 of the chance of a character after another in ordinary strings."""
    kind = lambda c: 0 if c.islower() else 1 if c.isupper() else 2 if c.isdigit() else 3
    known, chances = ALPHABETS[-1] + "+/", {}
    for a in known:
        for b in known:
            share = _NEXT_CLASS[kind(a)][kind(b)]
            if b.isalpha():
                begins = not a.isalpha() or (a.islower() and b.isupper())
                rarity = _RARITY[0 if begins else ord(a.lower()) - 96][ord(b.lower()) - 97]
                share *= (1 - _ODD_LETTERS) * 10 ** (-int(rarity, 36) / 10) + _ODD_LETTERS / 26
            else:
                share /= 10 if b.isdigit() else 4
            chances[a, b] = math.log10(share)
    return chances


_CHANCES = _pair_chances()


def _above(z: float) -> float:
    """Chance that a standard normal value exceeds ``z``."""
    return math.erfc(z / math.sqrt(2)) / 2


def ordinary_p(text: str) -> float:
    """P-value for ``text`` being an ordinary string; 1 if any test calls it not random."""
    text = text.rstrip("=")
    used = set(text)
    alphabet = next((a for a in ALPHABETS if used <= set(a)), None)
    if alphabet is None or len(text) < 2 or _WORD.fullmatch(text):
        return 1.0
    n, k = len(text), len(alphabet)
    chi = k / n * sum(c * c for c in Counter(text).values()) - n
    spread = math.sqrt(2 * (k - 1) * (n - 1) / n)
    values = [alphabet.index(c) - (k - 1) / 2 for c in text]
    high = [v > 0 for v in values]
    ups = sum(high)
    expected = 1 + 2 * ups * (n - ups) / n
    deviation = math.sqrt(max((expected - 1) * (expected - 2) / (n - 1), 1e-9))
    runs = 1 + sum(a != b for a, b in zip(high, high[1:], strict=False))
    serial = sum(a * b for a, b in zip(values, values[1:], strict=False)) / (sum(v * v for v in values) or 1.0) * math.sqrt(n)
    tests = (_above((chi - (k - 1)) / spread), 2 * _above(abs(runs - expected) / deviation), 2 * _above(abs(serial)))
    if min(tests) * len(tests) < REJECT:
        return 1.0
    # By Markov's inequality, ordinary strings have a ratio below p in a share of p at most.
    ordinary = sum(_CHANCES[pair] for pair in zip(text, text[1:], strict=False))
    return 10 ** min(0.0, ordinary + (n - 1) * math.log10(k))


def random_strings(text: str) -> list[tuple[int, int]]:
    """Spans of the strings reported as random keys."""
    found = [(m.span(), ordinary_p(m[0])) for m in CANDIDATE.finditer(text) if not _WORD.fullmatch(m[0])]
    if not found:
        return []
    mean = sum(b - a for (a, b), _ in found) / len(found)
    ranked = sorted((p * mean / (b - a), (a, b)) for (a, b), p in found if p < 1)
    last = max((i for i, (p, _) in enumerate(ranked, 1) if p <= FALSE_SHARE * i / len(found)), default=0)
    return [span for _, span in ranked[:last]]


def secret_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, number of the kind in ``KINDS`` and end of every finding, in this order."""
    found = []
    if ":" in text or "=" in text:
        found += [(m.start(), 0, m.end()) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    found += [(a, 3, b) for a, b in random_strings(text)]
    return sorted(found)


SPANS = ArrayType(StructType().add("kind", StringType()).add("start", LongType()).add("end", LongType()))
_ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def find_secrets(docs: DataFrame, text_column: str = "text", spans_column: str = "secrets") -> DataFrame:
    """``docs`` with one more column: the spans of all secrets in the whole text.

    A span has ``kind``, ``start`` and ``end`` (in code points, end exclusive), ordered
    by start and kind; a text may have overlapping spans of different kinds.  Null and
    empty texts have an empty list.  A column that is already named ``spans_column`` is
    replaced.
    """
    ship_package(docs.sparkSession)
    docs = docs.drop(spans_column)
    place = docs.columns.index(text_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in secret_spans(x.as_py() or "")] for x in batch.column(place)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(spans, _ARROW_SPANS)], [*batch.schema.names, spans_column])

    return docs.mapInArrow(run, StructType([*docs.schema, StructField(spans_column, SPANS)]))


def mask(text: str, spans: list[tuple[int, int]], by: str) -> str:
    """``text`` with every span replaced; overlapping spans are replaced once."""
    out, at = [], 0
    for a, b in sorted(spans):
        if a >= at:
            out += [text[at:a], by]
        at = max(at, b)
    return "".join([*out, text[at:]])


def mask_secrets(docs: DataFrame, text_column: str = "text", by: str = "<secret>") -> DataFrame:
    """``docs`` with every secret in the texts replaced; other columns and null texts stay as they are."""
    ship_package(docs.sparkSession)
    place = docs.columns.index(text_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [x and mask(x, [(a, b) for a, _, b in secret_spans(x)], by) for x in batch.column(place).to_pylist()]
            columns = [pa.array(texts, pa.string()) if i == place else c for i, c in enumerate(batch.columns)]
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

    return docs.mapInArrow(run, docs.schema)
