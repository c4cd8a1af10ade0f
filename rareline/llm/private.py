"""Personal data in texts, found by exact forms and by weak supervision.

Email addresses, IP addresses, payment cards and international phone numbers in
their exact forms are always reported. Other ways of writing them (``ann [at]
site [dot] org``, phone numbers without a country code, cards grouped by dots,
long IP addresses) are candidates. Labelers vote on every span: its format, lists
of known names and prefixes, the words before it, and other personal data close
by. Expectation-maximisation estimates from the votes of the whole table how far
each labeler can be trusted, and the resulting chances teach a span classifier,
which decides about the candidates.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rareline.sources.storage import materialize
from rareline.sources.tables import load_table

KINDS = ("email", "ip", "card", "phone")
#: Spans that the classifier learns from at most; they are collected to the driver.
TRAINING_SPANS = 20_000
#: Chance from which a candidate is reported.
LEAST_CHANCE = 0.9
_FEATURES = 1 << 12
_CONTEXT = 40
_NEAR = 200

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_AT = re.compile(r" ?[\[({<] ?(?:at|arroba|@) ?[\])}>] ?", re.IGNORECASE)
_SPELLED_DOMAIN = re.compile(
    r"[A-Za-z0-9-]{1,63}(?:(?: ?[\[({<] ?(?:dot|punkt|punto|point|\.) ?[\])}>] ?|\.)[A-Za-z0-9-]{1,63})+", re.IGNORECASE
)
_LONG_IP = re.compile(r"(?<![0-9A-Fa-f:])(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}(?![0-9A-Fa-f:])")
_OTHER_CARD = re.compile(r"(?<![0-9])[0-9]{4}(?:[./_  ][0-9]{4}){3}(?![0-9])")
_OTHER_PHONE = re.compile(r"(?<![\w+.(-])(?:\([0-9]{2,5}\)|[0-9]{2,5})(?:[ ./-]{1,2}[0-9]{2,5}){2,5}(?![\w-])")

#: Ends of domain names, the first digits of card issuers, and cue words.
_DOMAIN_ENDS = frozenset("com org net edu gov info io de fr es it nl uk eu us ca ch at example test".split())
_ISSUERS = ("2", "34", "37", "4", "5", "6")
_RESERVED = ("0.", "10.", "127.", "192.168.", "255.")
_CUES = {
    "email": "email e-mail mail contact write correo courriel kontakt".split(),
    "ip": "ip address host server login adresse".split(),
    "card": "card visa mastercard amex credit debit karte carte tarjeta".split(),
    "phone": "phone tel telephone call mobile cell fax telefon telefono appel anruf".split(),
}
_OTHER_CUES = frozenset("order invoice isbn version serial ref id no nr page article date sku part build".split())


def emails(text: str) -> Iterator[tuple[int, int]]:
    free = 0
    while (at := text.find("@", free)) >= 0:
        start = free + len(text[free:at].rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        free = domain.end() if domain else at + 1
        if domain:
            yield start, free


def _small(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) < 4 and int(part or 0) <= 255


def ips(text: str) -> Iterator[tuple[int, int]]:
    return (m.span() for m in _IP.finditer(text) if all(map(_small, m[0].split("."))))


def _digits(text: str) -> str:
    return re.sub("[^0-9]+", "", text)


def passes_luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    values = [int(d) for d in reversed(digits)]
    return sum(values[::2] + [2 * v - 9 * (v > 4) for v in values[1::2]]) % 10 == 0


def cards(text: str) -> Iterator[tuple[int, int]]:
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 16:
            digits = _digits(m[0])
            if 16 <= len(digits) <= 19 and passes_luhn(digits):
                yield m.span()


def phones(text: str) -> Iterator[tuple[int, int]]:
    return (m.span() for m in _PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15)


def _spelled_emails(text: str) -> Iterator[tuple[int, int]]:
    free = 0
    for mark in _AT.finditer(text):
        low = max(free, mark.start() - 64)  # a name before the sign has at most 64 characters
        start = low + len(text[low : mark.start()].rstrip(_LOCAL))
        domain = _SPELLED_DOMAIN.match(text, mark.end())
        if start < mark.start() and domain:
            free = domain.end()
            yield start, free


_EXACT = dict(zip(KINDS, (emails, ips, cards, phones), strict=True))
_OTHER = {
    "email": _spelled_emails,
    "ip": lambda text: (m.span() for m in _LONG_IP.finditer(text)),
    "card": lambda text: (m.span() for m in _OTHER_CARD.finditer(text) if passes_luhn(_digits(m[0]))),
    "phone": lambda text: (m.span() for m in _OTHER_PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 14),
}


class Span(NamedTuple):
    """A stretch of a text that is, or may be, personal data."""

    kind: str
    start: int
    end: int
    exact: bool
    votes: str
    features: list[int]


def _format_vote(kind: str, value: str) -> int:
    if kind == "email":
        return 1 if value[-2:].isalpha() else -1
    if kind == "phone":
        groups = [len(g) for g in re.findall("[0-9]+", value)]
        return 1 if value[0] in "+(" or value.startswith("00") or groups[-2:] == [3, 4] else -1 if len(set(groups)) == 1 else 0
    return 1 if kind == "card" or ":" in value or value.count(".") == 3 else 0


def _list_vote(kind: str, value: str) -> int:
    if kind == "email":
        return 1 if re.split("[^a-z]+", value.lower().rstrip(")]}> "))[-1] in _DOMAIN_ENDS else 0
    if kind == "card":
        return 1 if _digits(value).startswith(_ISSUERS) else -1
    if kind == "ip":
        return -1 if value.startswith(_RESERVED) else 0
    return 1 if value.startswith(("+", "00")) else 0


def _context_vote(kind: str, before: list[str]) -> int:
    return 1 if any(w in _CUES[kind] for w in before) else -1 if any(w in _OTHER_CUES for w in before) else 0


def _features(kind: str, value: str, before: list[str]) -> list[int]:
    """Hashed features: the span's shape, piece by piece, and the words before it."""
    shape = re.sub("[a-z]+", "a", re.sub("[A-Z]+", "A", re.sub("[0-9]", "9", value[:64])))
    found = {f"{kind}"} | {f"{kind} {shape[i : i + 4]}" for i in range(len(shape))} | {f"{kind} <{w}" for w in before[-3:]}
    return sorted({zlib.crc32(f.encode()) % _FEATURES for f in found})


def spans_of(text: str) -> list[Span]:
    """All exact spans and all candidates of a text, with votes and features.
    Candidates that touch an exact span, or an earlier candidate, are left out."""
    exact = [(k, a, b) for k in KINDS for a, b in _EXACT[k](text)]
    starts, ends = (np.sort([s[i] for s in exact]) for i in (1, 2)) if exact else (np.zeros(0), np.zeros(0))
    others, free = [], 0
    for a, b, k in sorted((a, b, k) for k in KINDS for a, b in _OTHER[k](text)):
        # Spans that start before b, less those that end by a, overlap [a, b).
        if a >= free and np.searchsorted(starts, b) == np.searchsorted(ends, a, side="right"):
            others.append((k, a, b))
            free = b
    out = []
    for place, (kind, a, b) in enumerate(exact + others):
        before = re.findall(r"[^\W\d_][\w-]*", text[max(0, a - _CONTEXT) : a].lower())
        value = text[a : min(b, a + 400)]
        near = np.searchsorted(starts, b + _NEAR) - np.searchsorted(ends, a - _NEAR) > (place < len(exact))
        votes = (_format_vote(kind, value), _list_vote(kind, value), _context_vote(kind, before), int(near))
        out.append(Span(kind, a, b, place < len(exact), "".join("-0+"[v + 1] for v in votes), _features(kind, value, before)))
    return out


_SPAN = "struct<kind: string, start: int, end: int, exact: boolean, votes: string, features: array<int>>"


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.struct(
        {"kind": pa.string(), "start": pa.int32(), "end": pa.int32(), "exact": pa.bool_(), "votes": pa.string(), "features": pa.list_(pa.int32())}
    )
    for batch in batches:
        texts = batch["text"].to_pylist()
        found = [[s._asdict() for s in spans_of(t)] if t else [] for t in texts]
        yield pa.RecordBatch.from_arrays([batch["id"], pa.array(found, pa.list_(kind))], ["id", "found"])


def chances(counts: dict[tuple[str, str], int], rounds: int = 50) -> dict[tuple[str, str], float]:
    """The chance that spans of a kind with these votes are personal data.

    ``counts`` tells how many spans of a kind got each combination of votes.
    Expectation-maximisation starts from the majority and takes turns between
    the labelers' reliability per class and the chances that follow from it."""
    out = {}
    for kind in sorted({k for k, _ in counts}):
        patterns = sorted(v for k, v in counts if k == kind)
        votes = np.array([["-0+".index(c) for c in p] for p in patterns])
        weight = np.array([counts[kind, p] for p in patterns], dtype=np.float64)
        chance = 1 / (1 + np.exp(-2.0 * (votes - 1).sum(axis=1)))
        for _ in range(rounds):
            log = np.zeros((2, len(patterns)))
            for side, share in enumerate((1 - chance, chance)):
                log[side] = np.log((weight * share).sum() + 1)
                for j in range(votes.shape[1]):
                    seen = np.bincount(votes[:, j], weight * share, 3) + 1
                    log[side] += np.log(seen / seen.sum())[votes[:, j]]
            chance = 1 / (1 + np.exp(np.clip(log[0] - log[1], -30, 30)))
        out.update({(kind, p): float(c) for p, c in zip(patterns, chance, strict=True)})
    return out


def train(features: list[list[int]], chance: list[float], updates: int = 300) -> np.ndarray:
    """Logistic regression on hashed features against chances; the last weight
    is the constant."""
    weights = np.zeros(_FEATURES + 1)
    if not features:
        return weights
    row = np.repeat(np.arange(len(features)), [len(f) for f in features])
    column, target = np.concatenate(features), np.array(chance)
    scale = 1 / np.bincount(row, minlength=len(features))
    for _ in range(updates):
        score = np.bincount(row, weights[column], len(features)) * scale + weights[-1]
        error = (1 / (1 + np.exp(-np.clip(score, -30, 30))) - target) / len(features)
        weights[:-1] -= 50 * (np.bincount(column, (error * scale)[row], _FEATURES) + 1e-6 * weights[:-1])
        weights[-1] -= error.sum()
    return weights


def classify(weights: np.ndarray, features: list[int]) -> float:
    score = weights[features].mean() + weights[-1]
    return float(1 / (1 + np.exp(-np.clip(score, -30, 30))))


def find_private(
    docs: DataFrame,
    least_chance: float = LEAST_CHANCE,
    training_spans: int = TRAINING_SPANS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Personal data in every whole text.

    Returns one row per document: its id, ``base``, the spans of exact form, and
    ``spans``, these and the candidates to which the classifier gives at least
    ``least_chance``. A span is (kind, start, end) in code points, end exclusive;
    both lists are ordered by kind (email, ip, card, phone), then start. Null and
    empty texts have no spans. Rows that repeat an id are documents of their own;
    other columns are not read. Votes of all spans are counted; the classifier
    learns from at most ``training_spans`` spans, drawn by a hash.
    """
    rows = docs.selectExpr(f"cast(`{id_column}` as long) as id", f"`{text_column}` as text")
    found = materialize(rows.mapInArrow(_find, f"id long, found array<{_SPAN}>"), "private-spans")
    spans = found.select("id", F.explode("found").alias("span")).select("id", "span.*")
    # At most kinds x 3^labelers rows.
    counts = {(r.kind, r.votes): r.n for r in spans.groupBy("kind", "votes").agg(F.count(F.lit(1)).alias("n")).collect()}
    chance = chances(counts)
    drawn = spans.orderBy(F.xxhash64("id", "kind", "start", "end"), "id", "votes", "features").limit(training_spans)
    drawn = drawn.select("kind", "votes", "features").collect()
    weights = train([r.features for r in drawn], [chance[r.kind, r.votes] for r in drawn])

    @F.pandas_udf("array<double>")
    def judged(features):
        return features.map(lambda lists: [classify(weights, f) for f in lists])

    scored = found.withColumn("others", F.filter("found", lambda s: ~s["exact"]))
    scored = scored.withColumn("chance", judged(F.transform("others", lambda s: s["features"])))
    sure = F.filter(F.arrays_zip("others", "chance"), lambda s: s["chance"] >= least_chance)
    base = _places(F.filter("found", lambda s: s["exact"]))
    added = _places(F.transform(sure, lambda s: s["others"]))
    return scored.select(
        F.col("id").alias(id_column), _ordered(base).alias("base"), _ordered(F.concat(base, added)).alias("spans")
    )


def _places(spans: Column) -> Column:
    return F.transform(spans, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))


def _of_kind(spans: str | Column, kind: str) -> Column:
    return F.filter(spans, lambda s: s["kind"] == kind)


def _ordered(spans: Column) -> Column:
    return F.concat(*(F.array_sort(_of_kind(spans, kind)) for kind in KINDS))


def _written(spans: str) -> Column:
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def private_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in all documents: spans of exact form by kind, their
    digest, and all spans."""
    found = find_private(load_table(spark, folder, "documents"))
    counts = [F.size(_of_kind("base", k)).cast("long").alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(_written("base"), 256).alias("base_sha256"), _written("spans").alias("spans"))
