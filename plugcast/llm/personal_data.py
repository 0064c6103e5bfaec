"""Personal data in texts: exact patterns, and a semi-Markov CRF for other spellings.

Four patterns find e-mail addresses, IP addresses, card numbers and phone numbers
in their usual form. A semi-Markov conditional random field then reads what they
left over near digits. It scores whole candidate spans, of bounded length, and a
dynamic program chooses boundaries and kinds together. It learns from the spans
that the patterns find in the corpus, rewritten the way people disguise or
abbreviate them, and from digits in which the patterns see nothing.
"""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plugcast.llm.tables import read_table

KINDS = ("email", "ip", "card", "phone")
#: Documents with digits that the field is fitted on, at most.
SAMPLE = 1_500
MAX_UNITS = 20
FEATURES = 1 << 14
#: By how much a reading with spans must beat the reading without.
MARGIN = 2.0

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?+[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_ANY = re.compile("[0-9@]")
_DIGITS = re.compile("[^0-9]")
#: A digit or a spelled-out at sign with the rest of its word, and the words after it.
_ANCHOR = re.compile(r"(?:[0-9]|[(\[]at[)\]])\S{0,60}")
_AFTER = re.compile(r"(?:[ ]\S{1,60}){0,2}")
#: Long stretches are read in pieces of this size that share this many characters.
PIECE, SHARED = 600, 200
_UNIT = re.compile(r"[0-9]+|[^\W\d_]+|\s|.", re.S)

Span = tuple[int, int, str]


def luhn(digits: str) -> bool:
    """Whether a card number's check digit fits."""
    odd, even = map(int, digits[-1::-2]), (int(d) * 2 for d in digits[-2::-2])
    return (sum(odd) + sum(d - 9 * (d > 9) for d in even)) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        found = _DOMAIN.match(text, at + 1) if start < at else None
        if found:
            done = found.end()
            yield start, done, "email"
        at = text.find("@", max(done, at + 1))


def plain_spans(text: str) -> list[Span]:
    """What the patterns find, by start and then kind; linear in the text's length."""
    if not _ANY.search(text):
        return []
    found = list(_emails(text))
    found += [(*m.span(), "ip") for m in _IP.finditer(text)
              if all(len(p) <= 3 and int(p or 0) <= 255
                     for p in (part.lstrip("0") for part in m.group().split(".")))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14:
            digits = _DIGITS.sub("", m.group())
            if 14 <= len(digits) <= 19 and luhn(digits):
                found.append((*m.span(), "card"))
    found += [(*m.span(), "phone") for m in _PHONE.finditer(text)
              if 10 <= len(_DIGITS.sub("", m.group())) <= 15]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def _units(text: str) -> list[tuple[int, int]]:
    return [m.span() for m in _UNIT.finditer(text)]


def _described(text: str, start: int, end: int) -> list[str]:
    """Features of a whole span: its shape, sizes, checks and surroundings."""
    span = text[start:end]
    digits = _DIGITS.sub("", span)
    groups = re.findall("[0-9]+", span)
    before = re.findall(r"\w+", text[max(0, start - 20):start])
    glued = text[start - 1:start].isalnum() or text[end:end + 1].isalnum()
    shape = re.sub(r"[^\W\d_]+", "a", re.sub("[0-9]+", lambda m: str(min(len(m.group()), 9)), span))
    parts = [f"shape {shape}", f"digits {min(len(digits), 20)}", f"groups {min(len(groups), 6)}",
             f"marks {''.join(sorted(set(re.sub(r'[\w]', '', span))))}", f"glued {glued}",
             f"word {before[-1].lower() if before else ''}", "bias"]
    if len(digits) >= 13:
        parts.append(f"luhn {luhn(digits)}")
    if len(groups) == 4:
        parts.append(f"octets {all(len(g) < 4 and int(g) < 256 for g in groups)}")
    return parts


def _candidates(text: str) -> list[tuple[int, int, int, np.ndarray]]:
    """``(first unit, unit after, kind, features)`` for the spans that may be an entity."""
    units, found = _units(text), []
    for i, (start, _) in enumerate(units):
        if not (text[start].isalnum() or text[start] in "+("):
            continue
        for j in range(i, min(len(units), i + MAX_UNITS)):
            end = units[j][1]
            if not text[end - 1].isalnum() or j == i and end - start < 10:
                continue
            if sum(map(str.isdigit, text[start:end])) < 4 and "at" not in text[start:end]:
                continue
            names = _described(text, start, end)
            for k, kind in enumerate(KINDS):
                found.append((i, j + 1, k, np.array(
                    [zlib.crc32(f"{kind} {n}".encode()) % FEATURES for n in names])))
    return found


def best_spans(text: str, weights: np.ndarray) -> list[Span]:
    """The best joint choice of spans and kinds in a short stretch of text."""
    units = _units(text)
    best, back = [0.0] * (len(units) + 1), [None] * (len(units) + 1)
    ending: dict[int, list] = {}
    for i, j, k, features in _candidates(text):
        score = float(weights[features].sum()) - MARGIN
        if score > 0:
            ending.setdefault(j, []).append((i, k, score))
    for j in range(1, len(units) + 1):
        best[j] = best[j - 1]
        for i, k, score in ending.get(j, ()):
            if best[i] + score > best[j]:
                best[j], back[j] = best[i] + score, (i, k)
    found, j = [], len(units)
    while j:
        if back[j]:
            i, k = back[j]
            found.append((units[i][0], units[j - 1][1], KINDS[k]))
            j = i
        else:
            j -= 1
    return found[::-1]


def _gradient(text: str, gold: list[Span], weights: np.ndarray) -> list[tuple[np.ndarray, float]]:
    """Steps that raise the probability of the gold reading among all readings."""
    units = _units(text)
    n, spans = len(units), _candidates(text)
    score = [float(weights[f].sum()) for *_, f in spans]
    ahead, behind = np.full(n + 1, -np.inf), np.full(n + 1, -np.inf)
    ahead[0] = behind[n] = 0.0
    by_end, by_start = {}, {}
    for s, (i, j, _, _) in zip(score, spans):
        by_end.setdefault(j, []).append((i, s))
        by_start.setdefault(i, []).append((j, s))
    for j in range(1, n + 1):
        ahead[j] = np.logaddexp.reduce([ahead[j - 1], *(ahead[i] + s for i, s in by_end.get(j, ()))])
    for i in range(n - 1, -1, -1):
        behind[i] = np.logaddexp.reduce([behind[i + 1], *(behind[j] + s for j, s in by_start.get(i, ()))])
    wanted = set(gold)
    steps = []
    for s, (i, j, k, features) in zip(score, spans):
        is_gold = (units[i][0], units[j - 1][1], KINDS[k]) in wanted
        step = is_gold - math.exp(min(0.0, ahead[i] + s + behind[j] - ahead[n]))
        if abs(step) > 1e-3:
            steps.append((features, step))
    return steps


def _rewritten(text: str, kind: str) -> str:
    """A found span as people write it to shorten or disguise it."""
    if kind == "email":
        return text.replace("@", " (at) ")
    if kind == "ip":
        return text.replace(".", "[.]")
    if kind == "card":
        digits = _DIGITS.sub("", text)
        return ".".join(digits[i:i + 4] for i in range(0, len(digits), 4))
    return text.lstrip("+").split(" ", 1)[-1] if " " in text else text[1:]


def lessons(text: str) -> list[tuple[str, list[Span]]]:
    """Short stretches of a text with the spans to find in them."""
    found, out = plain_spans(text), []
    for start, end, kind in found[:8]:
        before, new = text[max(0, start - 20):start], _rewritten(text[start:end], kind)
        if sum(map(str.isdigit, new)) >= 9 or kind in ("email", "ip"):
            out.append((before + new + text[end:end + 8], [(len(before), len(before) + len(new), kind)]))
    for zone, _ in leftovers(text, found)[:8]:
        out.append((zone, []))
    return out


def _word_start(text: str, at: int, low: int) -> int:
    """Where the word before ``at`` begins, looking back 60 characters at most."""
    low = max(low, at - 60)
    while at > low and not text[at - 1].isspace():
        at -= 1
    return at


def leftovers(text: str, found: list[Span]) -> list[tuple[str, int]]:
    """Stretches around digits outside the found spans, with their place in the text.

    A stretch reaches from the second word before a digit or spelled-out at sign,
    as the word before a span helps to tell its kind, to the second word after it.
    Stretches that touch are one.
    """
    out, low = [], 0
    for high, after in [*((s, e) for s, e, _ in found), (len(text), len(text))]:
        zones: list[list[int]] = []
        for m in _ANCHOR.finditer(text, low, high) if high > low else ():
            start = _word_start(text, m.start(), low)
            for _ in range(2):
                if start > low and text[start - 1] == " ":
                    start = _word_start(text, start - 1, low)
            end = _AFTER.match(text, m.end(), high).end()
            if zones and start <= zones[-1][1] + 1:
                zones[-1][1] = max(end, zones[-1][1])
            else:
                zones.append([start, end])
        out += [(text[start:end], start) for start, end in zones]
        low = max(low, after)
    return out


def _read(zone: str, weights: np.ndarray) -> list[Span]:
    """The spans of a stretch of any length."""
    found: list[Span] = []
    for at in range(0, max(1, len(zone) - SHARED), PIECE - SHARED):
        last = at + PIECE >= len(zone)
        for start, end, kind in best_spans(zone[at:at + PIECE], weights):
            # A span near the end of a piece may be cut off; the next piece has it whole.
            if (last or start < PIECE - SHARED // 2) and (not found or at + start >= found[-1][1]):
                found.append((at + start, at + end, kind))
    return found


def fit(docs: DataFrame, limit: int = SAMPLE, rounds: int = 4) -> np.ndarray:
    """Weights learned from at most ``limit`` documents with digits, in order of a hash.

    A share of the hash's range that holds about twice as many documents is cut
    out first, so that what reaches the driver does not grow with the corpus.
    """
    usable = docs.select("doc_id", "text").where(F.col("text").rlike("[0-9]{3}") & (F.length("text") < 20_000))
    share = min(1.0, 2 * limit / max(usable.count(), 1))
    place = F.xxhash64("doc_id", "text")
    rows = (usable.where(F.pmod(place, F.lit(1 << 32)) < int(share * (1 << 32)))
            .orderBy(place).select("text").limit(limit).collect())
    examples = [x for t in sorted({r.text for r in rows}) for x in lessons(t)]
    weights, seen = np.zeros(FEATURES), np.full(FEATURES, 1.0)
    draw = np.random.default_rng(7)
    unique = {t: g for t, g in examples if len(t) < 160}
    examples = list(unique.items())
    for _ in range(rounds):
        for k in draw.permutation(len(examples))[:1_500]:
            for features, step in _gradient(*examples[k], weights):
                seen[features] += step * step
                weights[features] += 0.5 * step / np.sqrt(seen[features])
    return weights


def find_spans(text: str, weights: np.ndarray) -> tuple[list[Span], list[Span]]:
    """The pattern spans of a text, and all spans."""
    plain = plain_spans(text)
    if not _ANY.search(text) and "at" not in text:
        return plain, plain
    more = [(at + s, at + e, kind) for zone, at in leftovers(text, plain)
            for s, e, kind in _read(zone, weights)]
    return plain, sorted([*plain, *more], key=lambda s: (s[0], KINDS.index(s[2])))


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def mark_personal_data(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Personal data of every whole text, one row per document.

    ``n_<kind>`` and ``base_sha256`` cover the pattern spans; ``spans`` lists those
    and the ones that the field adds, as kind:start:end in code points. A null
    text is an empty one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Iterable) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            plain, every = [], []
            for text in batch.column(1):
                base, spans = find_spans(text.as_py() or "", shared.value)
                plain.append(base)
                every.append(_listed(spans))
            counts = [pa.array([sum(s[2] == k for s in p) for p in plain], pa.int64()) for k in KINDS]
            digests = [hashlib.sha256(_listed(p).encode()).hexdigest() for p in plain]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *counts, pa.array(digests, pa.string()), pa.array(every, pa.string())],
                names=["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, "
             "base_sha256 string, spans string")


def corpus_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document of the corpus."""
    docs = read_table(spark, folder, "documents")
    return mark_personal_data(docs, fit(docs))
