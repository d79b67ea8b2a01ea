"""Find personal data in texts: email addresses, IP addresses, card and phone numbers.

Strict rules find what is written in the usual form. Beyond them, generous patterns
propose further, overlapping spans; boosted trees rate each by its format and context,
and a threshold per kind, set on rows kept out of the fit, selects what to redact.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from fundscope.llm.boosting import BoostedTrees, fit_trees
from fundscope.session import read_table

KINDS = ("email", "ip", "card", "phone")
FOUND = "array<struct<kind:string,start:bigint,end:bigint,rule:boolean,score:double>>"
_ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
                             ("rule", pa.bool_()), ("score", pa.float64())]))

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Stretches long enough for an IP address, a card or a phone number; each lies within one.
_NUMERIC = re.compile(r"[0-9+][0-9+(). -]{6,}")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGITS = re.compile(r"[0-9]+")

# What the generous patterns propose, by kind.
_PROPOSALS = {
    "email": re.compile(r"[^\s@<>()\[\]]{1,64} ?(?:@|[(\[]at[)\]]) ?[^\s@<>()\[\]]{1,64}"
                        r"(?: ?[(\[]dot[)\]] ?[^\s@<>()\[\]]{1,64})*"),
    "ip": re.compile(r"(?<![0-9])[0-9]{1,3}(?:[.:-][0-9]{1,3}){3,}"),
    "card": re.compile(r"(?<![0-9])[0-9]{4}(?:[ ./-]?[0-9]){8,15}"),
    "phone": re.compile(r"(?<![0-9])[(+]?[0-9][0-9(). /-]{5,18}[0-9]"),
}
_MAY_PROPOSE = re.compile(r"@|[(\[]at[)\]]|[0-9][0-9(). :/-]{5}")
# Words that announce personal data, and words that announce other numbers.
PERSONAL_CUES = frozenset(
    "address call card contact credit email fax host ip mail mobile phone reach tel visa".split())
OTHER_CUES = frozenset(
    "chapter date edition invoice isbn item no number order page ref section total version".split())


_DOMAIN_END = re.compile(r"(?:\.|[(\[]dot[)\]] ?)[A-Za-z]{2,}\W*$")
# What texts with personal data in the usual form contain; a detector learns from what surrounds it.
_MARK = re.compile(r"@[A-Za-z0-9-]+\.|[0-9][0-9. -]{8}")
# Lengths and counts beyond this one look alike to the detector.
LARGEST = 64


class Detector(NamedTuple):
    """Boosted trees over span features, and the lowest accepted score of each kind."""

    trees: BoostedTrees
    threshold: tuple[float, ...]


def passes_luhn(digits: str) -> bool:
    odd = sum(map(int, digits[-1::-2]))
    return (odd + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def rule_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of the spans that the strict rules find, in order.

    Per kind, matches are leftmost and do not overlap: email addresses; four dotted numbers
    up to 255; 14 to 19 digits, singly spaced or hyphenated, with a valid check digit; a plus
    sign and 10 to 15 digits.
    """
    found = []
    at, last = text.find("@"), 0
    while at >= 0:
        start = at
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (m := _DOMAIN.match(text, at)):
            found.append((start, last := m.end(), "email"))
        at = text.find("@", max(at + 1, last))
    for zone in _NUMERIC.finditer(text):
        for m in _IP.finditer(text, *zone.span()):
            parts = [p.lstrip("0") for p in m[0].split(".")]
            if all(len(p) < 4 and int(p or 0) < 256 for p in parts):
                found.append((*m.span(), "ip"))
        for m in _CARD.finditer(text, *zone.span()):
            if m.end() - m.start() >= 14:
                digits = m[0].replace(" ", "").replace("-", "")
                if 14 <= len(digits) <= 19 and passes_luhn(digits):
                    found.append((*m.span(), "card"))
        for m in _PHONE.finditer(text, *zone.span()):
            if 10 <= sum(map(str.isdigit, m[0])) <= 15:
                found.append((*m.span(), "phone"))
    return sorted(found, key=_by_start)


def _by_start(span: tuple) -> tuple[int, int]:
    return span[0], KINDS.index(span[2])


def proposed_spans(text: str) -> Iterator[tuple[int, int, str]]:
    """Spans that may be personal data; those of different kinds can overlap."""
    if _MAY_PROPOSE.search(text):
        for kind, pattern in _PROPOSALS.items():
            for m in pattern.finditer(text):
                yield *m.span(), kind


def span_features(text: str, start: int, end: int, kind: str) -> list[float]:
    """Format of a span and the words and characters around it."""
    span = text[start:end]
    groups = _DIGITS.findall(span)
    sizes = [len(g) for g in groups] or [0]
    digits = sum(sizes)
    before = re.findall(r"[a-z]+", text[max(0, start - 40):start].lower())[-3:]
    left, right = text[start - 1:start], text[end:end + 1]
    return [KINDS.index(kind), len(span), digits, len(groups), max(sizes), min(sizes), sizes[0],
            sizes[-1], span.count("."), span.count("-"), span.count(" "), span.count("/"),
            "+" in span, "(" in span, "@" in span, "dot" in span, sum(map(str.isalpha, span)),
            all(len(g) < 4 and int(g) < 256 for g in groups), len(set(span)),
            any(w in PERSONAL_CUES for w in before), any(w in OTHER_CUES for w in before),
            passes_luhn("".join(groups)), left.isalnum(), right.isalnum(),
            left in tuple("$€£#"), right in tuple("%$€£"), bool(_DOMAIN_END.search(span))]


def _other_numbers(rng: random.Random) -> str:
    """A number that is not personal data: a date, time, version, price, range or reference."""
    n = rng.randint
    return rng.choice([
        f"{n(1900, 2030)}-{n(1, 12):02}-{n(1, 28):02}", f"{n(1, 28):02}/{n(1, 12):02}/{n(1900, 2030)}",
        f"{n(1, 28):02}.{n(1, 12):02}.{n(1900, 2030)} {n(0, 23):02}.{n(0, 59):02}",
        f"{n(1900, 2030)}-{n(1, 12):02}-{n(1, 28):02} {n(0, 23):02}:{n(0, 59):02}:{n(0, 59):02}",
        f"{n(1, 20)}.{n(0, 30)}.{n(0, 99)}.{n(1000, 99999)}", f"{n(1, 999)}.{n(100, 999)}.{n(100, 999)}",
        f"978-{n(0, 9)}-{n(1000, 9999)}-{n(1000, 9999)}-{n(0, 9)}", f"{n(10 ** 7, 10 ** 19)}",
        f"{n(1900, 2030)} - {n(1900, 2030)}", f"{n(0, 99)} {n(0, 99)} {n(0, 99)} {n(0, 99)} {n(0, 99)}"])


def _other_marks(words: list[str], rng: random.Random) -> str:
    """Text with a sign as in an email address, but no address: a price, a place, a handle."""
    a, b = rng.choice(words), rng.choice(words)
    return rng.choice([f"{a} @ {b}", f"{a} @ {rng.randint(1, 99)}.{rng.randint(10, 99)}", f"{a} (at) {b}",
                       f"{a} [at] {b}", f"@{a}", f"{a}@{b}", f"{rng.randint(2, 90)} {a} @ ${rng.randint(1, 99)}",
                       f"{a} @ {b}. {rng.choice(words)}"])


def _rewritten(span: str, kind: str, rng: random.Random) -> str:
    """Personal data in a form that the strict rules miss."""
    if kind == "email":
        name, _, domain = span.partition("@")
        return rng.choice([f"{name} (at) {domain}", f"{name}[at]{domain.replace('.', '[dot]')}",
                           f"{name} @ {domain}"])
    if kind == "ip":
        return span.replace(".", rng.choice("-:"))
    digits = "".join(_DIGITS.findall(span))
    if kind == "card":
        mark = rng.choice("./")
        return mark.join(digits[i:i + 4] for i in range(0, len(digits), 4))
    return rng.choice([f"({digits[-10:-7]}) {digits[-7:-4]}-{digits[-4:]}",
                       f"{digits[-10:-7]}-{digits[-7:-4]}-{digits[-4:]}",
                       f"{digits[-10:-7]}.{digits[-7:-4]}.{digits[-4:]}"])


def _examples(text: str, seed: int) -> Iterator[tuple[list[float], bool]]:
    """Features and labels of the spans proposed in a passage.

    Spans that a strict rule confirms are personal data. Each also appears rewritten, and
    replaced by another number, both amid the words that surround it.
    """
    rng = random.Random(f"{seed} {text}")
    known = rule_spans(text)
    for start, end, kind in proposed_spans(text):
        overlaps = [k for a, b, k in known if a < end and start < b]
        yield span_features(text, start, end, kind), kind in overlaps
    for start, end, kind in known:
        before, after = text[max(0, start - 60):start], text[end:end + 60]
        cue = rng.choice(["", "", rng.choice(sorted(PERSONAL_CUES)) + " "])
        other = rng.choice(["", "", rng.choice(sorted(OTHER_CUES)) + " "])
        words = re.findall(r"[^\W\d_]+", before + after) or ["here"]
        unlike = _other_marks(words, rng) if kind == "email" else _other_numbers(rng)
        for inner, label in ((cue + _rewritten(text[start:end], kind, rng), kind), (other + unlike, None)):
            a, changed = len(before), before + inner + after
            for s, e, k in proposed_spans(changed):
                if s < a + len(inner) and e > a:
                    yield span_features(changed, s, e, k), k == label


def marked_passages(text: str) -> Iterator[str]:
    """The stretches of a text around marks of personal data, none of which overlap."""
    at = 0
    while m := _MARK.search(text, at):
        yield text[max(at, m.start() - 80):m.end() + 80]
        at = m.end() + 80


def span_patterns(docs: DataFrame, *, text: str = "text", seed: int = 11) -> DataFrame:
    """(held_out, features, spans, personal): how many example spans have these features, how many are personal data.

    The examples come from every passage around a mark of personal data, in all texts. Equal
    passages count once, and those of a third of the texts are held out.
    """
    marked = docs.where(F.col(text).rlike(_MARK.pattern)).select(
        (F.pmod(F.xxhash64(text), F.lit(3)) == 0).alias("held_out"), F.col(text).alias("passage"))

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(held_out, p) for held_out, whole in zip(*(c.to_pylist() for c in batch.columns), strict=True)
                    for p in marked_passages(whole)]
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.bool_()),
                                              pa.array([r[1] for r in rows], pa.string())], batch.schema.names)

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(held_out, [min(int(v), LARGEST) for v in x], y)
                    for held_out, passage in zip(*(c.to_pylist() for c in batch.columns), strict=True)
                    for x, y in _examples(passage, seed)]
            yield pa.RecordBatch.from_pydict(
                dict(zip(("held_out", "features", "personal"), zip(*rows, strict=True), strict=True)) if rows else
                {"held_out": [], "features": [], "personal": []},
                pa.schema([("held_out", pa.bool_()), ("features", pa.list_(pa.int32())), ("personal", pa.bool_())]))

    return marked.mapInArrow(passages, marked.schema).groupBy("passage").agg(F.min("held_out").alias("held_out")).select(
        "held_out", "passage").mapInArrow(examples, "held_out boolean, features array<int>, personal boolean").groupBy(
        "held_out", "features").agg(F.count(F.lit(1)).alias("spans"), F.count_if("personal").alias("personal"))


def fit_detector(docs: DataFrame, *, text: str = "text", precision: float = 0.98, seed: int = 11) -> Detector | None:
    """Fit the trees on the example spans of all texts, counted by their features.

    These counts are all that the trees need. They grow with the different shapes of spans, not
    with the number of texts. The threshold of a kind lies below the lowest score at which the
    held-out spans reach ``precision``, halfway to the next one; a kind that never does, or has no
    counterexample among them, adds no spans. Returns None if there are no examples to tell apart.
    """
    found = span_patterns(docs, text=text, seed=seed).orderBy("held_out", "features").toArrow()
    if not len(found):
        return None
    held_out, spans, personal = (found[c].to_numpy() for c in ("held_out", "spans", "personal"))
    x = found["features"].combine_chunks().flatten().to_numpy().reshape(len(found), -1)
    fitted = ~held_out
    if not held_out.any() or not 0 < personal[fitted].sum() < spans[fitted].sum():
        return None
    trees = fit_trees(x[fitted], personal[fitted], spans[fitted])
    score = trees.probability(x[held_out])
    thresholds = []
    for kind in range(len(KINDS)):
        own = x[held_out, 0] == kind
        # Scores from the best down, and the spans and personal data that each one has.
        values, at = np.unique(-score[own], return_inverse=True)
        n, right = (np.bincount(at, c[held_out][own], len(values)) for c in (spans, personal))
        reached = np.cumsum(right) / np.cumsum(n) >= precision
        if not reached.any() or right.sum() == n.sum():
            thresholds.append(2.0)
            continue
        last = int(np.flatnonzero(reached)[-1])
        lower = -values[last + 1] if last + 1 < len(values) else 0.0
        thresholds.append(float(max(0.5, (lower - values[last]) / 2)))
    return Detector(trees, tuple(thresholds))


def all_spans(text: str, detector: Detector | None) -> list[dict]:
    """Rule spans, and the proposals that the detector selects beside them, best first."""
    known = rule_spans(text)
    out = [(a, b, kind, True, 1.0) for a, b, kind in known]
    taken = [(a, b) for a, b, _ in known]
    more = [s for s in proposed_spans(text)] if detector else []
    if more:
        ends = np.maximum.accumulate([b for _, b in taken]) if taken else np.zeros(0)
        starts = np.array([a for a, _ in taken])
        more = [s for s in more if not _overlaps(starts, ends, s)]
    if more:
        score = detector.trees.probability(np.array([span_features(text, *s) for s in more], float))
        last: dict[int, None] = {}
        for i in np.argsort(-score, kind="stable"):
            a, b, kind = more[i]
            if score[i] >= detector.threshold[KINDS.index(kind)] and not any(
                    p in last for p in range(a, b)):
                last.update(dict.fromkeys(range(a, b)))
                out.append((a, b, kind, False, float(score[i])))
    return [dict(zip(("kind", "start", "end", "rule", "score"), (k, a, b, rule, s), strict=True))
            for a, b, k, rule, s in sorted(out, key=_by_start)]


def _overlaps(starts: np.ndarray, ends: np.ndarray, span: tuple[int, int, str]) -> bool:
    """Whether a span meets one of the taken ones (by start, with running maximum of ends)."""
    before = int(np.searchsorted(starts, span[1], "left"))
    return before > 0 and ends[before - 1] > span[0]


def find_personal_data(docs: DataFrame, detector: Detector | None, *, text: str = "text",
                       out: str = "personal_data") -> DataFrame:
    """Add array column ``out`` with the spans found in each whole text.

    Spans have ``kind``, ``start`` and ``end`` (in code points, end exclusive), ``rule``
    (found by a strict rule) and ``score``, ordered by start, then kind. Null and empty
    texts have none. Without a detector only the rules apply. A column named ``out`` is
    replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(detector)

    @F.arrow_udf(FOUND)
    def find(texts: pa.Array) -> pa.Array:
        return pa.array([all_spans(t.as_py() or "", shared.value) for t in texts], _ARROW)

    return docs.withColumn(out, find(F.col(text)))


@F.arrow_udf(StringType())
def redact(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """The texts with every found span replaced by its kind in brackets."""
    out = []
    for text, found in zip(texts.to_pylist(), spans.to_pylist(), strict=True):
        if text is not None and found:
            parts, at = [], 0
            for s in found:
                if s["start"] >= at:
                    parts += [text[at:s["start"]], f"[{s['kind'].upper()}]"]
                at = max(at, s["end"])
            text = "".join([*parts, text[at:]])
        out.append(text)
    return pa.array(out, pa.string())


def spans_text(spans: Column) -> Column:
    """kind:start:end of each span, comma-joined."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)))


def document_personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Per document: how much personal data the rules find, and all spans to redact."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    found = find_personal_data(docs, fit_detector(docs)).select("doc_id", "personal_data")
    by_rule = F.filter("personal_data", lambda s: s.rule)

    def count(kind: str) -> Column:
        return F.size(F.filter(by_rule, lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS), F.sha2(spans_text(by_rule), 256).alias("base_sha256"),
                        spans_text(F.col("personal_data")).alias("spans"))
