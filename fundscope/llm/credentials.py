"""Find credentials in texts with built-in column functions only.

Known forms are matched by pattern. Among the other long tokens, randomness tests tell
generated keys from ordinary text: are the characters of the inferred encoding used evenly
(chi-squared), do kinds of characters alternate as often as by chance (runs), are
neighbours independent (serial correlation)? A token counts as a secret if it passes as
random, and if ordinary text of its length would so rarely alternate like it that the
expected share of false finds among a document's finds stays under a bound.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundscope.llm.columns import free_name, let, running
from fundscope.session import read_table

KINDS = ("assign", "access", "hex", "random")
_ASSIGN = (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
           r"""([A-Za-z0-9+/_.=-]+)""")
# A match of the shorter form "at least one character" that is too short is dropped, so the
# minimum length can be part of these two patterns, but not of the one above.
_ACCESS = r"AKIA[A-Z0-9]{14,}"
_HEX = r"[0-9a-f]{16,}"
# An equals sign only pads the end; elsewhere it parts a name from its value.
_TOKEN = r"[A-Za-z0-9+/_-]{20,}={0,2}"
_SPANS = "array<struct<start:int,kind:int,end:int,hit:string>>"
_RANDOM = KINDS.index("random")
_BEYOND = (1 << 31) - 1

# Encodings in the order they are tried: pattern, number of characters, and the chance that
# two random neighbours are of the same kind (lower case, upper case, digit, other).
ENCODINGS = (
    (r"^(?:[0-9a-f]+|[0-9A-F]+)$", 16, (10 ** 2 + 6 ** 2) / 16 ** 2),
    (r"^[A-Z2-7]+=*$", 32, (26 ** 2 + 6 ** 2) / 32 ** 2),
    (r"^(?:[a-z0-9]+|[A-Z0-9]+)$", 36, (26 ** 2 + 10 ** 2) / 36 ** 2),
    (r"^[A-Za-z0-9]+$", 62, (2 * 26 ** 2 + 10 ** 2) / 62 ** 2),
    (r"", 64, (2 * 26 ** 2 + 10 ** 2 + 2 ** 2) / 64 ** 2))
# How often the kind of character changes from one to the next in ordinary long tokens.
ORDINARY_CHANGE = 0.1
FALSE_SHARE = 0.01
# Random tokens exceed this sum of squared test results once in a thousand.
RANDOM_LIMIT = 16.27


def matches(text: Column, pattern: str, kind: str) -> Column:
    """Leftmost non-overlapping matches as (start, kind, end, hit), in code points."""

    def placed(hits: Column) -> Column:
        lengths = F.zip_with(hits, F.slice(F.split(text, pattern, -1), 1, F.size(hits)),
                             lambda hit, gap: F.length(gap) + F.length(hit))
        return let(running(lengths, lambda before, length: before + length), lambda ends: F.transform(
            hits, lambda hit, i: F.struct((ends[i] - F.length(hit)).alias("start"),
                                          F.lit(KINDS.index(kind)).alias("kind"), ends[i].alias("end"),
                                          hit.alias("hit"))))

    found = let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), placed)
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(_SPANS))


def untouched(tokens: Column, known: Column) -> Column:
    """The tokens that overlap no known span; neither list is searched once per span of the other."""

    def free(spans: Column) -> Column:
        # In order of start, a token is free if no known span before it ends beyond its start,
        # and the next known one does not start before its end.
        ends = running(F.transform(spans, lambda s: F.when(s.kind != _RANDOM, s.end).otherwise(0)),
                       F.greatest)
        starts = F.reverse(running(F.reverse(F.transform(
            spans, lambda s: F.when(s.kind != _RANDOM, s.start).otherwise(_BEYOND))), F.least))
        return let(ends, lambda ends: let(starts, lambda starts: F.filter(spans, lambda s, i: (
            s.kind == _RANDOM) & (ends[i] <= s.start) & (starts[i] >= s.end))))

    return F.when((F.size(tokens) > 0) & (F.size(known) > 0),
                  let(F.sort_array(F.concat(tokens, known)), free)).otherwise(tokens)


def _by_encoding(token: Column, place: int) -> Column:
    value = F.lit(float(ENCODINGS[-1][place]))
    for encoding in reversed(ENCODINGS[:-1]):
        value = F.when(token.rlike(encoding[0]), float(encoding[place])).otherwise(value)
    return value


def kind_changes(token: Column) -> Column:
    """How often the kind of character changes within a token."""
    runs = F.regexp_replace(token, "[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+", "x")
    return F.length(runs) - 1


def randomness(token: Column) -> Column:
    """Sum of the squared results of the three tests; about chi-squared (3) if random."""
    n = F.length(token).cast("double")

    def evenness(size: Column) -> Column:
        squares = F.aggregate(
            F.array_distinct(F.split(token, "")), F.lit(0.0),
            lambda s, c: s + F.pow(n - F.length(F.replace(token, c, F.lit(""))), F.lit(2.0)))
        chance = 2 / (9 * (size - 1))
        # Wilson and Hilferty's normal form of the chi-squared statistic.
        z = (F.cbrt((size * squares / n - n) / (size - 1)) - 1 + chance) / F.sqrt(chance)
        return F.pow(F.greatest(z, F.lit(0.0)), F.lit(2.0))

    def alternation(same: Column) -> Column:
        return F.pow(kind_changes(token) - (n - 1) * (1 - same), F.lit(2.0)) / ((n - 1) * same * (1 - same))

    def dependence(code: Column) -> Column:
        mean = F.aggregate(code, F.lit(0.0), lambda s, x: s + x) / n
        return let(F.transform(code, lambda x: x - mean), lambda centred: F.coalesce(
            n * F.pow(F.try_divide(
                F.aggregate(F.zip_with(centred, F.slice(centred, 2, F.size(centred)),
                                       lambda x, y: F.coalesce(x * y, F.lit(0.0))),
                            F.lit(0.0), lambda s, x: s + x),
                F.aggregate(centred, F.lit(0.0), lambda s, x: s + x * x)), F.lit(2.0)),
            F.lit(1e9)))

    codes = F.transform(F.split(token, ""), lambda c: F.ascii(c).cast("double"))
    return (let(_by_encoding(token, 1), evenness) + let(_by_encoding(token, 2), alternation)
            + let(codes, dependence))


def ordinary_chance(token: Column) -> Column:
    """Chance that ordinary text of the token's length changes kind as often (normal tail)."""
    gaps = F.length(token) - 1
    z = ((kind_changes(token) - ORDINARY_CHANGE * gaps)
         / F.sqrt(gaps * ORDINARY_CHANGE * (1 - ORDINARY_CHANGE)))
    return 1 / (1 + F.exp(0.07056 * z * z * z + 1.5976 * z))


def select_random(tokens: Column) -> Column:
    """The spans whose tokens are secrets, by the Benjamini-Hochberg rule over ``tokens``."""
    rated = F.transform(tokens, lambda t: F.struct(ordinary_chance(t.hit).alias("chance"), t.alias("span")))

    def select(rated: Column) -> Column:
        accepted = F.transform(
            F.sort_array(F.transform(rated, lambda r: r.chance)),
            lambda chance, i: F.when(chance <= FALSE_SHARE * (i + 1) / F.size(rated), chance))
        return let(F.array_max(accepted), lambda bound: F.transform(
            F.filter(rated, lambda r: (r.chance <= bound) & (randomness(r.span.hit) <= RANDOM_LIMIT)),
            lambda r: r.span))

    return F.when(F.size(tokens) > 0, let(rated, select)).otherwise(tokens)


def find_secrets(docs: DataFrame, *, text: str = "text", out: str = "secrets") -> DataFrame:
    """Add array column ``out`` with the secrets of each whole text, ordered by start.

    Spans have ``start`` and ``end`` (code points, end exclusive) and ``kind``: ``assign``
    (a keyword, a sign and a value of 12 or more characters), ``access`` (an access key id),
    ``hex`` (16 or more hexadecimal digits), ``random`` (a token that the tests select and
    no other kind touches). Null and empty texts have none. A column named ``out`` is
    replaced.
    """
    text = F.coalesce(F.col(text), F.lit(""))
    assigned = F.filter(matches(text, _ASSIGN, "assign"),
                        lambda s: F.length(F.regexp_extract(s.hit, _ASSIGN, 1)) >= 12)
    known = F.concat(assigned, matches(text, _ACCESS, "access"), matches(text, _HEX, "hex"))

    def with_random(known: Column) -> Column:
        others = let(matches(text, _TOKEN, "random"), lambda tokens: untouched(tokens, known))
        return F.sort_array(F.concat(known, let(others, select_random)))

    names = F.array(*map(F.lit, KINDS))
    return docs.withColumn(out, F.transform(let(known, with_random), lambda s: F.struct(
        names[s.kind].alias("kind"), s.start.alias("start"), s.end.alias("end"))))


def mask_secrets(docs: DataFrame, *, text: str = "text", mask: str = "[SECRET]") -> DataFrame:
    """Replace every secret in the texts; documents without any stay as they are."""
    secrets = free_name(docs, "secrets")
    found = find_secrets(docs, text=text, out=secrets)
    body = F.col(text)

    def cut(done: Column, span: Column) -> Column:
        start, end = span.start, span.end
        new = F.concat(done.text, F.substring(body, done.at + 1, start - done.at), F.lit(mask))
        return F.struct(F.greatest(done.at, end).alias("at"),
                        F.when(start >= done.at, new).otherwise(done.text).alias("text"))

    masked = F.aggregate(secrets, F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), cut,
                         lambda done: F.concat(done.text, F.substring(body, done.at + 1, F.length(body))))
    return found.withColumn(text, F.when(F.size(secrets) > 0, masked).otherwise(body)).select(
        *[F.col(f"`{c}`") for c in docs.columns])


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Per document: how many secrets of known form it holds, and all spans to mask."""
    found = find_secrets(read_table(spark, base, "documents").select("doc_id", "text")).drop("text")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    known = F.filter("secrets", lambda s: s.kind != "random")
    return found.select("doc_id", *map(count, KINDS[:3]), F.sha2(listed(known), 256).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"))
