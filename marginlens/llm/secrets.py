"""Find credentials in text and link their parts, with DataFrame functions only.

Strong patterns stand alone: assignments to a secret's name, access ids and long
hexadecimal runs.  Weak ones (a login, a mixed-case key without a name, an
endpoint) are common in clean text and count only where a complementary part
lies in the same scope, beside them and not within them.  The starts and ends of
parts are put in bins as wide as the scope.  An interval join then looks for a
complementary part that ends shortly before a weak part or starts shortly after it,
by the first and last one of two bins on either side, which is exact and linear.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginlens.llm.text import checkpointed

#: Characters between two parts of one credential, at most.
SCOPE_CHARS = 200
#: Matches of a text whose places are summed up together.
BLOCK = 256

#: Kinds in report order: name, pattern, group whose length counts, least length of it.
STRONG = [
    (
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"(?<![0-9a-f])[0-9a-f]{24,}", 0, 24),
]
WEAK = [
    ("login", r"""(?i:user_?name|user_?id|client_?id|login|account)["']?\x20*[:=]\x20*["']?([A-Za-z0-9._@-]+)""", 1, 4),
    ("key", r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{32,}", 0, 32),
    ("endpoint", r"""\b(?:https?|postgres|postgresql|mysql|mongodb|redis|amqp|s3)://[^\x20\x09-\x0D"'<>]+""", 0, 8),
]
KINDS = [kind for kind, *_ in STRONG + WEAK]

#: What part of a credential each kind is, and which part each weak kind needs nearby.
PART = {"assign": "secret", "access": "identifier", "hex": "secret", "login": "identifier", "key": "secret", "endpoint": "endpoint"}
COMPLEMENT = {"login": "secret", "key": "identifier", "endpoint": "secret"}


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` applied to a value that is computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _matches(text: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    """Spans of a pattern's leftmost matches, from the lengths of matches and gaps.

    Each step of a running total copies what it has so far.  So the totals are taken
    in blocks, which keeps texts with very many matches fast.
    """
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    sized = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), whole.alias("whole"), sized.alias("value"))
    empty = F.array().cast("array<struct<start:int,end:int,kind:int,value:string>>")

    def length(piece: Column) -> Column:
        return F.length(piece.gap) + F.coalesce(F.length(piece.whole), F.lit(0))

    def step(state: Column, piece: Column) -> Column:
        start = state.end + F.length(piece.gap)
        end = start + F.length(piece.whole)
        span = F.struct(start.alias("start"), end.alias("end"), F.lit(KINDS.index(kind)).alias("kind"), piece.value.alias("value"))
        keep = F.length(piece.value) >= least
        return F.struct(end.alias("end"), F.when(keep, F.concat(state.found, F.array(span))).otherwise(state.found).alias("found"))

    def in_block(block: Column, begin: Column) -> Column:
        return F.aggregate(block, F.struct(begin.alias("end"), empty.alias("found")), step).found

    def in_blocks(blocks: Column) -> Column:
        sizes = F.transform(blocks, lambda block: F.aggregate(block, F.lit(0), lambda total, piece: total + length(piece)))
        begins = F.aggregate(sizes, F.array(F.lit(0)), lambda totals, size: F.concat(totals, F.array(F.element_at(totals, -1) + size)))
        return F.flatten(F.zip_with(blocks, F.slice(begins, 1, F.size(blocks)), in_block))

    def cut(every: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(every), F.lit(BLOCK)), lambda first: F.slice(every, first, BLOCK))

    found = _bound(pieces, lambda every: _bound(cut(every), in_blocks))
    return F.when(text.rlike(pattern), found).otherwise(empty)


def _named(kind: Column) -> Column:
    return F.get(F.array(*map(F.lit, KINDS)), kind)


def find_secrets(docs: DataFrame, scope_chars: int = SCOPE_CHARS) -> DataFrame:
    """Credentials in whole texts: ``doc_id`` and ``found``, ordered spans.

    A span has ``start`` and ``end`` in code points (end exclusive) and ``kind``,
    one of ``KINDS``.  Spans of different kinds may overlap.  Each input row gives
    a row; null and empty texts have no spans.  Weak parts of rows that repeat a
    doc_id share their scopes; in a row with a null id only strong parts count.
    """
    text = F.coalesce("text", F.lit(""))
    spans = [_matches(text, *rule) for rule in STRONG + WEAK]
    found = checkpointed(docs.select("doc_id", F.concat(*spans).alias("found")))

    is_key = F.col("kind") == KINDS.index("key")
    mixed = F.col("value").rlike("[0-9]") & F.col("value").rlike("[a-z]") & F.col("value").rlike("[A-Z]")
    parts = (
        found.where(F.exists("found", lambda x: x.kind >= len(STRONG)))
        .select("doc_id", F.inline("found"))
        .where(~is_key | mixed)
        .withColumn("part", F.get(F.array(*[F.lit(PART[k]) for k in KINDS]), F.col("kind")))
    )
    def edge(side: str, at: Column, last: Column) -> Column:
        return F.struct(F.lit(side).alias("side"), F.floor(last / scope_chars).alias("bin"), at.alias("at"))

    start, end = F.col("start"), F.col("end")
    edges = (
        parts.select("doc_id", "part", F.inline(F.array(edge("end", end, end - 1), edge("start", start, start))))
        .groupBy("doc_id", "bin", "part", "side")
        .agg(F.min("at").alias("first"), F.max("at").alias("last"))
    )

    def wanted(side: str, shift: int, low: Column, high: Column) -> Column:
        """A complementary part that ends before this one or starts after it, from ``low`` to ``high``."""
        place = F.floor((start - 1 if side == "end" else end) / scope_chars) + shift
        return F.struct(F.lit(side).alias("side"), place.alias("bin"), low.alias("low"), high.alias("high"))

    before, after = (start - scope_chars + 1, start), (end, end + scope_chars - 1)
    looked_at = F.array(wanted("end", 0, *before), wanted("end", -1, *before), wanted("start", 0, *after), wanted("start", 1, *after))
    needs = F.get(F.array(*[F.lit(COMPLEMENT.get(k)) for k in KINDS]), F.col("kind"))
    # The edges of a bin fill less than the scope, so its first or last one lies in reach if any does.
    near = F.col("first").between(F.col("low"), F.col("high")) | F.col("last").between(F.col("low"), F.col("high"))
    linked = (
        parts.where(F.col("kind") >= len(STRONG))
        .select("doc_id", "start", "end", "kind", needs.alias("part"), F.inline(looked_at))
        .join(edges, ["doc_id", "bin", "part", "side"])
        .where(near)
        .groupBy("doc_id")
        .agg(F.collect_set(F.struct("start", "kind", "end")).alias("linked"))
    )
    strong = F.transform(
        F.filter("found", lambda x: x.kind < len(STRONG)),
        lambda x: F.struct(x.start.alias("start"), x.kind.alias("kind"), x.end.alias("end")),
    )
    every = F.array_sort(F.concat(strong, F.coalesce("linked", F.array())))
    named = F.transform(every, lambda x: F.struct(x.start.alias("start"), x.end.alias("end"), _named(x.kind).alias("kind")))
    return found.join(linked, "doc_id", "left").select("doc_id", named.alias("found"))
