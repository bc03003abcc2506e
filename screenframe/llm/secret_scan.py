"""Scanning documents for secrets through a trigram index.

Every rule is a regular expression.  From the strings that a match must
contain, a Boolean trigram query is derived.  The index posts, for each
trigram that some rule asks for, the documents that contain it; intersecting
the postings leaves the candidates, and only their texts are checked against
the expression.  A rule without mandatory trigrams is run over every text.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from re import _parser as regex_parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenframe.llm.storage import stored

# An AND of trigrams; a query is an OR of such clauses.  An empty query asks for nothing.
Clause = frozenset[str]

# Strings followed at once while deriving a query; beyond it the next part of the pattern starts anew.
MAX_STRINGS = 64


@dataclass(frozen=True)
class Rule:
    """Spans of ``kind``: matches whose ``group`` has at least ``min_length`` characters.

    Patterns use the syntax that Java and Python share, and only ASCII letters change case.
    """

    kind: str
    pattern: str
    min_length: int = 0
    group: int = 0


BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12, 2),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36}"),
)
RULES = BASE_RULES + MORE_RULES


def _strings(items: Iterable) -> set[str] | None:
    """All strings that a sequence of parsed regex items can match, in lower case; None if there are too many."""
    found = {""}
    for op, value in items:
        name = str(op)
        if name == "LITERAL":
            part: set[str] | None = {chr(value).lower()}
        elif name == "IN" and all(str(o) == "LITERAL" for o, _ in value):
            part = {chr(v).lower() for _, v in value}
        elif name == "BRANCH":
            branches = [_strings(b) for b in value[1]]
            part = None if None in branches else set().union(*branches)
        elif name == "SUBPATTERN":
            part = _strings(value[3])
        elif name == "MAX_REPEAT" and value[:2] == (0, 1):
            part = None if (once := _strings(value[2])) is None else once | {""}
        else:
            part = None
        if part is None or len(found) * len(part) > MAX_STRINGS:
            return None
        found = {a + b for a in found for b in part}
    return found


def trigram_query(pattern: str) -> set[Clause]:
    """Clauses of which every text with a match of ``pattern`` satisfies one; empty if it has no mandatory trigrams.

    The pattern is cut into stretches with few possible strings.  The stretch
    whose shortest clause is longest narrows the candidates most and is used.
    """
    stretches: list[set[str]] = [{""}]
    for item in regex_parser.parse(pattern):
        part = _strings([item])
        if part is None:
            stretches.append({""})
        elif len(stretches[-1]) * len(part) > MAX_STRINGS:
            stretches.append(part)
        else:
            stretches[-1] = {a + b for a in stretches[-1] for b in part}
    queries = [{frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in strings} for strings in stretches]
    best = max(queries, key=lambda q: min(map(len, q)))
    if frozenset() in best:
        return set()
    return {c for c in best if not any(other < c for other in best)}


def spans(text: Column, rule: Rule, order: int = 0) -> Column:
    """Array of (start, order, stop, kind) for the rule's leftmost non-overlapping matches, in code points.

    Positions are running sums over the pieces between matches and the
    matches.  The sums run in blocks, as an array grows only by being copied.
    """
    matches = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    gaps = F.split(text, rule.pattern, -1)
    steps = F.zip_with(
        matches,
        F.slice(gaps, 1, F.size(matches)),
        lambda m, g: F.struct(
            F.char_length(g).alias("gap"),
            F.char_length(m).alias("length"),
            (F.char_length(F.regexp_extract(m, rule.pattern, rule.group) if rule.group else m) >= rule.min_length).alias("fits"),
        ),
    )
    span = "start int, order int, stop int, kind string"

    def step(done: Column, s: Column) -> Column:
        start = done["at"] + s["gap"]
        new = F.struct(start.alias("start"), F.lit(order).alias("order"), (start + s["length"]).alias("stop"), F.lit(rule.kind).alias("kind"))
        return F.struct(
            (start + s["length"]).alias("at"), F.when(s["fits"], F.concat(done["spans"], F.array(new))).otherwise(done["spans"]).alias("spans")
        ).cast(f"struct<at: int, spans: array<struct<{_fields(span)}>>>")

    def block(done: Column, part: Column) -> Column:
        inner = F.aggregate(part, F.struct(done["at"].alias("at"), F.array().cast(f"array<struct<{_fields(span)}>>").alias("spans")), step)
        return F.struct(inner["at"].alias("at"), F.concat(done["blocks"], F.array(inner["spans"])).alias("blocks"))

    blocks = F.transform(
        F.when(F.size(steps) > 0, F.sequence(F.lit(1), F.size(steps), F.lit(256))).otherwise(F.array().cast("array<int>")),
        lambda i: F.slice(steps, i, 256),
    )
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<array<struct<{_fields(span)}>>>").alias("blocks"))
    return F.flatten(F.aggregate(blocks, start, block, lambda done: done["blocks"]))


def _fields(schema: str) -> str:
    return ", ".join(f"{name}: {kind}" for name, kind in map(str.split, schema.split(", ")))


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id and ``spans``, an array of (start, order, stop, kind) sorted by start, then rule order.

    ``stop`` is exclusive.  Null and empty texts have no spans.  Repeated rows
    each get the same spans.  Other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text")).withColumn("row_key", F.concat_ws(":", F.md5("text"), "id"))
    queries = {r.kind: trigram_query(r.pattern) for r in rules}
    asked = sorted({t for q in queries.values() for c in q for t in c})
    found_all, found_some = F.array(), F.array()
    for order, rule in enumerate(rules):
        if not queries[rule.kind]:
            found_all = F.concat(found_all, spans(F.col("text"), rule, order))
        else:
            found = F.when(F.array_contains("kinds", rule.kind), spans(F.col("text"), rule, order))
            found_some = F.concat(found_some, F.coalesce(found, F.array()))
    everywhere = rows.select("id", "row_key", found_all.alias("scanned"))
    if not asked:
        return everywhere.select(F.col("id").alias(id_col), F.array_sort("scanned").alias("spans"))

    lower = rows.select("row_key", F.lower("text").alias("text"))
    postings = lower.select(
        F.explode(F.array_compact(F.array(*(F.when(F.contains("text", F.lit(t)), F.lit(t)) for t in asked)))).alias("trigram"), "row_key"
    )
    holds = lambda clause: F.forall(F.array(*map(F.lit, sorted(clause))), lambda t: F.array_contains("trigrams", t))
    candidates = (
        postings.groupBy("row_key")
        .agg(F.collect_set("trigram").alias("trigrams"))
        .select(
            F.col("row_key").alias("candidate"),
            F.array_compact(
                F.array(*(F.when(F.exists(F.array(*map(holds, sorted(q, key=sorted))), lambda x: x), F.lit(kind)) for kind, q in queries.items() if q))
            ).alias("kinds"),
        )
        .where(F.size("kinds") > 0)
    )
    candidates = stored(candidates)
    checked = (
        rows.join(candidates, rows["row_key"] == candidates["candidate"])
        .select("candidate", found_some.alias("checked"))
        .where(F.size("checked") > 0)
        .dropDuplicates(["candidate"])
    )
    return everywhere.join(checked, everywhere["row_key"] == checked["candidate"], "left").select(
        F.col("id").alias(id_col), F.array_sort(F.concat("scanned", F.coalesce("checked", F.array()))).alias("spans")
    )


def span_text(found: Column) -> Column:
    """Spans as ``kind:start:stop``, comma-joined."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")
