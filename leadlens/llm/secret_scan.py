"""Scanning texts for credentials with a trigram inverted index.

Running every rule over every text is slow when most texts hold none.  From
each rule's pattern follow strings that every match contains, and from those a
Boolean query of trigrams.  Postings of just these trigrams are built in one
cheap pass; intersecting them leaves few candidate texts, and only those are
read again and matched.  A rule whose pattern demands no trigram scans all texts.
"""

from __future__ import annotations

import re._parser as regex_parser
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.llm.tables import saved, table


@dataclass(frozen=True)
class Rule:
    kind: str
    pattern: str
    group: int = 0  # the part of a match that must have ``shortest`` characters
    shortest: int = 1


RULES = (
    Rule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        shortest=8,
    ),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"),
    Rule("hub_token", r"gh[opsu]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{20,}"),
)


def _strings(nodes: Sequence) -> tuple[set[str] | None, list[set[str]]]:
    """All strings that the nodes match, if few; and sets of which each match holds a member."""
    run, wanted, exact = {""}, [], True

    def cut() -> None:
        nonlocal run, exact
        if all(len(s) > 2 for s in run):
            wanted.append(run)
        run, exact = {""}, False

    for kind, value in nodes:
        name, own, inner = str(kind), None, []
        if name == "LITERAL":
            own = {chr(value).lower()}
        elif name == "IN" and all(str(k) == "LITERAL" for k, _ in value):
            own = {chr(v).lower() for _, v in value}
        elif name == "SUBPATTERN":
            own, inner = _strings(value[-1])
        elif name == "BRANCH":
            found = [_strings(branch)[0] for branch in value[1]]
            own = set().union(*found) if None not in found else None
        elif name == "MAX_REPEAT":
            least, most, body = value
            own, inner = _strings(body)
            own = (own | {""} if least == 0 else own) if own is not None and most == 1 else None
            inner = inner if least else []
        if own is None or len(own) * len(run) > 64:
            cut()
            wanted += inner
        else:
            run = {a + b for a in run for b in own}
    whole = run if exact else None
    if not exact:
        cut()
    return whole, wanted


def trigram_query(pattern: str) -> list[list[frozenset[str]]]:
    """For a match, every entry must hold; an entry holds if all trigrams of one of its sets occur.

    Trigrams are in lower case.  An empty query excludes no text.
    """
    whole, wanted = _strings(regex_parser.parse(pattern))
    if whole and all(len(s) > 2 for s in whole):
        wanted = [whole]
    query = []
    for strings in wanted:
        sets = {frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in strings}
        query.append(sorted((s for s in sets if not any(other < s for other in sets)), key=sorted))
    return query


def spans(text: Column, rule: Rule, order: int) -> Column:
    """Spans of the leftmost matches that do not overlap, as (start, order, end, kind), by code points."""
    found = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    inner = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)) if rule.group else found
    between = F.split(text, rule.pattern, -1)
    kind = "array<struct<start: int, order: int, end: int, kind: string, size: int>>"
    parts = F.arrays_zip(found.alias("whole"), inner.alias("inner"), between.alias("gap"))
    step = F.aggregate(
        F.filter(parts, lambda p: p["whole"].isNotNull()),
        F.struct(F.lit(0).alias("at"), F.array().cast(kind).alias("spans")),
        lambda state, p: F.struct(
            (state["at"] + F.length(p["gap"]) + F.length(p["whole"])).alias("at"),
            F.concat(
                state["spans"],
                F.array(
                    F.struct(
                        (state["at"] + F.length(p["gap"])).alias("start"),
                        F.lit(order).alias("order"),
                        (state["at"] + F.length(p["gap"]) + F.length(p["whole"])).alias("end"),
                        F.lit(rule.kind).alias("kind"),
                        F.length(p["inner"]).alias("size"),
                    )
                ),
            ).alias("spans"),
        ),
    )["spans"]
    none = F.array().cast(kind)
    return F.when(text.rlike(rule.pattern), F.filter(step, lambda s: s["size"] >= rule.shortest)).otherwise(none)


def trigram_postings(texts: DataFrame, trigrams: Sequence[str]) -> DataFrame:
    """``trigram``, ``doc_id``, ``key``: the texts that hold each of these trigrams, in any case."""
    held = F.array(*[F.when(F.contains("low", F.lit(t)), F.lit(t)) for t in trigrams])
    texts = texts.select("doc_id", "key", F.lower("text").alias("low"))
    return texts.select(F.explode(held).alias("trigram"), "doc_id", "key").where("trigram is not null")


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """``doc_id`` and ``found``: the sorted spans of all rules in each text of ``docs``.

    A null text counts as empty.  Repeated rows and ids each keep their row.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("key", F.xxhash64("text"))
    queries = {rule: trigram_query(rule.pattern) for rule in rules}
    always = [(i, r) for i, r in enumerate(rules) if not queries[r]]
    indexed = [(i, r) for i, r in enumerate(rules) if queries[r]]
    none = F.array().cast("array<struct<start: int, order: int, end: int, kind: string, size: int>>")
    full = F.concat(none, *[spans(F.col("text"), r, i) for i, r in always])
    rows = texts.select("doc_id", "key", full.alias("full"))
    if indexed:
        wanted = sorted({t for _, r in indexed for entry in queries[r] for grams in entry for t in grams})
        postings = saved(trigram_postings(texts, wanted), "trigram-postings")
        many = {r["trigram"]: r["count"] for r in postings.groupBy("trigram").count().collect()}

        def holds(entry: list[frozenset[str]]) -> Column:
            return reduce(Column.__or__, [F.size(F.array_except(F.lit(sorted(g)), F.col("held"))) == 0 for g in entry])

        lists = postings.groupBy("doc_id", "key").agg(F.collect_set("trigram").alias("held"))
        passes = [reduce(Column.__and__, [holds(e) for e in queries[r]]).alias(f"rule{i}") for i, r in indexed]
        fits = lists.select("doc_id", "key", *passes).where(" or ".join(f"rule{i}" for i, _ in indexed))
        fits = fits.withColumnsRenamed({"doc_id": "own_id", "key": "own_key"})

        # the rarest trigram of each alternative spares most texts the way to the join
        rarest = {min(g, key=lambda t: (many.get(t, 0), t)) for _, r in indexed for g in queries[r][0]}
        likely = texts.withColumn("low", F.lower("text"))
        likely = likely.where(reduce(Column.__or__, [F.contains("low", F.lit(t)) for t in sorted(rarest)])).drop("low")
        same = F.col("doc_id").eqNullSafe(F.col("own_id")) & (F.col("key") == F.col("own_key"))
        matched = [F.when(F.col(f"rule{i}"), spans(F.col("text"), r, i)).otherwise(none) for i, r in indexed]
        hits = likely.join(fits, same).select("own_id", "own_key", F.concat(*matched).alias("more"))
        hits = hits.where(F.size("more") > 0).dropDuplicates(["own_id", "own_key"])
        rows = rows.join(hits, same, "left").withColumn("full", F.concat("full", F.coalesce("more", none)))
    return rows.select("doc_id", F.array_sort("full").alias("found"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: counts by kind, and where they stand."""
    found = find_secrets(table(spark, folder, "documents", "doc_id", "text"))
    basic = [r.kind for r in RULES[:3]]

    def joined(kept: Column) -> Column:
        return F.array_join(F.transform(kept, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *map(number, basic),
        F.sha2(joined(F.filter("found", lambda s: s["kind"].isin(*basic))), 256).alias("base_sha256"),
        joined(F.col("found")).alias("spans"),
    )
