"""Judging URLs against lists of hosts and paths with a cascade of Bloom filters.

A Bloom filter of the listed keys also lets some other keys through.  When all
keys that can be asked for are known, those are known too: a second filter
holds them, a third the listed keys that the second one catches by mistake, and
so on until no mistake is left.  The cascade then answers exactly for every key
of the corpus, without a join and in little more than a byte per listed key.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.llm.tables import saved, table


@dataclass(frozen=True)
class UrlRule:
    verdict: str  # allow or block
    host: str
    path: str = "/"


RULES = (
    UrlRule("allow", "com"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


@dataclass(frozen=True)
class Level:
    words: Column  # the filter's bits, 64 to an entry
    bits: int
    hashes: int
    seed: int

    def place(self, key: Column, i: int) -> Column:
        return F.pmod(F.xxhash64(key, F.lit(self.seed * 64 + i)), F.lit(self.bits))

    def has(self, key: Column) -> Column:
        def bit(at: Column) -> Column:
            word = F.get(self.words, F.shiftright(at, 6).cast("int"))
            return F.getbit(word, (at % 64).cast("int")) == 1

        return reduce(Column.__and__, [bit(self.place(key, i)) for i in range(self.hashes)])


def fill_level(keys: DataFrame, count: int, error: float, seed: int) -> Level:
    """A filter of ``count`` keys that lets other keys through at about this rate."""
    hashes = max(1, round(math.log2(1 / error)))
    bits = 64 * max(1, math.ceil(count * hashes / math.log(2) / 64))
    level = Level(F.lit(None), bits, hashes, seed)
    at = keys.select(F.explode(F.array(*[level.place(F.col("key"), i) for i in range(hashes)])).alias("at"))
    words = at.groupBy(F.shiftright("at", 6).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, int(at % 64))")).alias("set"))
    filled = [0] * (bits // 64)
    for row in words.collect():  # as long as the list, not the corpus
        filled[row["word"]] = row["set"]
    return Level(F.split(F.lit(",".join(map(str, filled))), ",").cast("array<bigint>"), bits, hashes, seed)


def build_cascade(listed: DataFrame, universe: DataFrame) -> list[Level]:
    """Filters that tell the ``key`` values of ``listed`` from all others in ``universe``."""
    kept = saved(listed.where("key is not null").distinct(), "listed-keys")
    count = kept.count()
    if not count:
        return []
    total = universe.agg(F.approx_count_distinct("key")).first()[0]
    levels = [fill_level(kept, count, min(0.5, count / max(1, total)), 0)]
    wrong = universe.where(levels[0].has(F.col("key"))).distinct().join(kept, "key", "left_anti")
    inside, outside = saved(wrong, "false-keys"), kept
    while count := inside.count():
        levels.append(fill_level(inside, count, 0.5, len(levels)))
        inside, outside = saved(outside.where(levels[-1].has(F.col("key"))), "false-keys"), inside
    return levels


def listed(levels: list[Level], key: Column) -> Column:
    """Whether the cascade's list has this key; exact for keys of its universe."""
    answer = F.lit(False)
    for level in reversed(levels):
        answer = level.has(key) & ~answer
    return answer


def rule_keys(host: Column, path: Column, rules: Sequence[UrlRule]) -> list[Column]:
    """The keys under which a rule could list this URL: its domains, each with starts of its path.

    Only numbers of labels and lengths of paths that some rule has are tried;
    keys that the URL does not have are null.
    """
    labels = sorted({r.host.count(".") + 1 for r in rules})
    lengths = sorted({len(r.path) for r in rules})
    return [
        F.when((F.length(path) >= n) & (host != ""), F.concat(F.substring_index(host, ".", -k), F.substring(path, 1, n)))
        for k in labels
        for n in lengths
    ]


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule] = RULES, default: str = "allow") -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of every URL.

    A rule fits its host and all subdomains where the path starts with its own;
    the longest one decides, and ``default`` where none fits.  A key on both
    lists is blocked.  A null URL, or one without ``://``, has an empty host and
    path and gets the default.
    """
    form = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce("url", F.lit(""))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    parts = pages.select(
        "page_id",
        F.translate(F.regexp_extract(url, form, 1), upper, upper.lower()).alias("host"),
        F.regexp_extract(url, form, 2).alias("path"),
    )
    keys = rule_keys(F.col("host"), F.col("path"), rules) if rules else []
    fits = F.lit(None).cast("struct<size: int, rule: string, verdict: string>")
    if keys:
        universe = parts.select(F.explode(F.array_compact(F.array(*keys))).alias("key"))
        on = {}
        for verdict in ("block", "allow"):
            own = [(r.host.lower() + r.path,) for r in rules if r.verdict == verdict]
            on[verdict] = build_cascade(pages.sparkSession.createDataFrame(own, "key string"), universe)
        found = [
            F.when(
                listed(on["block"], key) | listed(on["allow"], key),
                F.struct(
                    F.length(key).alias("size"),
                    key.alias("rule"),
                    F.when(listed(on["block"], key), "block").otherwise("allow").alias("verdict"),
                ),
            )
            for key in keys
        ]
        fits = F.array_max(F.array(*found))
    judged = parts.withColumn("fits", fits)
    verdict = F.coalesce("fits.verdict", F.lit(default))
    return judged.select("page_id", "host", "path", F.col("fits.rule").alias("rule"), verdict.alias("verdict"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on the URL of every page."""
    return judge_urls(table(spark, folder, "pages", "page_id", "url"))
