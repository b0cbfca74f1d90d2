"""Allow or block web pages by their URL.

Rules for hosts and paths come first. Other URLs are judged by their words:
concatenated host names are cut into words by the most probable segmentation
under word frequencies (Viterbi), and a multinomial naive Bayes model scores host
and path words together.

Word frequencies and the model are counted over all URLs with Spark. URLs
teach "block" when they contain a word of the blocklist; the model carries that over
to words that keep such company.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import reduce
from math import log

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from critgrid.llm.common import PAGES, read_columns, stored

#: Host with path, and what holds there and in all subdomains and paths below. The longest rule that fits wins.
RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))

#: Words whose URLs are examples of unwanted pages.
BLOCKED_WORDS = (
    "adult bet bets betting bonus casino cheap dating escort farm gambling hookup jackpot loan loans lottery nude payday pharmacy pills poker porn replica roulette sex slots spam track tracker viagra warez webcam xxx"
).split()

#: Words that say nothing about a page.
_NEUTRAL = frozenset("com de en es fr html http https net org php www".split())

_WORD = re.compile(r"[a-z]+")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both empty for NULL and for text without ``://``."""
    parts = [F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit("")) for group in (1, 2)]
    return F.translate(parts[0], "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), parts[1]


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; NULL if none does."""
    rule = verdict = F.lit(None).cast("string")
    for text, says in sorted(rules, key=lambda r: len(r[0])):
        name, _, below = text.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{below}")
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, says).otherwise(verdict)
    return rule, verdict


def segment(name: str, frequencies: dict[str, float], longest: int = 24) -> list[str]:
    """The most probable way to cut ``name`` into words; unknown words are improbable, the more so the longer they are."""
    rare = min(frequencies.values(), default=0.0) - 1
    best: list[tuple[float, int]] = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        choices = ((best[start][0] + frequencies.get(name[start:end], rare - 3.0 * (end - start)), start) for start in range(max(0, end - longest), end))
        best.append(max(choices))
    words, end = [], len(name)
    while end:
        words.append(name[best[end][1] : end])
        end = best[end][1]
    return words[::-1]


def _tokens(host: Column, path: Column, frequencies: dict[str, float]) -> Column:
    """Words of each URL: host words marked with ``@``, path words as they are."""

    @F.arrow_udf("array<string>")
    def tokens(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        known: dict[str, list[str]] = {}
        for hosts, paths in batches:
            rows = []
            for name, rest in zip(hosts.to_pylist(), paths.to_pylist()):
                row = []
                for mark, text in (("@", name or ""), ("", (rest or "").lower())):
                    for run in _WORD.findall(text):
                        if run not in known:
                            if len(known) > 100_000:
                                known.clear()
                            known[run] = segment(run, frequencies)
                        row += [mark + word for word in known[run] if word not in _NEUTRAL]
                rows.append(row)
            yield pa.array(rows, pa.list_(pa.string()))

    return tokens.asNondeterministic()(host, path)


def word_frequencies(urls: DataFrame, most_words: int = 50_000) -> dict[str, float]:
    """Log frequencies of the ``most_words`` commonest words that stand alone: in paths, or beside a hyphen in hosts.

    Other host names may be several words in one and don't count.
    The size of the vocabulary is a parameter of the model and bounds what
    travels to the tasks; counts are over all URLs. Blocked words are always part of it.
    """
    runs = F.concat(F.regexp_extract_all("host", F.lit("(?<=-)[a-z]+|[a-z]+(?=-)"), F.lit(0)), F.regexp_extract_all(F.lower("path"), F.lit("[a-z]+"), F.lit(0)))
    counts = urls.select(F.explode(runs).alias("word")).groupBy("word").count()
    common = {r["word"]: r["count"] for r in counts.orderBy(F.desc("count"), "word").limit(most_words).collect()}
    common = {word: common.get(word, 1) for word in [*common, *BLOCKED_WORDS]}
    total = sum(common.values())
    return {word: log(count / total) for word, count in common.items()}


def filter_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES, most_words: int = 50_000) -> DataFrame:
    """page_id, host, path, rule, verdict and score of every row of ``pages`` (page_id, url).

    ``score`` is the model's log odds for "block" per word; the verdict is the
    rule's, else ``block`` for a positive score. URLs without words, NULL urls
    and texts that are no URL are allowed. Repeated rows each give a result.
    """
    host, path = host_and_path(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    frequencies = word_frequencies(parts, most_words)
    tokens = stored(parts.withColumn("tokens", _tokens(F.col("host"), F.col("path"), frequencies)), "url-words")

    unwanted = F.arrays_overlap("tokens", F.array(*(F.lit(mark + word) for mark in ("@", "") for word in BLOCKED_WORDS)))
    counted = tokens.select(F.explode("tokens").alias("word"), unwanted.alias("unwanted")).groupBy("word").agg(F.count_if("unwanted").alias("bad"), F.count_if(~F.col("unwanted")).alias("good"))
    totals = tokens.agg(F.sum(F.when(unwanted, F.size("tokens")).otherwise(0)), F.sum(F.when(unwanted, 0).otherwise(F.size("tokens"))), F.count_if(unwanted), F.count_if(~unwanted)).first()
    bad_words, good_words, bad_urls, good_urls = (value or 0 for value in totals)
    vocabulary = len(frequencies)
    odds = counted.orderBy(F.desc(F.col("bad") + F.col("good")), "word").limit(most_words).collect()
    evidence = {r["word"]: log((r["bad"] + 1) / (bad_words + vocabulary)) - log((r["good"] + 1) / (good_words + vocabulary)) for r in odds}
    prior = log((bad_urls + 1) / (good_urls + 1))

    @F.arrow_udf("double")
    def log_odds(rows: pa.Array) -> pa.Array:
        return pa.array([(prior + sum(evidence.get(word, 0.0) for word in row)) / len(row) if row else -1.0 for row in rows.to_pylist()], pa.float64())

    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    scored = tokens.withColumn("score", log_odds.asNondeterministic()("tokens"))
    judged = F.coalesce(verdict, F.when(F.col("score") > 0, "block").otherwise("allow"))
    return scored.select("page_id", "host", "path", rule.alias("rule"), judged.alias("verdict"), "score")


def page_url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """:func:`filter_urls` of the ``pages`` table."""
    return filter_urls(read_columns(spark, source_dir, PAGES, "page_id", "url"))
