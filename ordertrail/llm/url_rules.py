"""URL filtering with pattern rules indexed by their rarest literal token.

A rule is a host and a path prefix, such as ``example.com/en/``; ``*`` in
either part stands for any run of characters.  It fits its host and all
subdomains when the URL's path starts with the rule's path.  Testing every
rule on every URL would cost rules x URLs regular expressions.  Instead each
rule is filed under the one of its literal tokens that is rarest in the
corpus, a URL looks up its own tokens, and only the rules found there run
their regular expression.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SEPARATORS = r"[^0-9a-z]+"


@dataclass(frozen=True)
class Rule:
    """``verdict`` ("allow" or "block") for URLs that fit ``pattern`` (host and path)."""

    verdict: str
    pattern: str

    def regex(self) -> re.Pattern[str]:
        host, slash, path = self.pattern.partition("/")
        part = lambda text, any_run: any_run.join(re.escape(x) for x in text.split("*"))
        return re.compile(rf"(?:[^/]*\.)?{part(host, '[^/]*')}(?=/|$){part(slash + path, '.*')}", re.DOTALL)

    def tokens(self) -> list[str]:
        """Literal tokens that every fitting URL holds whole.

        A token next to ``*``, or at the open end of the path, may be part of
        a longer one in the URL, so it is no safe key.
        """
        text, open_end = self.pattern.lower(), "/" in self.pattern
        return [m[0] for m in re.finditer(r"[0-9a-z]+", text)
                if "*" not in text[max(m.start() - 1, 0):m.end() + 1] and (m.end() < len(text) or not open_end)]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for NULL or without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, parts, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, parts, 2), F.lit(""))


def rarest_tokens(addresses: DataFrame, rules: Sequence[Rule]) -> dict[str, list[Rule]]:
    """File each rule under its token that the fewest addresses hold.

    Only the rules' own tokens are counted, so the counts that come back are
    bounded by the rules, not by the corpus.  Rules without a safe token are
    filed under ``""``, which every URL looks up.
    """
    wanted = sorted({t for r in rules for t in r.tokens()})
    words = F.array_distinct(F.split(F.lower("address"), _SEPARATORS))
    counts = dict.fromkeys(wanted, 0)
    if wanted:
        held = addresses.select(F.explode(F.array_intersect(words, F.lit(wanted))).alias("token"))
        counts |= {r["token"]: r["count"] for r in held.groupBy("token").count().collect()}
    index: dict[str, list[Rule]] = defaultdict(list)
    for rule in rules:
        index[min(rule.tokens(), key=lambda t: (counts[t], t), default="")].append(rule)
    return dict(index)


def judge_urls(pages: DataFrame, rules: Sequence[Rule], default: str = "allow") -> DataFrame:
    """Add ``host, path, rule, verdict`` to every row of ``pages`` (column ``url``).

    The longest fitting rule decides (of equally long ones the first given);
    without one, ``rule`` is NULL and ``verdict`` is ``default``.  A NULL URL,
    or one without ``://``, has an empty host and path and fits no rule.
    Columns of ``pages`` named like an added one are replaced.  Rules are a
    driver-side list, so what each task receives is bounded by that list.
    """
    host, path = host_and_path(F.col("url"))
    parted = pages.withColumns({"host": host, "path": path})
    index = rarest_tokens(parted.select(F.concat("host", "path").alias("address")), rules)
    compiled = {token: [(r.pattern, r.verdict, r.regex()) for r in filed] for token, filed in index.items()}

    @F.pandas_udf("rule string, verdict string")
    def decide(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for addresses in batches:
            yield pd.DataFrame([_longest(a, compiled, default) for a in addresses], columns=["rule", "verdict"])

    return (parted.withColumn("_found", decide(F.concat("host", "path")))
            .withColumns({"rule": F.col("_found.rule"), "verdict": F.col("_found.verdict")})
            .drop("_found"))


def _longest(address: str, index: dict, default: str) -> tuple[str | None, str]:
    best: tuple[str | None, str] = (None, default)
    if address:
        for token in {"", *re.split(_SEPARATORS, address.lower())}:
            for pattern, verdict, regex in index.get(token, ()):
                if len(pattern) > len(best[0] or "") and regex.match(address):
                    best = (pattern, verdict)
    return best
