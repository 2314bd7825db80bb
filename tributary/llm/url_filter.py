"""URL filter: rules for hosts and paths, and a word model for all other URLs.

Names on the web run words together.  A unigram model splits them by Viterbi search;
multinomial naive Bayes then judges the words of host and path.
"""

from __future__ import annotations

import json
import math
import os
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from pathlib import Path

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.url_words import UNWANTED, WANTED
from tributary.llm.urls import url_host, url_path
from tributary.sources.tables import scan_table

BLOCK, ALLOW = "block", "allow"
#: Verdict, host and path of the rules in force.
RULES = [(BLOCK, "net", "/"), (ALLOW, "example.net", "/en/"), (BLOCK, "example.com", "/de/"),
         (ALLOW, "org", "/fr/")]
TOKENIZER_FILE = "word_bpe_49k.json"
LONGEST_WORD = 20
#: How much more often a URL is fine than not, before any word is seen.
PRIOR_ODDS = 4.0
SMOOTHING = 0.1
#: Cost of a word that the examples hold, at most.
LEARNED_COST = 7.0
#: Names whose words a Python worker remembers before it starts afresh.
REMEMBERED_NAMES = 100_000


def read_word_costs(tokenizer_dir: str | None = None) -> dict[str, float]:
    """Costs of words, by their rank in a public tokenizer's vocabulary under Zipf's law."""
    path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE
    vocabulary = json.loads(path.read_text())["model"]["vocab"]
    words = sorted((rank, token[:-4]) for token, rank in vocabulary.items()
                   if token.endswith("</w>") and re.fullmatch("[a-z]{2,}|[aix]", token[:-4]))
    total = math.log(sum(1 / place for place in range(1, len(words) + 1)))
    return {word: math.log(place) + total for place, (_, word) in enumerate(words, 1)}


class WordModel:
    """Splits names into words and scores the words."""

    def __init__(self, costs: dict[str, float], unwanted: Iterable[str], wanted: Iterable[str]):
        self.unknown = max(costs.values())
        counts = [Counter(w for name in names for w in name.split()) for names in (unwanted, wanted)]
        words = counts[0].keys() | counts[1].keys()
        self.costs = costs | {w: min(LEARNED_COST, costs.get(w, LEARNED_COST)) for w in words}
        sizes = [sum(c.values()) + SMOOTHING * len(words) for c in counts]
        # Unwanted sites use ordinary words too: every other word of their names.
        self.evidence = {w: math.log((1 + (counts[0][w] + SMOOTHING) / sizes[0]
                                      / ((counts[1][w] + SMOOTHING) / sizes[1])) / 2) for w in words}
        self.known: dict[str, tuple[str, ...]] = {}

    def segment(self, name: str) -> tuple[str, ...]:
        """The most probable words that make up a run of letters."""
        if name in self.known:
            return self.known[name]
        best, back = [0.0], [0]
        for end in range(1, len(name) + 1):
            choices = []
            for start in range(max(0, end - LONGEST_WORD), end):
                cost = self.costs.get(name[start:end], self.unknown + 3.0 * (end - start))
                choices.append((best[start] + cost, start))
            cost, start = min(choices)
            best.append(cost)
            back.append(start)
        words, end = [], len(name)
        while end:
            words.append(name[back[end]:end])
            end = back[end]
        if len(self.known) == REMEMBERED_NAMES:
            self.known.clear()
        self.known[name] = tuple(reversed(words))
        return self.known[name]

    def words(self, text: str) -> Iterator[str]:
        for name in re.findall("[a-z]+", text.lower()):
            yield from self.segment(name)

    def odds(self, host: str, path: str) -> float:
        """Log odds that a URL is unwanted, by all words of its host (but the last label) and path."""
        return (sum(self.evidence.get(w, 0.0) for part in (host.rpartition(".")[0], path)
                    for w in self.words(part)) - math.log(PRIOR_ODDS))


def _fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest rule that fits, as a struct of rule and verdict, or null."""
    found = F.lit(None)
    for verdict, at, below in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = (F.concat(F.lit("."), host).endswith("." + at)) & path.startswith(below)
        found = F.when(fits, F.struct(F.lit(at + below).alias("rule"), F.lit(verdict).alias("verdict"))
                       ).otherwise(found)
    return found


def judge_urls(pages: DataFrame, model: WordModel,
               rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """Allow or block every row of ``pages`` (page_id, url).

    A rule (verdict, host, path) fits its host and all subdomains where the url's path
    starts with the rule's; of several the longest wins.  Urls that no rule fits are
    blocked when the word model holds them more likely unwanted than not.  Returns
    ``page_id``, ``host``, ``path``, ``rule`` (null if none fits), ``verdict`` and
    ``log_odds`` of the word model.  A null url, or one without ``://``, has an empty host
    and path and is allowed.  Other columns are ignored.
    """
    sent = pages.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def odds(host: pd.Series, path: pd.Series) -> pd.Series:
        return pd.Series([sent.value.odds(h, p) for h, p in zip(host, path)], dtype=float)

    parts = pages.select("page_id", url_host(F.col("url")).alias("host"),
                         url_path(F.col("url")).alias("path"))
    judged = parts.withColumns({"log_odds": odds("host", "path"),
                                "found": _fitting_rule(F.col("host"), F.col("path"), rules)})
    return judged.select("page_id", "host", "path", F.col("found.rule").alias("rule"),
                         F.coalesce("found.verdict", F.when(F.col("log_odds") > 0, BLOCK)
                                    .otherwise(ALLOW)).alias("verdict"), "log_odds")


def examples(names: str) -> list[str]:
    return [name.strip() for name in names.split(",")]


def page_verdicts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The verdict on the url of every page."""
    model = WordModel(read_word_costs(tokenizer_dir), examples(UNWANTED), examples(WANTED))
    return judge_urls(scan_table(spark, data_dir, "pages"), model)
