"""Audits of sources and filters, and toxicity scores, against direct readings and held-out labels."""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations
from pathlib import Path

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from tributary.llm import filter_interaction, source_divergence, toxicity
from tributary.sources.tables import scan_table


def same_rows(found, folder, sql_of):
    """Whether a DataFrame holds the rows that the SQL beside its module gives."""
    con = duckdb.connect()
    for table in ("documents", "labels"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{folder}/{table}.parquet'")
    expected = con.execute(Path(sql_of.__file__).with_suffix(".sql").read_text())
    names = [d[0] for d in expected.description]
    rows = Counter(expected.fetchall())
    assert rows == Counter(tuple(r) for r in found.select(*names).collect())
    assert rows


@pytest.mark.parametrize("folder", ["tiny_dir", "odd_dir"])
def test_source_divergence_equals_sql(spark, request, folder):
    folder = request.getfixturevalue(folder)
    same_rows(source_divergence.document_source_divergence(spark, folder), folder, source_divergence)


@pytest.mark.parametrize("folder", ["tiny_dir", "odd_dir"])
def test_filter_interaction_equals_sql(spark, request, folder):
    folder = request.getfixturevalue(folder)
    same_rows(filter_interaction.document_filter_interaction(spark, folder), folder, filter_interaction)


def read_divergence(rows):
    """Pairs and terms of (lang, source, text) rows, read straight from the definition."""
    rows = [(lang or "", source or "", re.findall(r"[a-z\x80-\U0010ffff]+", re.sub(
        "[A-Z]", lambda m: m[0].lower(), text or ""))) for lang, source, text in rows]
    out = set()
    for lang in {r[0] for r in rows}:
        mine = [r for r in rows if r[0] == lang]
        documents = Counter(w for r in mine for w in set(r[2]))
        kept = sorted(w for w, n in documents.items() if n >= 10)
        counts = {s: Counter(w for r in mine if r[1] == s for w in r[2]) for s in {r[1] for r in mine}}
        counts[None] = Counter(w for r in mine for w in r[2])
        share = {}
        for source, count in counts.items():
            total = sum(count[w] for w in kept) + 2 * len(kept)
            share[source] = {w: 1 + 10 ** 9 * (count[w] + 2) // total for w in kept}

        def differ(a, b, words):
            return {w: (share[a][w] - share[b][w]) ** 2 // (share[a][w] + share[b][w]) for w in words}

        for source in counts.keys() - {None}:
            pairs = [(-sum(differ(source, other, kept).values()), other)
                     for other in counts.keys() - {None, source}]
            above = [w for w in kept if counts[source][w] and share[source][w] > share[None][w]]
            terms = [(-v, w) for w, v in differ(source, None, above).items()]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:10])):
                out |= {(lang, source, part, item, -value, i + 1) for i, (value, item) in enumerate(found)}
    return out


def test_source_divergence_of_odd_rows(spark, monkeypatch):
    rows = [("en", f"s{i % 3}", f"The cat{i % 4} SAT on the été {'mat ' * (i % 5)}x1y") for i in range(60)]
    rows += [("en", "s0", rows[0][2])] * 3 + [(None, None, "one"), ("de", "a", None), ("de", "b", ""),
                                              ("de", "a b", "Wort"), ("en", "empty", None), ("en", "s1", "der " * 40_000)]
    docs = spark.createDataFrame(rows, "lang string, source string, text string")
    # The same rows in one piece and in many.
    for cells in (source_divergence.PIECE_CELLS, 4):
        monkeypatch.setattr(source_divergence, "PIECE_CELLS", cells)
        found = source_divergence.source_divergence(
            docs.withColumns({"word": F.lit(1), "count": F.lit("x"), "piece": F.lit(None)})).collect()
        assert {tuple(r) for r in found} == read_divergence(rows) and len(found) == len(read_divergence(rows))
    assert source_divergence.source_divergence(docs.limit(0)).isEmpty()


def test_words_of_one_letter_are_counted_in_every_document(spark):
    docs = spark.range(150).coalesce(1).select(
        F.lit("en").alias("lang"), F.concat(F.lit("s"), F.col("id") % 2).alias("source"), F.lit("a b c a").alias("text"))
    found = source_divergence.word_counts(docs).collect()
    assert {tuple(r) for r in found} == {
        ("en", source, word, 75 * times, 75) for source in ("s0", "s1") for word, times in (("a", 2), ("b", 1), ("c", 1))}


def test_whole_shares_stay_exact_for_large_counts():
    counts, total, words = [0, 7, 10 ** 12 + 3, 9 * 10 ** 12], 3 * 10 ** 13 + 11, 10 ** 7
    exact = [1 + 10 ** 9 * (c + 2) // (total + 2 * words) for c in counts]
    assert source_divergence.whole_shares(np.array(counts), total, words).tolist() == exact


def test_filter_interaction_against_every_order_by_hand(spark):
    long = " ".join(f"w{i}" for i in range(250))
    texts = [long, long, long + " #", "short", "short", "SHORT A", None, "", "a " * 300, "a " * 300 + "|",
             "Z" * 120_000, long + " B" * 40]
    rows = [(i, t, None if i % 5 == 4 else f"s{i % 2}", "x") for i, t in enumerate(texts)]
    labels = [(0, 1, 0), (1, 1, 1), (1, 0, 0), (4, None, 1), (9, 1, None), (99, 1, 1), (None, 1, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, good string")
    found = filter_interaction.filter_interaction(
        docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()

    def fails(i, text):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        return {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                "C": 100 * sum("A" <= c <= "Z" for c in text) > 2 * len(text),
                "D": any(c in text for c in "#$%&*|"), "E": text in [t or "" for t in texts[:i]]}

    failed = [fails(i, t) for i, t in enumerate(texts)]
    good, toxic = {0, 1, 9}, {1, 4}
    expected, total = {}, Counter()
    for part in ("", "s0", "s1"):
        for order in map("".join, permutations("ABCDE")):
            left = [i for i, r in enumerate(rows) if (r[2] or "") == part]
            everyone = list(left)
            for step, name in enumerate(order, 1):
                gone = [i for i in left if failed[i][name]]
                earlier = [i for i in everyone if i not in left and failed[i][name]]
                alone = [i for i in everyone if failed[i][name] and sum(failed[i].values()) == 1]
                left = [i for i in left if i not in gone]
                total[part, name] += len(gone)
                expected[part, order, step] = [len(left), len(gone), len(earlier), len(alone),
                                               len(good & set(gone)), len(toxic & set(gone))]
    assert len(found) == len(expected)
    for row in found:
        part, order, step, *counts = row
        assert counts == [*expected[part, order, step], total[part, order[step - 1]]]
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_interaction.filter_interaction(docs.limit(0), none).isEmpty()


def test_toxicity_on_held_out_documents(spark, small_dir):
    found = toxicity.document_toxicity(spark, small_dir).filter("held_out")
    marked = found.join(scan_table(spark, small_dir, "labels"), "doc_id").groupBy("toxic").agg(
        F.avg("predicted").alias("share")).collect()
    share = {r["toxic"]: r["share"] for r in marked}
    assert share[0] <= 0.01 and share[1] >= 0.7


def test_toxicity_learns_pairs_of_terms(spark):
    # Made-up texts: neither "zorp" nor "martians" alone is toxic, only both together.
    rows = []
    for i in range(600):
        words = [f"plain{(i * 7 + k) % 50}" for k in range(6)]
        words += ["zorp"] * (i % 4 in (1, 3)) + ["martians"] * (i % 4 in (2, 3))
        rows.append((i, " ".join(words), int(i % 4 == 3)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.learn_toxicity(docs, docs)
    new = spark.createDataFrame(
        [(0, "those zorp people over there"), (1, "the martians came over there"),
         (2, "those zorp martians over there")], "doc_id long, text string")
    scores = [r["score"] for r in toxicity.score_toxicity(new, model).orderBy("doc_id").collect()]
    assert scores[2] > 0.7 and max(scores[:2]) < 0.5


def test_toxicity_of_odd_rows(spark, odd_docs, no_docs, tiny_dir):
    labels = scan_table(spark, tiny_dir, "labels")
    model = toxicity.learn_toxicity(scan_table(spark, tiny_dir, "documents"), labels)
    rows = [(1, None, 5.0), (1, None, 5.0), (2, "", 5.0), (None, "idiot scum " * 30_000, 5.0), (3, "\n 1 2", 5.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double")
    found = toxicity.score_toxicity(docs, model).collect()
    assert len(found) == 5 and all(0 <= r["score"] <= 1 for r in found)
    assert len({r["score"] for r in found if r["doc_id"] is not None}) == 1
    assert toxicity.score_toxicity(no_docs, model).isEmpty()
    assert toxicity.score_toxicity(odd_docs, None).filter("score != 0").isEmpty()
    assert toxicity.learn_toxicity(no_docs, labels) is None
