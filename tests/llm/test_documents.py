"""Operators on documents against direct readings of what they promise, on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tributary.llm import (
    components,
    decontamination,
    fingerprints,
    language_id,
    near_duplicates,
    packing,
    personal_data,
    sharding,
)
from tributary.sources.tables import scan_table


def words_of(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lower)


def shingle_set(text, size):
    found = words_of(text)
    if len(found) >= size:
        return {tuple(found[i:i + size]) for i in range(len(found) - size + 1)}
    return {tuple(found)} if found else set()


def smallest_reachable(nodes, links):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            if label[a] != low or label[b] != low:
                label[a] = label[b] = low
                changed = True
    return label


@pytest.fixture(scope="module")
def edited_docs():
    """Random texts with edited copies, copies of copies, and one large group around one text."""
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = []
    for group in range(30):
        text = [rng.choice(vocabulary) for _ in range(rng.randint(3, 120))]
        for _ in range(60 if group == 0 else rng.randint(1, 5)):
            texts.append(" ".join(text))
            text = list(text)
            for _ in range(rng.randint(0, 3)):
                text[rng.randrange(len(text))] = rng.choice(vocabulary)
    rng.shuffle(texts)
    return list(enumerate(texts, 10))


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates_equal_brute_force(spark, edited_docs, size):
    sets = {i: shingle_set(t, size) for i, t in edited_docs}
    links = [(a, b) for a in sets for b in sets if a < b
             and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    want = smallest_reachable(sets, links)
    docs = spark.createDataFrame(edited_docs, "doc_id long, text string")
    got = near_duplicates.near_duplicates(docs, words=size).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {
        i: (len(sets[i]), want[i], want[i] == i) for i in sets}


def test_near_duplicates_of_odd_rows(odd_docs, no_docs):
    got = near_duplicates.near_duplicates(odd_docs, words=2).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id, r.kept) for r in got) == Counter([
        (1, 0, 1, True), (2, 0, 2, True), (3, 0, 3, True), (4, 1, 4, True), (4, 1, 4, True),
        (None, 4, None, True), (5, 2, 5, True), (6, 2, 6, True), (7, 2, 7, True)])
    assert near_duplicates.near_duplicates(no_docs).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.range(200).select(F.col("id").alias("high"), (F.col("id") + 1).alias("low"))
    found = {r.node: r.component for r in components.components(links).collect()}
    assert found == {i: 0 for i in range(1, 201)}


def test_contained_items_equal_brute_force(spark, odd_docs, no_docs):
    rng = random.Random(9)
    items = [(i, " ".join(f"v{rng.randrange(300)}" for _ in range(rng.randint(2, 60)))) for i in range(40)]
    docs = []
    for i in range(60):
        parts = [f"u{rng.randrange(500)}" for _ in range(rng.randint(0, 4000))]
        for _ in range(rng.choice([0, 1, 12])):
            found = rng.choice(items)[1].split()
            cut = rng.randint(0, len(found) // 4)
            at = rng.randint(0, len(parts))
            parts[at:at] = found[cut:]
        docs.append((i, " ".join(parts)))
    docs.append((99, items[0][1].upper()))
    want = set()
    for i, text in docs:
        whole = shingle_set(text, 5)
        for j, item in items:
            own = shingle_set(item, 5)
            if len(own & whole) >= 0.8 * len(own):
                want.add((i, j, len(own), len(own & whole)))
    benchmark = spark.createDataFrame([*items, (77, None), (78, "")], "item_id long, text string")
    got = decontamination.contained_items(spark.createDataFrame(docs, "doc_id long, text string"), benchmark)
    assert {tuple(r)[:4] for r in got.collect()} == want
    assert decontamination.contained_items(no_docs, benchmark).count() == 0
    assert decontamination.contained_items(odd_docs, benchmark.limit(0)).count() == 0
    own = odd_docs.filter("doc_id = 4").limit(1).select(F.lit(1).alias("item_id"), "text")
    assert [r.doc_id for r in decontamination.contained_items(odd_docs, own).collect()] == [4, 4]


def test_a_short_item_does_not_widen_the_search_for_others():
    rng = np.random.default_rng(4)
    draw = lambda n: np.unique(rng.integers(0, 1 << 63, n, dtype=np.uint64))
    items = [(i, draw(int(rng.integers(20, 400)))) for i in range(500)] + [(900, draw(1))]
    index = decontamination.ItemIndex(items, 0.8)
    for i, found in items[::25] + items[-1:]:
        # A long document with four fifths of one item, and a few shingles of every other.
        rest = np.concatenate([rng.choice(s, min(len(s) - 1, 2), replace=False) for _, s in items])
        part = rng.choice(found, -(-4 * len(found) // 5), replace=False)
        document = np.unique(np.concatenate([part, rest, draw(5000)]))
        assert i in [item for item, _, _ in index.search(document)]
        assert len(index.candidates(part)) == 1
        assert len(index.candidates(document)) < 250


def test_languages_on_held_out_documents(spark, small_dir):
    docs = scan_table(spark, small_dir, "documents")
    rows = language_id.document_languages(spark, small_dir).join(docs.select("doc_id", "lang"), "doc_id")
    seen = rows.filter("held_out and lang is not null").collect()
    assert len(seen) > 100
    assert np.mean([r.lang == r.lang_pred for r in seen]) > 0.97
    assert all(0 <= r.score <= 1 for r in seen)


def test_languages_of_odd_rows(spark, odd_docs, no_docs, tiny_dir):
    model = language_id.learn_languages(scan_table(spark, tiny_dir, "documents"))
    found = language_id.identify_languages(odd_docs, model)
    assert found.columns == [*odd_docs.columns, "lang_pred", "score"]
    und = [r.doc_id for r in found.collect() if r.lang_pred == "und"]
    assert und == [1, 2, 3, 5]
    assert language_id.learn_languages(no_docs) is None
    assert {r.lang_pred for r in language_id.identify_languages(odd_docs, None).collect()} == {"und"}


def test_phrases_are_the_longest_matches():
    samples = {"a": ["abracadabra abra"], "b": ["bananas and cabanas"]}
    parser = language_id.CrossParser(samples)
    text, starts = parser.symbols("cabana abba")

    def count(sample):
        sample, line, n = f" {sample}", " cabana abba", 0
        while line:
            size = max([k for k in range(len(line) + 1) if line[:k] in sample] + [1])
            line, n = line[max(size, 1):], n + 1
        return n

    assert parser.phrases(text, starts)[:, 0].tolist() == [count(t[0]) for t in samples.values()]


def test_fingerprints_of_edited_texts(spark, odd_docs, no_docs):
    order = sorted(((i if i is not None else -1, t or "") for i, t in
                    (tuple(r) for r in odd_docs.select("doc_id", "text").collect())))
    want = []
    for k, (i, text) in enumerate(order):
        after, half = order[(k + 1) % len(order)][1], len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        want.append((i, len(text), hashlib.sha256(edited.encode()).hexdigest()))
    got = fingerprints.edited_fingerprints(odd_docs).collect()
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.n_chars, r.edited_sha256) for r in got) == sorted(want)
    assert fingerprints.edited_fingerprints(no_docs).count() == 0
    one = fingerprints.edited_fingerprints(spark.createDataFrame([(1, "abcd")], "doc_id long, text string"))
    assert one.first().edited_sha256 == hashlib.sha256(b"abab").hexdigest()


def test_likeness_follows_what_texts_share():
    rng = random.Random(2)
    text = "".join(rng.choice("abcdefgh ") for _ in range(4000))
    other = "".join(rng.choice("abcdefgh ") for _ in range(4000))
    own = fingerprints.fingerprint(text)
    like = [fingerprints.likeness(own, fingerprints.fingerprint(t))
            for t in (text, text[:900] + "!" + text[900:], text[2000:] + text[:2000], text[:2000] + other[:2000], other)]
    assert like[0] == 1 and like[1] > 0.9 and like[2] > 0.85 and 0.4 < like[3] < 0.6 and like[4] < 0.05


@pytest.mark.parametrize("size", [40, 60, 100, 200, 1000])
def test_likeness_of_texts_that_share_half(size):
    rng = random.Random(size)
    draw = lambda: "".join(rng.choice("abcdefgh ") for _ in range(size))
    for _ in range(20):
        one, other = draw(), draw()
        kept, *changed = map(fingerprints.fingerprint, (
            one, one[:size // 2] + other[size // 2:], other[:size // 2] + one[size // 2:], other))
        start, end, none = (fingerprints.likeness(kept, c) for c in changed)
        assert 0.4 <= start <= 0.6 and 0.4 <= end <= 0.6 and none <= 0.1


def test_likeness_of_near_copies_does_not_fall_with_length():
    rng = random.Random(5)
    # Made-up words, the short ones as common as in prose.
    words = ["".join(rng.choice("abcdefghijklmnoprstu") for _ in range(2 + k // 250)) for k in range(2000)]

    def write(count):
        return [words[int(2000 * rng.random() ** 3)] for _ in range(count)]

    for count in (100, 1000, 5000, 25000):
        text = write(count)
        edited = [w if k % 50 != 25 else "changed" + str(k) for k, w in enumerate(text)]
        own, near, other = (fingerprints.fingerprint(" ".join(t)) for t in (text, edited, write(count)))
        assert fingerprints.likeness(own, near) > 0.7
        assert fingerprints.likeness(own, other) < 0.05


def test_secrets_without_digits_are_candidates(spark):
    # Made-up secret; the second text has a digit elsewhere.
    secret = "QwErTyUiOpAsDfGhJkLz"
    texts = spark.createDataFrame([(f"token = {secret} end",), (f"token = {secret} end 7",)], "text string")
    spans = personal_data.found_spans(F.col("text"), "secret", personal_data.CANDIDATES["secret"])
    assert [[s.found for s in r.spans] for r in texts.select(spans.alias("spans")).collect()] == [[secret]] * 2


def test_packing_places_every_token(spark, odd_docs, no_docs):
    tokenizer = packing.read_tokenizer()
    plain = Tokenizer.from_str(tokenizer)
    pieces = packing.token_pieces(odd_docs, tokenizer, capacity=50)
    rows = packing.pack(pieces, capacity=50).collect()
    want = Counter()
    for doc_id, text in odd_docs.select("doc_id", "text").collect():
        ids = plain.encode(text or "", add_special_tokens=False).ids + [1]
        for start in range(0, len(ids), 50):
            part = np.array(ids[start:start + 50], "<u4")
            want[(doc_id, start // 50, start, tuple(part.tolist()), zlib.crc32(part.tobytes()))] += 1
    assert Counter((r.doc_id, r.piece, r.start, tuple(r.ids), r.ids_crc32) for r in rows) == want
    filled = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert filled.get(r.sequence_id, 0) == r.offset
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 50
    assert packing.pack(packing.token_pieces(no_docs, tokenizer)).count() == 0
    clashing = pieces.withColumns({c: F.lit("own") for c in ("_piece", "_rank", "_place", "_rows")})
    again = packing.pack(clashing, capacity=50)
    assert again.filter("_piece = 'own' and _rank = 'own' and _place = 'own' and _rows = 'own'").count() == len(rows)


def test_remembered_words_are_bounded(monkeypatch):
    tokenizer = packing.read_tokenizer()
    texts = pa.array([" ".join(f"word{i * k}" for i in range(60)) for k in range(1, 9)])
    ids, edges = packing.WordEncoder(tokenizer).encode(texts)
    monkeypatch.setattr(packing, "REMEMBERED_WORDS", 100)
    monkeypatch.setattr(packing, "WORDS_AT_ONCE", 7)
    encoder = packing.WordEncoder(tokenizer)
    for i, (low, high) in enumerate(zip(edges[:-1], edges[1:])):
        found, _ = encoder.encode(texts[i:i + 1])
        assert found.tolist() == ids[low:high].tolist() and len(encoder.known) <= 100


def test_best_fit_equals_one_document_at_a_time():
    rng = random.Random(4)
    for _ in range(50):
        capacity = rng.randint(5, 60)
        counts = {n: rng.randint(1, 9) for n in rng.sample(range(1, capacity + 1), rng.randint(1, 5))}
        placed = packing.best_fit(counts, capacity)
        used = {s + k for _, _, n, s, _ in placed for k in range(n)}
        gaps = []
        for length in sorted((n for n, c in counts.items() for _ in range(c)), reverse=True):
            fitting = [g for g in gaps if g >= length]
            gap = min(fitting) if fitting else capacity
            if fitting:
                gaps.remove(gap)
            gaps.append(gap - length)
        assert len(used) == len(gaps)


#: Made-up personal data; none of it belongs to anyone.
PERSONAL = [
    ("mail a.b@c-d.example.org now", "email:5:24"), ("x@y and x@y.z@q.r", "email:8:13"),
    ("ip 10.0.0.255 or 10.0.0.256", "ip:3:13"), ("card 4111 1111 1111 1111.", "card:5:24"),
    ("card 4111 1111 1111 1112.", ""), ("\U0001F600 +1 (212) 555-0100!", "phone:2:19"), ("", ""), (None, ""),
]


def test_fixed_patterns_and_masks(spark):
    docs = spark.createDataFrame([(i, t, "own") for i, (t, _) in enumerate(PERSONAL)],
                                 "doc_id long, text string, spans string")
    found = personal_data.find_personal_data(docs).orderBy("doc_id")
    listed = [",".join(f"{s.kind}:{s.start}:{s.end}" for s in r.base) for r in found.collect()]
    assert listed == [want for _, want in PERSONAL]
    masked = personal_data.mask_personal_data(docs).orderBy("doc_id").collect()
    assert masked[0].text == "mail <email> now" and masked[5].text == "\U0001F600 <phone>!"
    assert masked[7].text is None and masked[0].spans == "own"


def test_learned_candidates(spark):
    # Made-up credentials.
    texts = ['token = "0123456789abcdef0123456789abcdef01234567" end', "an extraordinarily long word",
             "mail jane (at) example (dot) com", "order 123-456-7890", "call 123-456-7890"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: [s.kind for s in r.spans] for r in personal_data.find_personal_data(docs).collect()}
    assert got == {0: ["secret"], 1: [], 2: ["spelled_email"], 3: [], 4: ["local_phone"]}


def test_secrets_without_their_names(spark):
    # Made-up credentials, then clean texts.
    texts = ["aws_secret_access_key=|wJalrXUtnFEMIK7MDENGbPxRfiCYzKfQpLmNoRst|", "password=|qwmzhtrplkvnbxgfdsay|",
             "api_key = |QWMZHTRPLKVNBXGFDSAY|", "DB_TOKEN=|0123456789abcdef0123456789abcdef| next",
             "secret phone |123-456-7890|", "the internationalization of well-established standards",
             "max_connection_count=unlimited", "He said: institutionalisation", "====================", "a=b=c==d"]
    docs = spark.createDataFrame([(i, t.replace("|", "")) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: [(s.start, s.end) for s in r.spans] for r in personal_data.find_personal_data(docs).collect()}
    assert got == {i: [(t.index("|"), t.rindex("|") - 1)] if "|" in t else [] for i, t in enumerate(texts)}


def test_long_runs_are_read_once(spark):
    docs = spark.createDataFrame([(1, "a" * 300_000 + " " + "7" * 300_000 + "a." * 100_000)],
                                 "doc_id long, text string")
    assert personal_data.find_personal_data(docs).first().base == []


def test_shards_move_only_to_the_new_one(spark, odd_docs, no_docs):
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.lit("same").alias("text"))
    rows = sharding.assign_shards(docs, [1.0, 2.0, 1.0]).collect()
    assert all(r.grown_shard in (r.shard, 3) for r in rows)
    shares = Counter(r.shard for r in rows)
    assert 0.45 < shares[1] / 6000 < 0.55
    for shard, size in shares.items():
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(size))
    odd = sharding.assign_shards(odd_docs, [1.0, 1.0]).collect()
    assert len(odd) == odd_docs.count()
    assert {(r.size, r.text_crc32) for r in odd if r.doc_id in (1, 2)} == {(8, 0)}
    assert sharding.assign_shards(no_docs, [1.0]).count() == 0


def test_tokenizer_folder_is_a_parameter(tmp_path):
    (tmp_path / packing.TOKENIZER_FILE).write_text("{}")
    assert packing.read_tokenizer(str(tmp_path)) == "{}"
    assert os.environ["TOKENIZER_DIR"]
