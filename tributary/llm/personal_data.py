"""Personal data in texts: fixed patterns, and candidates judged by boosted trees.

Every step is a built-in column expression on the row's own text, so nothing is
shuffled.  Positions count code points.
"""

from __future__ import annotations

import json
import random
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.span_model import calibrated_threshold, fit_trees, score_column, score_rows
from tributary.sources.tables import scan_table

#: Patterns whose matches are always personal data if they pass the check of their kind.
#: A match starts where its run of characters does or the last match ended, so that long
#: runs are read once.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: Generators of candidates: wide nets, most of whose catch may be harmless.
CANDIDATES = {
    # In name=value the value alone; a plain word only where a sign or quote announces it.
    "secret": r"(?<![A-Za-z0-9+/_-])(?:(?<=[=:\"'] ?)|(?![A-Za-z][a-z]*+(?![A-Za-z0-9+/_-])))"
              r"[A-Za-z0-9+/_-]{12,}+(?:={1,2}(?![A-Za-z0-9+/_=-])|(?!=[A-Za-z0-9+/_-]))",
    "local_phone": r"(?<![0-9+])\(?[0-9]{2,4}\)?[ .-][0-9]{3,4}[ .-][0-9]{3,4}(?![0-9])",
    "account": r"(?<![A-Za-z0-9])(?:[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}+(?: ?[A-Z0-9]{1,3})?"
               r"|[0-9]{3}-[0-9]{2}-[0-9]{4})(?![A-Za-z0-9])",
    "spelled_email": r"(?i)(?<![a-z0-9._-])[a-z0-9._-]{1,64}+ ?[\[(]? ?at ?[\])]? ?[a-z0-9-]{1,64}+"
                     r"(?: ?[\[(]? ?dot ?[\])]? ?[a-z]{2,12})++",
}
#: What a text must hold for a pattern to be tried at all.
NEEDS = {"email": "@", "phone": r"\+[0-9]", "spelled_email": r"(?i)\bdot\b",
         "secret": CANDIDATES["secret"]}
CONTEXT = 24
CUES = {
    "secret": r"(?i)(token|secret|passw(or)?d|api.?key|access.?key|private.?key|credential|bearer)",
    "local_phone": r"(?i)(phone|tel|call|mobile|cell|fax|contact)",
    "account": r"(?i)(iban|account|ssn|social security|insurance|passport|tax.?id)",
    "spelled_email": r"(?i)(mail|contact|write|reach)",
}
KINDS = [*PATTERNS, *CANDIDATES]


def found_spans(text: Column, kind: str, pattern: str) -> Column:
    """Leftmost non-overlapping matches: an array of (start, rank of kind, kind, end, found)."""
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(hits))
    none = F.expr("CAST(array() AS ARRAY<STRUCT<start: INT, rank: INT, kind: STRING, end: INT, "
                  "found: STRING>>)")

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["hit"])
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("rank"),
                        F.lit(kind).alias("kind"), end.alias("end"), pair["hit"].alias("found"))
        return F.struct(end.alias("at"), F.concat(state["out"], F.array(span)).alias("out"))

    pairs = F.zip_with(gaps, hits, lambda gap, hit: F.struct(gap.alias("gap"), hit.alias("hit")))
    spans = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), none.alias("out")), add)["out"]
    return F.when(text.rlike(NEEDS.get(kind, "[0-9]")), spans).otherwise(none)


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    def add(total: Column, place: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - place, F.lit(1)).cast("int")
        twice = F.when(place % 2 == 1, 2 * digit).otherwise(digit)
        return total + F.when(twice > 9, twice - 9).otherwise(twice)

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add) % 10 == 0


def _small_part(part: Column) -> Column:
    short = F.regexp_replace(part, "^0+", "")
    return (F.length(short) <= 3) & (F.coalesce(short.try_cast("int"), F.lit(0)) <= 255)


CHECKS = {
    "email": lambda found: F.lit(True),
    "ip": lambda found: F.forall(F.split(found, r"\."), _small_part),
    "card": lambda found: F.length(_digits(found)).between(14, 19) & _passes_luhn(_digits(found)),
    "phone": lambda found: F.length(_digits(found)).between(10, 15),
}


def base_spans(text: Column) -> Column:
    """All spans of the fixed patterns, by start, then kind."""
    def passing(kind: str) -> Column:
        return F.filter(found_spans(text, kind, PATTERNS[kind]), lambda s: CHECKS[kind](s["found"]))

    return F.sort_array(F.concat(*map(passing, PATTERNS)))


def _features(text: Column, span: Column) -> Column:
    """Format and context of a candidate as an array of numbers."""
    found = span["found"]
    before = F.substring(text, F.greatest(span["start"] - CONTEXT, F.lit(0)) + 1,
                         F.least(span["start"], F.lit(CONTEXT)))
    cue = reduce(lambda rest, k: F.when(span["kind"] == k, before.rlike(CUES[k])).otherwise(rest),
                 CANDIDATES, F.lit(False))
    size = F.length(found)
    digits = F.length(_digits(found))
    numbers = [
        cue, before.rlike(r"[=:]\s*[\"']?$"), size, digits / size,
        F.length(F.regexp_replace(found, "[^A-Z]", "")) / size,
        F.size(F.array_distinct(F.split(found, ""))), found.rlike("^[0-9a-f]+$"),
        found.rlike("[0-9]") & found.rlike("[A-Za-z]"), F.size(F.split(found, "[A-Za-z][0-9]|[0-9][A-Za-z]")),
        found.rlike(r"[\[(]"), found.rlike("[/_=-]{2}"), span["rank"],
    ]
    return F.array(*[n.cast("double") for n in numbers])


def _examples(seed: int = 7, rounds: int = 40) -> list[tuple[str, str, int]]:
    """Made-up texts, each with one candidate (kind, text, label), drawn from templates."""
    rng = random.Random(seed)

    def draw(letters: str, count: int) -> str:
        return "".join(rng.choice(letters) for _ in range(count))

    small, digits = "abcdefghijklmnopqrstuvwxyz", "0123456789"
    mixed = small + small.upper() + digits
    out = []
    for _ in range(rounds):
        key = rng.choice(["token", "secret", "password", "api_key", "access key", "Bearer", "aws_secret_access_key"])
        sign = rng.choice([" = \"", ": ", "=", " '", " = "])
        local = f"{draw(digits, 3)}-{draw(digits, 3)}-{draw(digits, 4)}"
        word = draw(small, rng.randint(12, 30))
        out += [
            ("secret", f"{key}{sign}{draw('0123456789abcdef', rng.choice([32, 40, 64]))}", 1),
            ("secret", f"{key}{sign}{draw(mixed, rng.randint(16, 48))}", 1),
            ("secret", f"{key}{rng.choice(['=', ' = ', ': '])}{rng.choice([word, word.upper()])}", 1),
            ("secret", f"{rng.choice(['name', 'title', 'see', 'He said'])}{sign}{word}", 0),
            ("secret", f"a {word[:7]}-{word[7:]} one", 0),
            ("secret", f"The {word.upper()} of", 0), ("secret", f"{key} {word[:6]}-{word[6:]} and", 0),
            ("secret", f"and {draw(digits, rng.randint(12, 20))} in", 0),
            ("secret", f"see {word[:6]}/{word[6:]}/{draw(digits, 4)} for", 0),
            ("secret", "so " + rng.choice("-=_") * rng.randint(12, 60), 0),
            ("local_phone", f"{rng.choice(['call', 'phone', 'Tel.', 'mobile:'])} {local}", 1),
            ("local_phone", f"{rng.choice(['part', 'lines', 'order', 'from'])} {local}", 0),
            ("account", f"{rng.choice(['IBAN', 'account', 'iban:'])} DE{draw(digits, 20)}", 1),
            ("account", f"{rng.choice(['SSN', 'social security'])} {local[:3]}-{draw(digits, 2)}-{draw(digits, 4)}", 1),
            ("account", f"{rng.choice(['model', 'part', 'serial'])} AB{draw(digits, 14)}", 0),
            ("account", f"{rng.choice(['part', 'code'])} {local[:3]}-{draw(digits, 2)}-{draw(digits, 4)}", 0),
            ("spelled_email", f"mail {word[:6]} (at) {word[6:]} (dot) com", 1),
            ("spelled_email", f"write to {word[:6]} at {word[6:]} dot org", 1),
            ("spelled_email", f"look {word[:6]} at {word[6:]} dot matrix", 0),
        ]
    return out


def learn_candidates(spark: SparkSession) -> tuple[list, dict[str, float]]:
    """Fit the trees on half of the examples and a threshold for each kind on the other half."""
    examples = [dict(zip(("i", "kind", "text", "label"), (i, *e))) for i, e in enumerate(_examples())]
    rows = spark.range(1).select(F.inline(F.from_json(
        F.lit(json.dumps(examples)), "array<struct<i: int, kind: string, text: string, label: int>>")))
    kinds = F.concat(*[F.filter(found_spans(F.col("text"), k, p), lambda s: s["kind"] == F.col("kind"))
                       for k, p in CANDIDATES.items()])
    spans = rows.select("i", "kind", "label", "text", F.explode(kinds).alias("span"))
    found = sorted(spans.select("i", "kind", "label", _features(F.col("text"), F.col("span"))).collect())
    x, y = np.array([r[3] for r in found]), np.array([r[2] for r in found], dtype=float)
    a_round = len(_examples(rounds=1))
    kind, fold = np.array([r[1] for r in found]), np.array([r[0] // a_round % 2 for r in found])
    trees = fit_trees(x[fold == 0], y[fold == 0])
    scores = score_rows(trees, x)
    return trees, {k: calibrated_threshold(*(v[(fold == 1) & (kind == k)] for v in (scores, y)))
                   for k in CANDIDATES}


def _overlaps(one: Column, other: Column) -> Column:
    return (one["start"] < other["end"]) & (other["start"] < one["end"])


def _gives_way(one: Column, other: Column) -> Column:
    """Whether a scored candidate lies inside a longer one, or is the less certain of two equal spans."""
    a, b = one["span"], other["span"]
    inside = (b["start"] <= a["start"]) & (a["end"] <= b["end"])
    equal = (b["start"] == a["start"]) & (a["end"] == b["end"])
    surer = F.struct(other["margin"], b["rank"]) > F.struct(one["margin"], a["rank"])
    return inside & (~equal | surer)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add ``base`` and ``spans`` to ``docs`` (text, ...): arrays of (start, rank, kind, end, found).

    ``base`` holds the e-mail addresses, IP addresses, card and phone numbers that the fixed
    patterns find; ``spans`` adds the candidates that the trees select and that meet no
    base span.  Of two candidates, one inside the other, the longer stays, and of two equal ones that with
    the higher score.  Both columns are in order of start, then kind.  A null or empty text has no spans.  Columns of these two names are replaced, all others kept.
    """
    trees, thresholds = learn_candidates(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    docs = docs.withColumn("base", base_spans(text))
    nets = F.concat(*[found_spans(text, kind, pattern) for kind, pattern in CANDIDATES.items()])
    free = F.filter(nets, lambda c: ~F.exists("base", lambda b: _overlaps(b, c)))
    weighed = F.transform(free, lambda c: F.struct(c.alias("span"), _features(text, c).alias("x")))
    least = F.create_map(*[F.lit(v) for pair in thresholds.items() for v in pair])
    scored = F.transform(weighed, lambda c: F.struct(c["span"].alias("span"), (
        score_column(trees, lambda i: c["x"][i]) - least[c["span"]["kind"]]).alias("margin")))
    docs = docs.withColumn("spans", F.filter(scored, lambda c: c["margin"] >= 0))
    kept = F.filter("spans", lambda c: ~F.exists("spans", lambda o: _gives_way(c, o)))
    return docs.withColumn("spans", F.sort_array(F.concat("base", F.transform(kept, lambda c: c["span"]))))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """Replace every span of personal data in ``text`` by its kind in angle brackets.

    Overlapping spans become one, named after the first.  Other columns are kept,
    whatever their names.
    """
    columns = docs.columns
    own = {name: f"_own_{name}" for name in ("base", "spans") if name in columns}
    found = find_personal_data(docs.withColumnsRenamed(own))

    def add(state: Column, span: Column) -> Column:
        gap = F.substring("text", state["at"] + 1, span["start"] - state["at"])
        more = F.array(gap, F.concat(F.lit("<"), span["kind"], F.lit(">")))
        apart = span["start"] >= state["at"]
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                        F.when(apart, F.concat(state["out"], more)).otherwise(state["out"]).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.expr("CAST(array() AS ARRAY<STRING>)").alias("out"))
    masked = F.aggregate("spans", start, add, lambda s: F.concat(
        F.array_join(s["out"], ""), F.substring("text", s["at"] + 1, F.length("text"))))
    found = found.withColumn("text", F.when(F.size("spans") > 0, masked).otherwise(F.col("text")))
    return found.select(*(F.col(own.get(name, name)).alias(name) for name in columns))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where personal data stands in every document; the counts are those of the fixed patterns."""
    found = find_personal_data(scan_table(spark, data_dir, "documents").select("doc_id", "text"))

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, PATTERNS), F.sha2(_listed(F.col("base")), 256).alias("base_sha256"),
                        _listed(F.col("spans")).alias("spans"))
