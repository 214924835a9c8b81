"""Secrets in texts: candidates by pattern, false positives removed by a random forest.

Candidates are keys of known formats, every value assigned to the name of a
credential, and every run of letters, digits and ``+/_-`` with a digit in it. A
forest judges them by their length and character transitions, how much of them
dictionary words cover, the document's path and the neighbouring words. It learns
from reviewed findings, or from what the context says where there are none. Keys of
known formats are secrets wherever they stand.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galeforce.llm.common import map_arrow, stored, text_slices
from galeforce.llm.vectors import hashed_sample

SLICE_BYTES = 4 << 20
CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]*[0-9][A-Za-z0-9+/_-]*")
#: Keys that their form alone gives away.
KNOWN = re.compile(
    r"-----BEGIN (?:[A-Z]+ ){0,3}PRIVATE KEY-----"
    r"(?:(?:[^-]|-(?!----))*-----END (?:[A-Z]+ ){0,3}PRIVATE KEY-----|[A-Za-z0-9+/=\s]*)"
    r"|(?<![A-Za-z0-9])(?:(?:AKIA|ASIA)[A-Z0-9]{16}(?![A-Za-z0-9])|gh[pousr]_[A-Za-z0-9]{36,}|github_pat_\w{22,}"
    r"|glpat-[\w-]{20,}|xox[abeoprs]-[A-Za-z0-9-]{10,}|[rs]k_(?:live|test)_[A-Za-z0-9]{16,}|AIza[\w-]{35}"
    r"|sk-(?=[a-z-]*[A-Z0-9])[\w-]{20,}|npm_[A-Za-z0-9]{36}|pypi-[\w-]{50,}|SG\.[\w-]{16,}\.[\w-]{16,}"
    r"|eyJ[\w-]{8,}\.[\w-]+(?:\.[\w-]*)*)", re.ASCII)
#: Names that announce a credential in front of a value.
CREDENTIAL = re.compile(
    r"(?i)token(?!i[sz])|secret(?!ar)|passw|passphrase|passcode|(?<![a-z])pass(?![a-z])|pwd|credential|[_-]pat(?![a-z])"
    r"|(?:api|access|private|signing|encryption|auth|account|master|ssh)[ _-]?key|auth(?![a-z])|authori[sz]ation|authentication")
#: A name and the sign that assigns a value to it, with a type between them or not.
NAME = re.compile(r"(?i)(?<![\w.-])(?P<name>(?:(?:api|access|private) )?+[\w.-]++)[\"'\]]*+[ \t]*+"
                  r"(?::[ \t]*[\w.\[\]]+[ \t]+=[ \t]|:=|=>|={1,3}|(?P<prose>:))[ \t]*+"
                  r"(?:(?:bearer|basic|digest|token)[ \t]++)?+")
VALUE = re.compile(r"\"(?P<double>(?:[^\"\\\n]|\\.)*)\"|'(?P<single>(?:[^'\\\n]|\\.)*)'|[\"']?(?P<bare>\S+)")
#: Values that stand for a secret kept elsewhere, or for none.
PLACEHOLDER = re.compile(r"(?i)(.)\1*|none|null|nil|true|false|undefined|\[?redacted\]?|your[_-].*|\$\{.*\}|\$[a-z_]+|<.*>"
                         r"|\{\{.*\}\}|%\w+%|[a-z_][\w.]*(?:\(.*\)|\[.*\])")
LETTERS = re.compile(r"[A-Za-z]{3,}")
CLASSES = {**dict.fromkeys("0123456789", 0), **dict.fromkeys("abcdefghijklmnopqrstuvwxyz", 1),
           **dict.fromkeys("ABCDEFGHIJKLMNOPQRSTUVWXYZ", 2)}
#: Features that describe the value itself; the others describe what is around it.
FORM = 7
FINDING = ("doc_id long, start int, length int, secret string, assigned boolean, known boolean, "
           "features array<double>")


def assigned_values(text: str) -> Iterator[tuple[int, int, bool]]:
    """Start and end of each value assigned to a credential's name, and whether it can be a secret."""
    for name in NAME.finditer(text):
        found = CREDENTIAL.search(name["name"]) and VALUE.match(text, name.end())
        if not found:
            continue
        start, end = found.span(found.lastgroup)
        if found["bare"]:
            end = start + len(found["bare"].rstrip(",;\"'"))
        value = text[start:end]
        if value:
            counted = value.isdigit() and "tokens" in name["name"].lower()
            prose = name["prose"] and found["bare"] and value.isalpha() and value.islower() and text[end + 1:end + 2].isalpha()
            yield start, end, not (counted or prose or PLACEHOLDER.fullmatch(value))


def candidate_places(text: str) -> list[tuple[int, int, bool, bool]]:
    """Start and end of each candidate, whether it is assigned to a credential's name, and of a known format.

    Values that stand for a secret kept elsewhere, or for none, are no candidates.
    """
    places = [(a, b, real, False) for a, b, real in assigned_values(text)]
    places += [(*x.span(), False, True) for x in KNOWN.finditer(text)]
    sure: list[tuple[int, int, bool, bool]] = []  # neither flag: a value that is none
    for a, b, assigned, known in sorted(places):
        if sure and a < sure[-1][1]:  # a key inside a longer value
            first, last, *flags = sure.pop()
            a, b, assigned, known = first, max(last, b), assigned or flags[0], known or flags[1]
        sure.append((a, b, assigned, known))
    out, i = [], 0
    for found in CANDIDATE.finditer(text):
        a, b = found.span()
        while i < len(sure) and sure[i][1] <= a:
            i += 1
        if i == len(sure) or sure[i][0] >= b:
            out.append((a, b, False, False))
    return sorted([x for x in sure if x[2] or x[3]] + out)


def describe(value: str, before: str, after: str, path: str, dictionary: frozenset[str]) -> list[float]:
    """Numbers for the forest: form, transitions and dictionary coverage, then neighbours and path."""
    n = len(value)
    kinds = [CLASSES.get(c, 3) for c in value]
    changes = Counter(zip(kinds, kinds[1:]))
    known = sum(len(w) for w in LETTERS.findall(value) if w.lower() in dictionary)
    words = before.split()[-3:]
    return [
        float(n), sum(a != b for a, b in zip(kinds, kinds[1:])) / max(1, n - 1),
        changes[0, 0] / n, (changes[0, 1] + changes[1, 0]) / n, (changes[0, 2] + changes[2, 0]) / n,
        -sum(k / n * math.log2(k / n) for k in Counter(value).values()), known / n,
        float(bool(words) and bool(CREDENTIAL.search(" ".join(words)))),
        float(before.rstrip(" \"'").endswith(("=", ":"))),
        float(before.endswith(("\"", "'")) and after[:1] in ("\"", "'")),
        float(path.count("/")), float("test" in path.lower() or "example" in path.lower()),
    ]


def find_candidates(docs: DataFrame, dictionary: frozenset[str]) -> DataFrame:
    """Every candidate of every text, with its place, its features and what its context and form say."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches, SLICE_BYTES):
            rows = []
            for doc_id, path, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), texts.to_pylist()):
                for at, end, assigned, known in candidate_places(text):
                    value = text[at:end]
                    features = describe(value, text[max(0, at - 60):at], text[end:end + 1], path or "", dictionary)
                    rows.append((doc_id, at, end - at, value, assigned, known, features))
            columns = zip(*rows) if rows else [[]] * 7
            types = (pa.int64(), pa.int32(), pa.int32(), pa.string(), pa.bool_(), pa.bool_(), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, types)],
                                             names=["doc_id", "start", "length", "secret", "assigned", "known", "features"])

    return map_arrow(docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), "text"), find, FINDING)


def common_words(docs: DataFrame, most: int = 50_000) -> frozenset[str]:
    """The most frequent words of all documents, at most ``most``.

    Words are ranked in steps of about 9 % of their frequency, so that neither the
    driver nor a single task gets more words than needed. The last step counts only
    if all of it fits.
    """
    words = docs.select(F.explode(F.regexp_extract_all(F.lower("text"), F.lit("([a-z]{3,})"))).alias("word"))
    counts = stored(words.groupBy("word").count().withColumn("step", F.floor(F.log2("count") * 8)), "word-counts")
    steps = counts.groupBy("step").agg(F.count("word").alias("words")).orderBy(F.desc("step")).collect()  # some hundreds
    totals = zip(steps, accumulate(row.words for row in steps))
    least = min((row.step for row, total in totals if total <= most), default=None)
    return frozenset(row.word for row in counts.where(F.col("step") >= F.lit(least)).select("word").collect())


def findings_from_context(candidates: DataFrame) -> DataFrame:
    """Labelled findings where no reviewed ones exist.

    Keys of known formats and values assigned to a credential's name are taken for
    secrets, everything else for false positives. Each finding counts twice, with
    its neighbours and without them, so that the forest also learns to judge a value
    by its form alone.
    """
    findings = candidates.select("doc_id", "start", "features", (F.col("assigned") | F.col("known")).cast("double").alias("label"))
    alone = F.concat(F.slice("features", 1, FORM), F.array_repeat(F.lit(0.0), F.size("features") - FORM))
    return findings.unionByName(findings.withColumn("features", alone))


def findings_from_reviews(candidates: DataFrame, reviews: DataFrame) -> DataFrame:
    """Labelled findings from reviewed ones: ``doc_id``, ``start`` and ``is_secret``."""
    label = F.col("is_secret").cast("double").alias("label")
    return candidates.select("doc_id", "start", "features").join(reviews.select("doc_id", "start", label), ["doc_id", "start"])


def train_forest(findings: DataFrame, sample: int = 20_000) -> RandomForestClassificationModel | None:
    """Fit the forest to about ``sample`` labelled findings at most; None unless both labels occur.

    ``findings`` has ``doc_id``, ``start``, ``features`` and ``label`` (1.0 for a
    secret). About half of the sample at most comes from either label.
    """
    parts = [hashed_sample(findings.where(F.col("label") == label), ["doc_id", "start"], sample // 2) for label in (0.0, 1.0)]
    if any(part.isEmpty() for part in parts):
        return None
    rows = parts[0].unionByName(parts[1]).withColumn("vector", array_to_vector("features"))
    return RandomForestClassifier(featuresCol="vector", numTrees=30, maxDepth=8, seed=7).fit(rows)


def judge_candidates(candidates: DataFrame, forest: RandomForestClassificationModel | None) -> DataFrame:
    """Every candidate with its chance of being a secret.

    Texts that are NULL, empty or without a candidate give no row; a secret that
    stands in a text twice gives two, and so does a row that is repeated. Without a
    forest, assigned values have a probability of 1 and all others one of 0.

    Returns ``doc_id``, ``start`` and ``length`` (in characters), ``secret``,
    ``probability``, which is the forest's, and ``is_secret``: a probability of at
    least 0.5, or a known format.
    """
    if forest is None:
        judged = candidates.withColumn("probability", F.col("assigned").cast("double"))
    else:
        judged = forest.transform(candidates.withColumn("vector", array_to_vector("features")))
        judged = judged.withColumn("probability", vector_to_array("probability")[1])
    return judged.select("doc_id", "start", "length", "secret", "probability",
                         ((F.col("probability") >= 0.5) | F.col("known")).alias("is_secret"))
