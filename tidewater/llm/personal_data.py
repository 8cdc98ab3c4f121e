"""Personal data in texts: fixed patterns, and more spans by weak supervision.

E-mail addresses, IP addresses, payment cards and phone numbers that match the
fixed patterns are always reported. Looser patterns propose further spans, such as
a phone number that runs into a card number, where the fixed patterns see one
number that is too long. Three labelers vote on every span, fixed or proposed:

* the shape labeler: does it match the fixed pattern when it stands alone;
* the gazetteer: do its parts occur in lists of public domains, card issuers,
  dialling codes;
* the context labeler: do the words before it speak of such data, or of numbers
  of another kind.

Expectation-maximisation estimates how reliable each labeler is from the counts
of their votes over the whole corpus, without hand-made labels. Its posteriors
train the final classifier, a logistic regression on votes and form, which
decides on the proposed spans.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.storage import table
from tidewater.session import ship_package

KINDS = ("email", "ip", "card", "phone")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
HOST = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# A match never starts inside a run of digits, as it would have started at the run's first digit.
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")

LOOSE = {
    "email": re.compile(r"(?<![\w.+-])[\w.+-]{1,64} ?[\[(](?:at|AT)[\])] ?[A-Za-z0-9-]{1,63}(?: ?(?:\.|[\[(](?:dot|DOT)[\])]) ?[A-Za-z0-9-]{1,63}){1,5}"),
    "card": re.compile(r"(?<![0-9])(?:[0-9]{14,19}|[0-9]{4}(?:[ -][0-9]{4}){3})(?![0-9])"),
    "phone": re.compile(r"(?:(?<![0-9])\+[0-9]{1,3}[ .-]?|(?<![0-9+.(-]))\(?[0-9]{3}\)?[ .-][0-9]{3}[.-][0-9]{4}(?![0-9]|[.-][0-9])"),
}
# Names and prefixes that such data often carry.
DOMAINS = frozenset(("com", "org", "net", "edu", "gov", "info", "io", "de", "fr", "es", "uk", "eu"))
ISSUERS = ("4", "51", "52", "53", "54", "55", "34", "37", "6011", "65", "35", "36", "62")
DIALLING = ("1", "33", "34", "44", "49", "39", "31", "41", "43", "46", "7", "81", "86", "91")
CUES = {
    "email": frozenset(("mail", "email", "e-mail", "contact", "write", "address")),
    "ip": frozenset(("ip", "host", "server", "address", "from", "client")),
    "card": frozenset(("card", "visa", "mastercard", "amex", "credit", "debit", "payment")),
    "phone": frozenset(("phone", "tel", "telephone", "call", "mobile", "cell", "fax", "contact")),
}
AGAINST = frozenset(("version", "isbn", "issn", "order", "invoice", "page", "section", "no", "ref", "item", "serial", "patent"))


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    total = sum(int(d) for d in digits[::-2]) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost matches of the address pattern, found from each @ so that long words cost linear time."""
    last, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in LOCAL:
            start -= 1
        found = HOST.match(text, at) if start < at else None
        if found:
            last = found.end()
            yield start, last
        at = text.find("@", max(at + 1, last))


def fixed_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of each match of the fixed patterns, in order."""
    out = [(a, 0, b) for a, b in emails(text)] if "@" in text else []
    if DIGIT.search(text):
        out += [(m.start(), 1, m.end()) for m in IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split("."))]
        for m in CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "") if m.end() - m.start() >= 14 else ""
            if 14 <= len(digits) <= 19 and luhn(digits):
                out.append((m.start(), 2, m.end()))
        if "+" in text:
            out += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 10 <= sum(c.isdigit() for c in m[0]) <= 15]
    return sorted(out)


def proposed_spans(text: str, fixed: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Spans of the looser patterns that overlap no fixed span and none found before."""
    out = []
    # What is taken so far, as sorted ranges that don't overlap.
    starts, ends = [], []
    for a, _, b in sorted(fixed):
        if ends and a < ends[-1]:
            ends[-1] = max(ends[-1], b)
        else:
            starts.append(a)
            ends.append(b)
    for kind, pattern in LOOSE.items():
        if (kind == "email" and "(" not in text and "[" not in text) or (kind != "email" and not DIGIT.search(text)):
            continue
        for m in pattern.finditer(text):
            if kind == "card" and not luhn(re.sub("[ -]", "", m[0])):
                continue
            i = bisect_left(starts, m.end())
            if not i or ends[i - 1] <= m.start():
                starts.insert(i, m.start())
                ends.insert(i, m.end())
                out.append((m.start(), KINDS.index(kind), m.end()))
    return out


def _known(kind: str, span: str) -> bool:
    digits = "".join(c for c in span if c.isdigit())
    if kind == "email":
        return re.split(r"[^A-Za-z]+", span.lower().rstrip(" )]"))[-1] in DOMAINS
    if kind == "card":
        return digits.startswith(ISSUERS)
    return digits.startswith(DIALLING) if kind == "phone" and "+" in span else kind != "phone" or "(" in span


def votes(text: str, start: int, kind: int, end: int) -> tuple[int, int, int, int]:
    """The three labelers' votes (1 for, 0 against, 2 none) and whether the span has inner spaces."""
    name, span = KINDS[kind], text[start:end]
    before = re.findall(r"[a-z-]+", text[max(0, start - 40) : start].lower())[-4:]
    context = 1 if CUES[name].intersection(before) else 0 if AGAINST.intersection(before) else 2
    return int((0, kind, len(span)) in fixed_spans(span)), int(_known(name, span)), context, int(" " in span)


@dataclass(frozen=True)
class SpanModel:
    """The probability that a span with given votes and form is personal data, for each kind."""

    weights: np.ndarray

    def accepts(self, kind: int, seen: tuple[int, int, int, int]) -> bool:
        return float(_encoded([(kind, *seen)])[0] @ self.weights) >= 0.0


def _encoded(keys: list[tuple[int, int, int, int, int]]) -> np.ndarray:
    """Indicators of kind, votes and form, with a constant."""
    k = np.array(keys, int).reshape(-1, 5)
    return np.column_stack([np.ones(len(k)), *(k[:, 0] == i for i in range(len(KINDS))), k[:, 1], k[:, 2], k[:, 3] == 1, k[:, 3] == 0, k[:, 4]]).astype(float)


def fit_spans(counts: dict[tuple[int, int, int, int, int], int], rounds: int = 100) -> SpanModel:
    """Estimate labeler reliabilities from vote counts and train the span classifier on the posteriors.

    The keys are (kind, shape, gazetteer, context, spaced). The start values say
    that labelers are right four times in five, which also keeps a corpus with
    few spans from extremes.
    """
    if not counts:
        return SpanModel(np.array([-1.0, *[0.0] * 9]))
    keys = sorted(counts)
    n = np.array([counts[k] for k in keys], float)
    seen = np.array([k[1:4] for k in keys])
    right = np.full((3, 2), 0.8)  # probability of a vote for, where true; of a vote against, where false
    share = 0.5
    for _ in range(rounds):
        logs = np.log([share, 1 - share]) + np.zeros((len(keys), 2))
        for j in range(3):
            v = seen[:, j]
            logs[:, 0] += np.where(v == 2, 0, np.log(np.where(v == 1, right[j, 0], 1 - right[j, 0])))
            logs[:, 1] += np.where(v == 2, 0, np.log(np.where(v == 0, right[j, 1], 1 - right[j, 1])))
        true = 1 / (1 + np.exp(np.clip(logs[:, 1] - logs[:, 0], -500, 500)))
        share = (1 + (n * true).sum()) / (2 + n.sum())
        for j in range(3):
            v = seen[:, j]
            right[j, 0] = (8 + (n * true * (v == 1)).sum()) / (10 + (n * true * (v != 2)).sum())
            right[j, 1] = (8 + (n * (1 - true) * (v == 0)).sum()) / (10 + (n * (1 - true) * (v != 2)).sum())
    x, w = _encoded(keys), np.zeros(10)
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -500, 500)))
        step = np.linalg.solve((x * (n * p * (1 - p))[:, None]).T @ x + np.eye(10), x.T @ (n * (true - p)) - w)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return SpanModel(w)


def train_spans(docs: DataFrame, text: str = "text") -> SpanModel:
    """Count the labelers' votes on every span of every text and fit the model; the counts have at most 144 rows."""
    ship_package(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in batches:
            for value in batch.column(0):
                t = value.as_py() or ""
                fixed = fixed_spans(t)
                found.update((k, *votes(t, a, k, b)) for a, k, b in fixed)
                found.update((k, *votes(t, a, k, b)) for a, k, b in proposed_spans(t, fixed))
        yield pa.RecordBatch.from_pylist([{"key": list(k), "n": n} for k, n in found.items()],
                                         schema=pa.schema([("key", pa.list_(pa.int32())), ("n", pa.int64())]))

    rows = docs.select(text).mapInArrow(count, "key array<int>, n long").groupBy("key").agg(F.sum("n").alias("n")).collect()
    return fit_spans({tuple(r.key): r.n for r in rows})


SPANS = "array<struct<kind: string, start: int, end: int, fixed: boolean>>"


def found_spans(text: str, model: SpanModel) -> list[tuple[int, int, int, bool]]:
    """(start, kind number, end, fixed) of all personal data of a text, in order."""
    fixed = fixed_spans(text)
    more = [(a, k, b, False) for a, k, b in proposed_spans(text, fixed) if model.accepts(k, votes(text, a, k, b))]
    return sorted([(a, k, b, True) for a, k, b in fixed] + more)


def spans(text: Column, model: SpanModel) -> Column:
    """All personal data of a text: kind, start and end in code points, and whether a fixed pattern found it. Null counts as empty."""

    def find(texts: pa.Array) -> pa.Array:
        kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("fixed", pa.bool_())])
        return pa.array([[{"kind": KINDS[k], "start": a, "end": b, "fixed": f} for a, k, b, f in found_spans(t.as_py() or "", model)] for t in texts],
                        pa.list_(kind))

    return F.arrow_udf(find, SPANS)(text)


def redacted(text: Column, model: SpanModel) -> Column:
    """The text with each span of personal data replaced by its kind in brackets; null stays null."""

    def redact(texts: pa.Array) -> pa.Array:
        out = []
        for value in texts:
            t = value.as_py()
            pieces, last = [], 0
            for a, k, b, _ in found_spans(t or "", model):
                if a >= last:
                    pieces += [t[last:a], f"[{KINDS[k].upper()}]"]
                last = max(last, b)
            out.append("".join([*pieces, t[last:]]) if pieces else t)
        return pa.array(out, pa.string())

    return F.arrow_udf(redact, "string")(text)


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document: counts of the fixed patterns, a digest of their spans, and all spans as text."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    found = docs.select("doc_id", spans(F.col("text"), train_spans(docs)).alias("found"))
    fixed = F.filter("found", lambda s: s["fixed"])
    listed = lambda some: F.array_join(F.transform(some, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    kinds = F.transform(fixed, lambda s: s["kind"])
    return found.select(
        "doc_id", *[(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in KINDS],
        F.sha2(listed(fixed).cast("binary"), 256).alias("base_sha256"), listed("found").alias("spans"))
