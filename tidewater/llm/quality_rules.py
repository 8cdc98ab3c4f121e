"""Quality rules whose cutoffs are certified on labelled documents.

Each document gets counts (words, symbols, repeated lines and words) and a junk
share. Two fixed rules reject short and self-repeating texts. The highest junk
share allowed is chosen for each stratum (the language, unless told otherwise):
a cutoff is certified when an exact binomial test on the labelled good documents
shows that it rejects fewer than ``max_false`` of them. The cutoffs are tested
from lenient to strict, and a stricter one never rejects less, so that one error
probability covers a whole stratum; it is divided by the number of strata. Of
the certified cutoffs, the one that rejects most junk for the fewest good
documents is used. A stratum with too few labels for any certificate keeps all
that the fixed rules keep.

Everything is built from SQL functions, so texts never leave the JVM.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.storage import Workspace, free_name, table

SPACE = r"[\x20\x09-\x0D]+"
SPACE_CHARS = " \t\n\x0b\x0c\r"
SYMBOLS = r"[#*$%&|<>]"
SYMBOL_RUNS = r"[^\p{L}\p{N}\s]{2,}"
WINDOW = 8
# Highest junk share that a document may have, from lenient to strict.
CUTOFFS = (0.9, 0.7, 0.5, 0.4, 0.3, 0.25, 0.2, 0.15, 0.1)


def measure(docs: DataFrame, text: str = "text", into: str = "rules") -> DataFrame:
    """Add a struct of the counts and the junk share of each text.

    ``n_repeat_words`` counts the words inside eight-word runs that the text
    holds more than once. ``junk`` is the largest of: symbols per word, runs of
    two or more symbols per word, and words equal to the word before. A null
    text counts as empty: all counts are 0.
    """
    names = {k: free_name(docs, f"{into}_{k}") for k in ("text", "words", "hashes", "two", "four", "runs", "order", "at")}
    t, words, hashes, two, four, runs, order, at = (F.col(c) for c in names.values())
    n = F.size(words)

    def paired(values: Column, gap: int) -> Column:
        return F.zip_with(values, F.slice(values, gap + 1, n), lambda a, b: F.xxhash64(a, b))

    def twin(i: Column, x: Column) -> Column:
        return F.coalesce(F.get(order, i)["hash"] == x["hash"], F.lit(False))

    out = docs
    for name, value in (
        ("text", F.coalesce(F.col(text), F.lit(""))),
        ("words", F.array_remove(F.split(t, SPACE), "")),
        ("hashes", F.transform(words, lambda w: F.xxhash64(w))),
        # Runs of eight words, by doubling; the last seven would pass the end.
        ("two", paired(hashes, 1)),
        ("four", paired(two, 2)),
        ("runs", F.slice(paired(four, 4), 1, F.greatest(n - (WINDOW - 1), F.lit(0)))),
        # Only a text that repeats a run pays for sorting its runs.
        ("order", F.when(F.size(F.array_distinct(runs)) < F.size(runs),
                         F.array_sort(F.transform(runs, lambda h, i: F.struct(h.alias("hash"), i.alias("at")))))),
        ("at", F.array_sort(F.transform(F.filter(order, lambda x, i: twin(i - 1, x) | twin(i + 1, x)), lambda x: x["at"]))),
    ):
        out = out.withColumn(names[name], value)
    lines = F.filter(F.split(t, "\n"), lambda line: F.trim(line, F.lit(SPACE_CHARS)) != "")
    covered = F.aggregate(
        at, F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("n")),
        lambda a, p: F.struct(p.alias("last"), (a["n"] + F.least(F.lit(WINDOW), p - a["last"])).alias("n")), lambda a: a["n"])
    stutter = F.size(F.array_remove(F.zip_with(hashes, F.slice(hashes, 2, n), lambda a, b: F.when(a == b, 1).otherwise(0)), 0))
    counts = {
        "n_words": n,
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(t, F.lit(SYMBOLS)),
        "n_dup_lines": F.when(F.instr(t, "\n") > 0, F.size(lines) - F.size(F.array_distinct(lines))).otherwise(0),
        "n_repeat_words": F.coalesce(covered, F.lit(0)),
        "n_symbol_runs": F.regexp_count(t, F.lit(SYMBOL_RUNS)),
        "n_stutter": stutter,
    }
    found = free_name(docs, into)
    out = out.withColumn(found, F.struct(*[c.cast("long").alias(k) for k, c in counts.items()]))
    c = F.col(found)
    junk = F.greatest(c["n_symbols"], c["n_symbol_runs"], c["n_stutter"]) / F.greatest(c["n_words"], F.lit(1))
    failed = (c["n_words"] < 20) | (100 * c["n_repeat_words"] > 30 * c["n_words"])
    return out.select(*[F.col(f"`{x}`") for x in docs.columns],
                      c.withField("junk", junk).withField("base_failed", failed).alias(found))


def binomial_tail(k: Column, n: Column, rate: float) -> Column:
    """log P(X <= k) for X binomial with ``n`` trials of probability ``rate``, summed exactly in logarithms."""
    odds = math.log(rate / (1 - rate))
    first = n * F.lit(math.log1p(-rate))

    def add(a: Column, i: Column) -> Column:
        term = a["term"] + F.log((n - i + 1) / i) + odds
        return F.struct(term.alias("term"), (F.greatest(a["sum"], term) + F.log1p(F.exp(-F.abs(a["sum"] - term)))).alias("sum"))

    steps = F.when(k > 0, F.sequence(F.lit(1).cast("long"), k)).otherwise(F.array().cast("array<bigint>"))
    return F.aggregate(steps, F.struct(first.alias("term"), first.alias("sum")), add, lambda a: a["sum"])


def certify(measured: DataFrame, labels: DataFrame, doc_id: str = "doc_id", stratum: str = "lang", rules: str = "rules",
            max_false: float = 0.02, error: float = 0.05) -> DataFrame:
    """The junk cutoff of each stratum: (stratum, cutoff, n_good, false_rejections).

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 junk). Null labels and
    documents with contradictory labels are left out; a null stratum is a
    stratum of its own. Strata without a certified cutoff are not returned.
    """
    clear = (labels.where("quality in (0, 1)").groupBy(F.col("doc_id").alias("labelled_id"))
             .agg(F.min("quality").alias("label"), F.max("quality").alias("high")).where("label = high").drop("high"))
    c = F.col(rules)
    tried = (measured.select(F.col(doc_id).alias("labelled_id"), F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("stratum"),
                             c["junk"].alias("junk"), c["base_failed"].alias("failed"))
             .where("not failed").join(clear, "labelled_id"))
    rejected = lambda label, cut: F.count(F.when((F.col("label") == label) & (F.col("junk") > cut), 1))
    counted = tried.groupBy("stratum").agg(
        F.count(F.when(F.col("label") == 1, 1)).alias("n_good"),
        F.array(*[F.struct(F.lit(cut).alias("cutoff"), rejected(1, cut).alias("good"), rejected(0, cut).alias("bad")) for cut in CUTOFFS]).alias("cuts"))
    strata = counted.select(F.count("*").alias("n_strata"))
    n = F.col("n_good")
    passes = lambda x: F.when(x["good"] < n * max_false,
                              binomial_tail(x["good"], n, max_false) <= F.log(F.lit(error) / F.col("n_strata"))).otherwise(False)
    # The best net catch; of equal ones the most lenient.
    best = F.array_max(F.transform(F.filter("cuts", passes), lambda x: F.struct(
        (x["bad"] - x["good"]).alias("net"), x["cutoff"].alias("cutoff"), x["good"].alias("good"))))
    return (counted.crossJoin(F.broadcast(strata)).withColumn("best", best).where("best is not null")
            .select("stratum", F.col("best.cutoff").alias("cutoff"), "n_good", F.col("best.good").alias("false_rejections")))


def judge(measured: DataFrame, cutoffs: DataFrame, stratum: str = "lang", rules: str = "rules") -> DataFrame:
    """Add ``kept`` to the struct of counts: false where a fixed rule or the stratum's cutoff rejects."""
    cut, key = free_name(measured, "cutoff"), free_name(measured, "stratum_key")
    joined = (measured.withColumn(key, F.coalesce(F.col(stratum).cast("string"), F.lit("")))
              .join(cutoffs.select(F.col("stratum").alias(key), F.col("cutoff").alias(cut)), key, "left"))
    c = F.col(rules)
    kept = ~c["base_failed"] & ~F.coalesce(c["junk"] > F.col(cut), F.lit(False))
    return joined.withColumn(rules, c.withField("kept", kept)).select(*[F.col(f"`{x}`") for x in measured.columns])


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    work = Workspace(spark, "document_rules")
    docs = table(spark, tables_dir, "documents").select("doc_id", "lang", "text")
    measured = work.stage(measure(docs).drop("text"), "measured")
    cutoffs = work.stage(certify(measured, table(spark, tables_dir, "labels")), "cutoffs")
    return judge(measured, cutoffs).select(
        "doc_id", *[f"rules.{k}" for k in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "junk")])


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with their own columns.

    Texts are measured once: the measured rows are staged with all their
    columns, and the verdict filters them on reading.
    """
    work = Workspace(docs.sparkSession, "keep_good_documents")
    rules = free_name(docs, "rules")
    measured = work.stage(measure(docs, into=rules), "measured")
    cutoffs = work.stage(certify(measured, labels, rules=rules), "cutoffs")
    return judge(measured, cutoffs, rules=rules).where(F.col(rules)["kept"]).select(*[F.col(f"`{c}`") for c in docs.columns])
