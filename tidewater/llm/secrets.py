"""Secret scans with a random forest that removes false positives.

A candidate is a run of at least sixteen characters of keys and tokens, a digit
among them, or whatever is assigned to the name of a secret. Most such runs are harmless: numbers, paths,
checksums. A random forest trained on labelled findings tells them apart by the
candidate's length, its changes between letters, digits and cases, how much of it
a dictionary covers, whether it looks like a path, and the neighbouring words.

Everything is built from SQL functions and Spark's own forest.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
RUN = r"[A-Za-z0-9+/_-]{16,}"
SHORTEST = 16
# How many characters of the words around a candidate, and of its own word before it, are looked at.
CONTEXT = 100
# Names that secrets are assigned to, and those of harmless long values.
SECRET_NAMES = r"(?i)token|passw|passphrase|secret|api.?key|auth|bearer|pwd|credential"
OTHER_NAMES = r"(?i)sha|md5|hash|checksum|commit|version|uuid|isbn|order|page|href|src"
# A secret's name and the sign after it, as in ``"api_key": `` or ``Authorization: Bearer ``.
NAMED = (rf"(?:{SECRET_NAMES})[\w.-]{{0,40}}+[\"'\]]{{0,2}}+[ \t]{{0,4}}+(?:=>|:=|={{1,3}}+|:)[ \t]{{0,4}}+(?:(?i:bearer|basic)[ \t]++)?+")
# A value is quoted, or ends at white space, at a closing quote or where the next assignment starts.
QUOTED = r""""(?:[^"\\\r\n]|\\.)++"|'(?:[^'\\\r\n]|\\.)++'"""
ASSIGNED = rf"""{NAMED}(?:{QUOTED}|(?:(?![&,;][\w.-]+[=:])(?!["'][,;)\]}}]*(?:\s|$))\S)++)"""
FEATURES = ("length", "kinds_change", "cases_change", "digits", "covered", "path", "named_secret", "named_other", "assigned")


def candidates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per candidate: doc_id, word (its number in the text), run (its number in the word), value, before, after.

    Every run of a word counts, as in ``name=value``. Assigned values that are not
    just such a run have no run number; runs within them are listed as well. Null
    texts have none.
    """
    return key_runs(docs, doc_id, text).unionByName(assigned_values(docs, doc_id, text))


def assigned_values(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Values of any length and characters that follow a secret's name and = or :, but for those that are one run."""
    spaces = lambda c: F.regexp_count(c, F.lit(SPACE))
    texts = (docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).where(F.col("text").rlike(ASSIGNED))
             .withColumn("row", F.monotonically_increasing_id())
             .withColumn("found", F.regexp_extract_all("text", F.lit(f"({ASSIGNED})"))).withColumn("gap", F.split("text", ASSIGNED))
             .withColumn("next", F.slice("gap", 2, F.size("gap"))))
    # A text is the gaps and the assignments after them in turn, and a last gap.
    parts = (texts.select("doc_id", "row", F.posexplode(F.arrays_zip("found", "gap", "next")).alias("n", "part")).where("part.found is not null")
             .select("doc_id", "row", "n", "part.*").withColumn("name", F.regexp_extract("found", f"^{NAMED}", 0))
             .withColumn("value", F.substring("found", F.length("name") + 1, F.length("found")))
             .withColumn("quote", F.when(F.col("value").rlike(f"^(?:{QUOTED})$"), F.left("value", F.lit(1))).otherwise(""))
             .select("doc_id", "row", "n", (spaces("gap") + spaces("found")).alias("spaces"), spaces("value").alias("within"),
                     ((F.col("n") == 0) & F.col("gap").rlike(f"^{SPACE}")).cast("int").alias("leading"),
                     F.when(F.col("quote") == "", F.col("value")).otherwise(F.substring("value", F.lit(2), F.length("value") - 2)).alias("value"),
                     F.concat(F.regexp_extract(F.right("gap", F.lit(CONTEXT)), r"\S*$", 0), "name", "quote").alias("before"),
                     F.regexp_extract(F.left("next", F.lit(CONTEXT)), r"^\S*\s+(\S+)", 1).alias("after")))
    so_far = Window.partitionBy("row").orderBy("n").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    word = F.sum(F.col("spaces") - F.col("leading")).over(so_far) - F.col("within")
    one_run = F.col("value").rlike(f"^{RUN}$") & F.col("value").rlike("[0-9]")
    return (parts.select("doc_id", word.cast("int").alias("word"), F.lit(None).cast("int").alias("run"), "value", "before", "after")
            .where(~one_run & F.col("value").rlike("[^\"']")))


def key_runs(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Runs of characters of keys and tokens with a digit among them."""
    words = F.array_remove(F.split(F.coalesce(F.col(text), F.lit("")), SPACE), "")
    listed = docs.select(F.col(doc_id).alias("doc_id"), words.alias("words"))
    near = F.filter(F.transform("words", lambda w, i: F.when(F.length(w) >= SHORTEST, i)),
                    lambda i: i.isNotNull() & F.get("words", i).rlike(RUN) & F.get("words", i).rlike("[0-9]"))
    w = F.col("words")
    found = (listed.select("doc_id", "words", F.explode(near).alias("word"))
             .select("doc_id", "word", F.get(w, F.col("word")).alias("found"),
                     F.right(F.concat_ws(" ", F.get(w, F.col("word") - 2), F.get(w, F.col("word") - 1)), F.lit(CONTEXT)).alias("near"),
                     F.left(F.coalesce(F.get(w, F.col("word") + 1), F.lit("")), F.lit(CONTEXT)).alias("after"))
             .withColumn("value", F.regexp_extract_all("found", F.lit(f"({RUN})"))).withColumn("gap", F.split("found", RUN))
             .withColumn("last", F.concat(F.array(F.lit("")), "value")))
    # A word is the runs and the gaps before them in turn, and a last gap without run.
    return (found.select("doc_id", "word", "near", "after", F.posexplode(F.arrays_zip("value", "gap", "last")).alias("run", "part"))
            .where(F.col("part.value").rlike("[0-9]"))
            .select("doc_id", "word", "run", "part.value",
                    F.concat_ws(" ", "near", F.right(F.concat("part.last", "part.gap"), F.lit(CONTEXT))).alias("before"), "after"))


def measured(found: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add the features of each candidate. ``dictionary`` has one column ``entry`` of lower-case words."""
    value = F.col("value")
    n = F.length(value).cast("double")
    per = lambda pattern: F.regexp_count(value, F.lit(pattern)) / n
    known = dictionary.where(F.length("entry") >= 4).select(F.col("entry").alias("run")).distinct().withColumn("known", F.lit(1))
    runs = (found.select("value").distinct().withColumn("run", F.explode(F.split(F.lower("value"), "[^a-z]+")))
            .join(known, "run").groupBy("value").agg(F.sum(F.length("run")).alias("covered_letters")))
    flag = lambda c: F.coalesce(c, F.lit(False)).cast("double")
    return found.join(runs, "value", "left").select(
        *found.columns, n.alias("length"), per("[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])").alias("kinds_change"),
        per("[a-z](?=[A-Z])|[A-Z](?=[a-z])").alias("cases_change"), per("[0-9]").alias("digits"),
        (F.coalesce("covered_letters", F.lit(0)) / n).alias("covered"), flag(F.regexp_count(value, F.lit("/")) >= 2).alias("path"),
        flag(F.col("before").rlike(SECRET_NAMES)).alias("named_secret"), flag(F.concat_ws(" ", "before", "after").rlike(OTHER_NAMES)).alias("named_other"),
        flag(F.col("before").rlike("[=:][\"' ]*$")).alias("assigned"))


def train(findings: DataFrame, dictionary: DataFrame, trees: int = 40, depth: int = 6) -> PipelineModel:
    """Fit the forest on labelled findings: value, before, after, label (1 secret, 0 false positive)."""
    rows = measured(findings.where("label in (0, 1) and value is not null").select("value", "before", "after", F.col("label").cast("double").alias("label")), dictionary)
    forest = RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=trees, maxDepth=depth, seed=5)
    return Pipeline(stages=[VectorAssembler(inputCols=list(FEATURES), outputCol="features"), forest]).fit(rows)


def secret_probability() -> Column:
    return vector_to_array("probability")[1]


def score(found: DataFrame, model: PipelineModel, dictionary: DataFrame) -> DataFrame:
    """Candidates with their probability and verdict: doc_id, word, run, value, probability, secret."""
    scored = model.transform(measured(found, dictionary))
    return scored.select("doc_id", "word", "run", "value", secret_probability().alias("probability"), (F.col("prediction") == 1).alias("secret"))


def find_secrets(docs: DataFrame, model: PipelineModel, dictionary: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every candidate of every text, scored. Repeated rows are scored each."""
    return score(candidates(docs, doc_id, text), model, dictionary)
