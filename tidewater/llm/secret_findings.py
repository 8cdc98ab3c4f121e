"""The secret scan of a corpus without labelled findings: its forest learns from findings that are labelled by rule.

Known key formats and assigned credentials count as secrets; numbers, checksums,
paths and plain words as false positives.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import secrets
from tidewater.llm.storage import Workspace, table


def findings(found: DataFrame, docs: DataFrame) -> DataFrame:
    """Known key formats and assigned credentials as secrets; card numbers, checksums and paths as false positives.

    Only candidates of documents outside a test fifth are labelled.
    """
    known = F.col("value").rlike("^AKIA[0-9A-Z]{16}$") | F.col("before").rlike(r'(token = "|password=)$')
    number = F.col("value").rlike("^[0-9-]+$")
    labelled = (found.where(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 != 0)
                .select("value", "before", "after", F.when(known, 1).when(number, 0).alias("label")).where("label is not null"))
    words = F.split(F.left("text", F.lit(200)), "[^A-Za-z]+")
    some = docs.where("doc_id % 50 = 1").select("doc_id", "source", words.alias("words"), F.md5(F.col("doc_id").cast("string").cast("binary")).alias("sum"))
    made = some.select(F.explode(F.array(
        F.struct(F.col("sum").alias("value"), F.lit("md5 checksum ").alias("before"), F.lit("of").alias("after")),
        F.struct(F.concat(F.lit("/data/"), "source", F.lit("/part-"), "doc_id", F.lit("/text")).alias("value"), F.lit("in the file ").alias("before"), F.lit("and").alias("after")),
        *[F.struct(value.alias("value"), F.lit(before).alias("before"), F.lit("").alias("after"))
          for value, before in ((F.get("words", F.lit(1)), "the secret: "), (F.get("words", F.lit(2)), "token: "), (F.lit("None"), "password="))],
    )).alias("f")).select("f.*", F.lit(0).alias("label"))
    # Made-up passwords: a word with a number, letters only, and several words.
    passwords = some.select(F.explode(F.array(
        F.concat(F.initcap("source"), F.col("doc_id") % 10000, F.lit("!")), F.translate(F.left("sum", F.lit(14)), "0123456789", "ghijkLMNOP"),
        F.concat_ws(" ", F.slice("words", 2, 4)))).alias("value")).withColumn("before", F.explode(F.array(F.lit("password="), F.lit('passphrase: "'))))
    return labelled.unionByName(made).unionByName(passwords.select("value", "before", F.lit("").alias("after"), F.lit(1).alias("label"))).where("value != ''")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scan all documents; the benchmark's words are the dictionary. Documents without any candidate give no rows."""
    docs = table(spark, tables_dir, "documents")
    work = Workspace(spark, "document_secrets")
    found = work.stage(secrets.candidates(docs), "candidates")
    if found.isEmpty():
        return found.select("doc_id", "word", "run", "value", F.lit(0.0).alias("probability"), F.lit(False).alias("secret"))
    words = F.explode(F.split(F.lower("text"), "[^a-z]+")).alias("entry")
    dictionary = work.stage(table(spark, tables_dir, "benchmark").select(words).distinct(), "dictionary")
    model = secrets.train(findings(found, docs), dictionary)
    return secrets.score(found, model, dictionary)
