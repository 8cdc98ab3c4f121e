"""Divergence of sources, against SQL that compares every pair of sources term by term."""

import os
import random

import duckdb
import pyarrow as pa

from tidewater.llm import source_divergence


def by_sql(documents):
    con = duckdb.connect()
    con.register("documents", documents)
    return sorted(con.execute(source_divergence.SOURCE_DIVERGENCE_SQL).fetchall())


def test_given_documents_equal_the_sql(spark, data_root):
    for name in ("sf0.001", "odd"):
        path = os.path.join(data_root, name)
        found = sorted(tuple(r) for r in source_divergence.source_divergence(spark, path).collect())
        assert found == by_sql(duckdb.read_parquet(f"{path}/documents.parquet").to_arrow_table())
        assert {r[2] for r in found} == {"pair", "term"}


def test_made_up_documents_equal_the_sql(spark):
    rng = random.Random(3)
    words = ["Été", "the", "THE", "a1b", "東京", "x_y", "naïve", "\x7fq", *[f"w{'abcdefghij'[i % 10]}{'klmnop'[i % 6]}" for i in range(90)]]
    rows = [(i, rng.choice(["en", "de", None, "none"]), rng.choice(["s1", "s2", "S", None, "9"]),
             " ".join(rng.choice(words[: rng.randrange(2, 98)]) for _ in range(rng.randrange(60)))) for i in range(600)]
    rows = [(i, lang, source, "12 -- 34" if lang == "none" else text or None) for i, lang, source, text in rows] + [(700, "en", "silent", None)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, source string, text string")
    found = sorted(tuple(r) for r in source_divergence.divergence(docs.withColumn("n", docs.doc_id).repartition(3)).collect())
    assert found == by_sql(pa.Table.from_pylist([dict(zip(docs.columns, r, strict=True)) for r in rows]))
    assert source_divergence.divergence(docs.limit(0)).count() == 0
