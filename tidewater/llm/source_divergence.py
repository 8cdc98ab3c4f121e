"""How far the sources of each language differ in the words they use.

Every term that stands in enough documents of its language gets a smoothed share
in each source. Two sources differ by the sum over all terms of the difference
of their shares.

The sum is taken over joint cells: how many terms occur c times in one source and
d times in the other. The terms of each source and count are a bitmap, kept in
words of 64 terms; the number of bits in the AND of two bitmaps is their joint
cell, and its share difference is worked out once instead of once per term. Terms
that a source lacks are the complement of its bitmaps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.storage import Workspace, table
from tidewater.llm.words import slices, split_words
from tidewater.session import ship_package

# A term counts in a language from so many documents on.
MIN_DOCS = 30
# Added to every count of a term.
SMOOTHING = 5
# Shares are whole billionths.
SCALE = 1_000_000_000
TOP_TERMS = 50
# Terms that are numbered together, and that one task compares at a time.
BLOCK_TERMS = 1 << 16
TASK_TERMS = 1 << 12

# Bytes of terms, with A-Z as a-z; all other ASCII bytes as spaces.
LETTERS = np.array([b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256)], np.uint8)

# Reference SQL (DuckDB, with documents as a view): the same result by one row per pair of sources and term.
SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (SELECT doc_id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
    regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                       '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms FROM documents),
words AS (SELECT lang, source, doc_id, unnest(terms) AS term FROM docs),
kept AS (SELECT lang, term, count(*) AS total FROM words GROUP BY ALL HAVING count(DISTINCT doc_id) >= 30),
size AS (SELECT lang, count(*) AS v, sum(total) AS n FROM kept GROUP BY ALL),
groups AS (SELECT DISTINCT lang, source FROM docs),
counts AS (SELECT lang, source, term, count(*) AS n FROM words SEMI JOIN kept USING (lang, term) GROUP BY ALL),
sums AS (SELECT lang, source, sum(n) AS n FROM counts GROUP BY ALL),
share AS (SELECT g.lang, g.source, k.term, coalesce(c.n, 0) AS n,
    1 + 1000000000::HUGEINT * (coalesce(c.n, 0) + 5) // (coalesce(s.n, 0) + 5 * z.v) AS p,
    1 + 1000000000::HUGEINT * (k.total + 5) // (z.n + 5 * z.v) AS q
  FROM groups g JOIN kept k USING (lang) JOIN size z USING (lang)
  LEFT JOIN sums s USING (lang, source) LEFT JOIN counts c USING (lang, source, term)),
sides AS (SELECT a.lang, a.source, b.source AS item, sum(abs(a.p - b.p)) AS value
  FROM share a JOIN share b ON a.lang = b.lang AND a.term = b.term AND a.source <> b.source GROUP BY ALL),
items AS (
  SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(s.value, 0) AS value
  FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source
  LEFT JOIN sides s ON s.lang = a.lang AND s.source = a.source AND s.item = b.source
  UNION ALL SELECT lang, source, 'term', term, p - q FROM share WHERE n > 0 AND p > q),
ranked AS (SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS rank FROM items)
SELECT lang, source, part, item, value::BIGINT AS value, rank::INTEGER AS rank FROM ranked WHERE part = 'pair' OR rank <= 50
"""


def count_terms(docs: DataFrame) -> DataFrame:
    """How often each term occurs: lang, source, term, n, docs, added up within each slice of texts.

    Terms are runs of letters A-Z and of characters beyond ASCII. A row without
    a term names each lang and source that occurs.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.fill_null(batch.column("text"), "")
            _, offsets, data = texts.buffers()
            if data is not None:
                data = pa.py_buffer(LETTERS[np.frombuffer(data, np.uint8)])
                texts = pa.Array.from_buffers(texts.type, len(texts), [None, offsets, data], offset=texts.offset)
            sides = pa.StructArray.from_arrays([batch.column("lang"), batch.column("source")], ["lang", "source"])
            names, group = np.unique([f"{len(s['lang'])} {s['lang']}{s['source']}" for s in sides.to_pylist()], return_inverse=True)
            example = np.zeros(len(names), np.int64)
            example[group] = np.arange(len(group))
            rows = pa.array(example)
            none = pa.array(np.zeros(len(names), np.int64))
            yield pa.record_batch([*(batch.column(k).take(rows) for k in ("lang", "source")), pa.nulls(len(names), pa.string()), none, none],
                                  names=["lang", "source", "term", "n", "docs"])
            for at, part in slices(texts):
                words, starts = split_words(part, lower=False)
                size = max(1, len(words.dictionary))
                doc = np.repeat(np.arange(len(part)), np.diff(starts))
                cell, n = np.unique(doc * size + words.indices.to_numpy(), return_counts=True)
                cell, back = np.unique(group[at + cell // size] * size + cell % size, return_inverse=True)
                rows = pa.array(example[cell // size])
                yield pa.record_batch([*(batch.column(k).take(rows) for k in ("lang", "source")), words.dictionary.take(pa.array(cell % size)),
                                       pa.array(np.bincount(back, n, len(cell)).astype(np.int64)), pa.array(np.bincount(back, minlength=len(cell)).astype(np.int64))],
                                      names=["lang", "source", "term", "n", "docs"])

    return docs.mapInArrow(counted, "lang string, source string, term string, n long, docs long")


def share(n: Column | str, total: str, terms: str) -> Column:
    """The smoothed share of a term with count ``n`` among ``total`` words of ``terms`` terms, in whole billionths."""
    exact = lambda c: (F.col(c) if isinstance(c, str) else c).cast("decimal(20,0)")
    return F.lit(1).cast("long") + F.call_function(
        "div", (exact(n) + SMOOTHING) * SCALE, F.greatest(exact(total) + exact(terms) * SMOOTHING, F.lit(1)))


def _differences(rows: pa.Table) -> pa.Table:
    """Summed share differences of all pairs of sources over the terms of one task.

    ``rows`` has a bitmap per word, source and count (word, source, p, bits), and for
    each source a row without word, whose p is the share of terms it lacks.
    """
    word = rows.column("word").fill_null(-1).to_numpy()
    source = rows.column("source").combine_chunks().dictionary_encode()
    source = source.combine_chunks() if isinstance(source, pa.ChunkedArray) else source
    code, p, bits = source.indices.to_numpy(), rows.column("p").to_numpy(), rows.column("bits").fill_null(0).to_numpy().view(np.uint64)
    order = np.lexsort((code, word))
    word, code, p, bits = word[order], code[order], p[order], bits[order]
    sources = int(np.searchsorted(word, 0))
    lacking = p[:sources]
    total = np.zeros((sources, sources), np.int64)
    edges = np.flatnonzero(np.diff(word, prepend=-1)).tolist() + [len(word)]
    for a, b in zip(edges[:-1], edges[1:], strict=True):
        seen = np.zeros(sources, np.uint64)
        np.bitwise_or.at(seen, code[a:b], bits[a:b])
        owner = np.concatenate((code[a:b], np.arange(sources)))
        by = np.argsort(owner, kind="stable")
        level = np.concatenate((bits[a:b], ~seen & np.bitwise_or.reduce(seen)))[by]
        value = np.concatenate((p[a:b], lacking))[by]
        first = np.searchsorted(owner[by], np.arange(sources))
        for s, (x, y) in enumerate(zip(first, [*first[1:], len(by)], strict=True)):
            cells = np.bitwise_count(level[x:y, None] & level[None, :]) * np.abs(value[x:y, None] - value[None, :])
            total[s] += np.add.reduceat(cells.sum(axis=0), first)
    one, two = np.nonzero(~np.eye(sources, dtype=bool))
    lang = rows.column("lang").combine_chunks().take(pa.array(np.zeros(len(one), np.int64)))
    return pa.table({"lang": lang, "source": source.dictionary.take(pa.array(one)), "item": source.dictionary.take(pa.array(two)), "value": pa.array(total[one, two])})


def divergence(docs: DataFrame, lang: str = "lang", source: str = "source", text: str = "text",
               min_docs: int = MIN_DOCS, top_terms: int = TOP_TERMS) -> DataFrame:
    """What sets each source apart within its language: lang, source, part, item, value, rank.

    Part ``pair`` has the summed difference to every other source of the
    language, 0 where the language has no terms; part ``term`` the
    ``top_terms`` terms whose share in the source exceeds that in the language
    most. Ranks run from 1 within a source and part, equal values by item. Nulls
    count as empty strings, and repeated rows as documents of their own.
    """
    spark = docs.sparkSession
    ship_package(spark)
    work = Workspace(spark, "source_divergence")
    rows = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(k) for k, c in (("lang", lang), ("source", source), ("text", text))])
    counts = work.stage(count_terms(rows).groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")), "counts")

    # Kept terms, numbered within blocks so that no task orders a whole vocabulary; terms of like counts share a word.
    kept = counts.where("term is not null").groupBy("lang", "term").agg(F.sum("n").alias("all"), F.sum("docs").alias("docs")).where(F.col("docs") >= min_docs)
    kept = work.stage(kept.select("lang", "term", "all"), "kept")
    blocks = 1 + kept.count() // BLOCK_TERMS
    kept = (kept.withColumn("block", F.pmod(F.xxhash64("term"), F.lit(blocks)))
            .withColumn("id", F.row_number().over(Window.partitionBy("lang", "block").orderBy("all", "term")) - 1))
    langs = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("all").alias("lang_words"))
    found = work.stage(counts.join(kept, ["lang", "term"]).select("lang", "source", "term", "n", "all", "block", "id"), "found")
    groups = (counts.where("term is null").select("lang", "source")
              .join(found.groupBy("lang", "source").agg(F.sum("n").alias("words")), ["lang", "source"], "left").join(langs, "lang", "left"))
    groups = work.stage(groups.na.fill(0), "groups")

    task = F.floor(F.col("id") / TASK_TERMS).alias("task")
    bitmaps = (found.groupBy("lang", "source", "block", task, F.floor(F.col("id") / 64).alias("word"), "n")
               .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("id") % 64).cast("int"))).alias("bits"))
               .join(groups, ["lang", "source"]).select("lang", "source", "block", "task", "word", share("n", "words", "terms").alias("p"), "bits"))
    tasks = found.select("lang", "block", task).distinct()
    lacking = groups.join(tasks, "lang").select("lang", "source", "block", "task", F.lit(None).cast("long").alias("word"),
                                                share(F.lit(0), "words", "terms").alias("p"), F.lit(None).cast("long").alias("bits"))
    sums = (bitmaps.unionByName(lacking).groupBy("lang", "block", "task")
            .applyInArrow(_differences, "lang string, source string, item string, value long")
            .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    names = groups.select("lang", "source")
    pairs = (names.join(names.withColumnRenamed("source", "item"), "lang").where("source != item")
             .join(sums, ["lang", "source", "item"], "left").select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value")))

    over = share("n", "words", "terms") - share("all", "lang_words", "terms")
    terms = found.join(groups, ["lang", "source"]).select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), over.alias("value")).where("value > 0")
    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")).alias("rank")
    return pairs.select("*", rank).unionByName(terms.select("*", rank).where(F.col("rank") <= top_terms))


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The divergence of the sources of all documents."""
    return divergence(table(spark, tables_dir, "documents"))
