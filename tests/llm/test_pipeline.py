"""The corpus pipeline from raw documents to packed sequences, on made-up documents."""

import os
import random

import pytest

import corpus_pipeline

WORDS = "river stone market garden winter letter window mountain bridge morning harbour village forest teacher kitchen story".split()


def prose(seed):
    pick = random.Random(seed)
    return ". ".join(" ".join(pick.choices(WORDS, k=9)).capitalize() for _ in range(12)) + "."


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR names the folder of vocabularies")
    folder = str(tmp_path_factory.mktemp("corpus"))
    good = [(i, prose(i)) for i in range(1, 121)]
    junk = [(i, f"$$$ *** buy now {i} >>> " * 30) for i in range(201, 261)]
    # Made-up copies, a made-up address, and rows without text.
    odd = [(301, good[0][1]), (302, good[1][1] + " Really"), (303, prose(303) + " Write to jane.doe@example.com today."), (304, None), (305, "")]
    rows = [(i, text, "en", "here", len(text or "")) for i, text in good + junk + odd]
    kinds = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, kinds).repartition(3).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, 0) for i, _ in good] + [(i, 0, 0) for i, _ in junk]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_stages_drop_junk_and_copies_and_pack_the_rest(spark, tables):
    pieces = corpus_pipeline.run(spark, tables).collect()
    kept = {p.doc_id for p in pieces}
    assert not kept & set(range(201, 261))
    assert len(kept & {1, 301}) == 1 and len(kept & {2, 302}) == 1
    assert len(kept & set(range(3, 121))) >= 112  # clean documents stay
    sequences = {}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 4096


def test_personal_data_is_redacted(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").where("doc_id in (3, 303, 304)")
    texts = {r.doc_id: r.text for r in corpus_pipeline.personal_data_stage(spark, docs, tables).collect()}
    assert "jane.doe" not in texts[303] and texts[3] == prose(3)


def test_no_documents_give_no_sequences(spark, tables, tmp_path):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{tables}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
