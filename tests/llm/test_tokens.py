"""Tokens, packing, shards, licences and secrets."""

import os

import numpy as np
import pyarrow as pa
import pytest

from tidewater.llm import byte_tokens, licenses, packing, secrets, sharding
from tidewater.llm.storage import Workspace
from tidewater.llm.word_tokens import WordTokenizer

ODD = ["", None, "It's  'REally\n\n 12 café İstanbul  x y", "你好 \U0001f600\U0001f600!!", "nul\x00 inside it", "a" * 3000, " \t "]


@pytest.fixture(scope="session")
def folder():
    path = os.environ.get("TOKENIZER_DIR")
    if not path:
        pytest.skip("TOKENIZER_DIR names the folder of vocabularies")
    return path


def test_word_tokens_equal_the_library(folder, spark, sf001):
    tokens = WordTokenizer(os.path.join(folder, packing.VOCABULARY))
    texts = ODD + [r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").select("text").collect()]
    for text, ids in zip(texts, tokens.encode(pa.array(texts)), strict=True):
        assert ids.tolist() == tokens.slow.encode(text or "", add_special_tokens=False).ids, text


def test_chunks_encode_like_whole_texts(folder, spark):
    ranks = os.path.join(folder, byte_tokens.RANKS)
    texts = ODD + ["one two  three's 44 ... " * 60, " " * 700 + "x", "über\n" * 200]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.ids for r in byte_tokens.encode_documents(docs, ranks, chunk=100, overlap=20).collect()}
    bpe = byte_tokens.encoding(ranks)
    assert found == {i: bpe.encode_ordinary(t or "") for i, t in enumerate(texts)}
    assert all(bpe.decode_bytes(found[i]).decode() == (t or "") for i, t in enumerate(texts))


def test_white_space_across_the_start_of_a_chunk(folder, spark):
    ranks = os.path.join(folder, byte_tokens.RANKS)
    texts = ["ab " * 30 + "c" * n + gap + "word and more " * 10 for n in range(5, 12) for gap in (" \u00a0", " \u2003", "\n\n")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.ids for r in byte_tokens.encode_documents(docs, ranks, chunk=100, overlap=20).collect()}
    assert found == {i: byte_tokens.encoding(ranks).encode_ordinary(t) for i, t in enumerate(texts)}


def test_packing_fills_sequences():
    lengths = np.minimum(4095, np.random.default_rng(5).geometric(1 / 600, 3000))
    where, offsets, fill = packing.pack(lengths)
    assert fill.max() <= 4096 and (np.bincount(where, lengths) == fill).all()
    for s in range(0, len(fill), 50):
        at = np.flatnonzero(where == s)
        order = at[np.argsort(offsets[at])]
        assert (offsets[order] == np.concatenate(([0], np.cumsum(lengths[order])[:-1]))).all()
    assert len(fill) <= 1.01 * np.ceil(lengths.sum() / 4096) + 1


def test_documents_are_packed_whole(folder, corpus):
    vocabulary = os.path.join(folder, packing.VOCABULARY)
    placed = packing.pack_documents(corpus, vocabulary)
    rows = placed.toPandas()
    assert len(rows[rows.doc_id == 4]) == 1 and (rows[rows.doc_id == 9].length.iloc[:-1] == 4096).sum() >= 1
    assert rows.groupby("sequence_id").length.sum().max() <= 4096
    named = placed.where("doc_id is not null")
    ids = {r.sequence_id: r.ids for r in packing.sequences(corpus, named, vocabulary).collect()}
    assert sum(map(len, ids.values())) == rows[rows.doc_id.notna()].length.sum()


def test_shards_keep_copies_together_and_balance(spark):
    rng = np.random.default_rng(6)
    texts = [" ".join(["word"] * int(rng.integers(1, 200))) + str(i // 2) for i in range(4000)] + ["the same"] * 1500 + [None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = sharding.shard_documents(docs, Workspace(spark, "test"), shards=6).toPandas()
    by = rows.groupby("shard")
    assert len(rows) == len(texts) and by["size"].sum().max() < 1.01 * by["size"].sum().min()
    assert all(sorted(s.slot) == list(range(len(s))) for _, s in by)
    assert (rows[rows.doc_id < 4000].assign(pair=lambda r: [texts[i] for i in r.doc_id]).groupby("pair").shard.nunique() == 1).all()
    assert sharding.shard_documents(docs.limit(0), Workspace(spark, "test")).count() == 0


def test_licence_notices(spark):
    # Made-up documents around public notices.
    rows = [(1, "Text. Licensed under the Apache License,\n Version 2.0. More"), (2, "Licensed under CC BY-NC 4.0."), (3, None), (4, ""),
            (5, "the terms of the contract are subject to the terms of the law"), (6, "ALL RIGHTS RESERVED. Released under the MIT License")]
    found = licenses.license_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.license) for r in found) == [(1, "Apache-2.0"), (2, "CC-BY-NC-4.0"), (6, "MIT"), (6, "reserved")]
    assert 1 - (1 - licenses.SURE**licenses.ROWS) ** licenses.bands() >= 1 - licenses.MISS


def test_licence_tags_titles_and_names(spark):
    cases = [
        ("// SPDX-License-Identifier: MIT", ["MIT"]),
        ("# SPDX-License-Identifier: (GPL-2.0-or-later WITH Classpath-exception-2.0) OR Apache-2.0", ["GPL-2.0", "Apache-2.0"]),
        ("SPDX-License-Identifier:", []),
        ("The MIT License (MIT)", ["MIT"]),
        ("This package is licensed under the MIT license.", ["MIT"]),
        ("GNU GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007", ["GPL-3.0"]),
        ("GNU LESSER GENERAL PUBLIC LICENSE\n  Version 2.1, February 1999", ["LGPL-2.1"]),
        ("Eclipse Public License - v 2.0", ["EPL-2.0"]),
        ("CC0 1.0 Universal", ["CC0-1.0"]),
        ("the license of a general public library, version 3", []),
        (None, []),
    ]
    found = {}
    docs = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(cases)], "doc_id long, text string")
    for row in licenses.license_notices(docs).orderBy("doc_id", "start").collect():
        found.setdefault(row.doc_id, []).append(row.license)
    assert [found.get(i, []) for i in range(len(cases))] == [names for _, names in cases]
    assert licenses.license_notices(docs.limit(0)).count() == 0


def test_licence_tags_in_a_very_long_text():
    text = "some words before it\n// SPDX-License-Identifier: MIT\n" * 20_000
    found = licenses.tags(text)
    assert len(found) == 20_000 and {text[a:b] for _, a, b, _ in found} == {"MIT"}


def test_licence_headers_and_grants():
    texts = {
        "MIT": """Copyright (c) A. Holder. Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
            documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy,
            modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
            furnished to do so, subject to the following conditions: The above copyright notice and this permission notice shall be included in
            all copies or substantial portions of the Software.""",
        "GPL-2.0": """/*\n * This program is free software; you can redistribute it and/or\n * modify it under the terms of the GNU General Public License
            * as published by the Free Software Foundation; either version 2\n * of the License, or (at your option) any later version.\n */""",
        "LGPL-2.1": """# This library is free software; you can redistribute it and/or\n# modify it under the terms of the GNU Lesser General Public
            # License as published by the Free Software Foundation; either\n# version 2.1 of the License, or (at your option) any later version.""",
        "BSD-2-Clause": licenses.BSD + " THIS SOFTWARE IS PROVIDED BY THE AUTHOR",
    }
    templates = licenses.Templates(licenses.NOTICES)
    assert templates.may_hold(pa.array([*texts.values(), "* * *", ""])).tolist() == [True] * 4 + [False] * 2
    assert {k: [f[0] for f in templates.find(t)] for k, t in texts.items()} == {k: [k] for k in texts}
    regents = "All rights reserved. " + licenses.NOTICES["BSD-3-Clause"][1].replace("copyright holder nor", "University nor")
    assert [f[0] for f in templates.find(regents)] == ["reserved", "BSD-3-Clause"]


def test_secret_forest_removes_false_positives(spark):
    # Made-up credentials and harmless values.
    rng = np.random.default_rng(7)
    key = lambda: "".join(rng.choice(list("0123456789abcdef"), 32))
    findings = [(key(), 'password = "', "is set", 1) for _ in range(60)] + [(key(), "md5 checksum ", "of file", 0) for _ in range(60)] + [(None, "", "", 1)]
    dictionary = spark.createDataFrame([("file",), ("data",)], "entry string")
    model = secrets.train(spark.createDataFrame(findings, "value string, before string, after string, label int"), dictionary)
    rows = [(1, f'the password = "{key()}" was sent'), (2, f"with md5 checksum {key()} of the file"), (3, None), (4, "")]
    found = secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string"), model, dictionary).collect()
    assert sorted((r.doc_id, r.secret) for r in found) == [(1, True), (2, False)]


def test_every_run_of_a_word_is_a_candidate(spark):
    # Made-up credentials.
    key, other = "wJalr0UtnFEMI/K7MDENG", "ghp_0123456789abcdefXYZ"
    rows = [(1, f"export aws_secret_access_key={key} now"), (2, f'{{"id":"{other}","token":"{key}"}}'), (3, "a_long_name_without_digits=1")]
    found = secrets.candidates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.word, r.run, r.value) for r in found) == [(1, 1, 1, key), (2, 0, 0, other), (2, 0, 1, key)]
    assert next(r for r in found if r.doc_id == 1).before == "export aws_secret_access_key="


def test_assigned_values_of_any_form_are_candidates(spark):
    # Made-up credentials.
    rows = [(1, " use password=Summer2024! now"), (2, 'a "passphrase": "correct horse battery" and pwd: hunter'), (3, "https://a.b/?token=ab&password=c,d"), (4, None),
            (5, 'token = "0123456789abcdef0123"'), (6, 'password=""')]
    found = secrets.candidates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.word, r.value) for r in found) == [
        (1, 1, "Summer2024!"), (2, 2, "correct horse battery"), (2, 7, "hunter"), (3, 0, "ab"), (3, 0, "c,d"), (5, 2, "0123456789abcdef0123")]


def test_groups_that_fit_a_shard_stay_whole(spark):
    texts = ["the first"] * 900 + ["the second"] * 400 + ["the third"] * 2500 + [f"text {i}" for i in range(2200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    rows = sharding.shard_documents(docs, Workspace(spark, "test"), shards=6, bundles=64).toPandas()
    shards = rows.groupby(rows.doc_id.map(lambda i: texts[i])).shard.nunique()
    assert (shards["the first"], shards["the second"]) == (1, 1) and 2 <= shards["the third"] <= 4
    assert rows.groupby("shard")["size"].sum().max() < 1.05 * rows.groupby("shard")["size"].sum().min()


def test_no_documents_have_no_secrets(spark, tmp_path):
    from tidewater.llm import secret_findings

    spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    assert secret_findings.document_secrets(spark, str(tmp_path)).count() == 0
