"""Every corpus operator against a plain version of its rule, on small made-up
rows: null, empty and long texts, repeated rows, ties, no rows at all."""

import hashlib
import math
import os
import random
import time
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from storepulse.llm import (language, licenses, ngram_model, packing, passages, quality, repetition, simhash,
                            templates, warc)
from storepulse.llm.text import find_words

_random = random.Random(5)
WORDS = ["river", "Stone", "élan", "of", "the", "cloud", "a", "lamp,", "north", "quiet.", "seven", "öl", "grass", "tin"]


def _text(n):
    return " ".join(_random.choice(WORDS) + str(_random.randrange(40)) for _ in range(n))


SHARED = _text(60)
TEXTS = [None, "", "  \n\t", "one", "ÉÉ 日本", SHARED, f"{_text(30)}\n{SHARED} {_text(9)}", f"{_text(20)} {SHARED}", _text(8000),
         *[_text(40)] * 3, "echo " * 50, "see <|endoftext|> here", "  odd space \u0085 x", *[_text(_random.randrange(1, 90)) for _ in range(40)]]
# Rows carry columns named like the operators' own.
SCHEMA = "doc_id long, text string, block int, score string, id int"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, 1, "x", 2) for i, t in enumerate(TEXTS)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def _words(text):
    return (text or "").encode().split()


def test_repetition_counts(docs, nothing):
    for r in repetition.repetition_rules(docs).collect():
        words = _words(TEXTS[r.doc_id])
        runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        seen = Counter(runs)
        inside = {i + k for i, run in enumerate(runs) if seen[run] > 1 for k in range(8)}
        lines = [x for x in (TEXTS[r.doc_id] or "").encode().split(b"\n") if x.split()]
        assert (r.n_words, r.n_repeat_words, r.n_dup_lines) == (len(words), len(inside), len(lines) - len(set(lines)))
        assert r.word_chars == sum(len(w.decode()) for w in words)
        assert not (r.kept and r.base_failed)
    assert repetition.repetition_rules(nothing).count() == 0


def test_near_duplicates_equal_brute_force(docs, nothing):
    rows = simhash.near_duplicates(docs).collect()
    prints = {r.doc_id: int(r.fingerprint, 16) for r in rows}
    group = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            group[i] = min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3)
    assert {r.doc_id: r.component_id for r in rows} == group and len(rows) == len(TEXTS)
    assert simhash.near_duplicates(nothing).count() == 0


def test_one_row_stays_of_copies_with_equal_or_missing_ids(spark):
    rows = [(1, TEXTS[8]), (1, TEXTS[8]), (None, SHARED), (None, SHARED), (None, None), (3, ""), (42, TEXTS[9])]
    left = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert Counter(map(tuple, left)) == Counter([rows[0], rows[2], rows[5], rows[6]])


def test_pipeline_stages_keep_clashing_columns(spark, tmp_path):
    spark.createDataFrame([(1, "Which of the four rivers that cross the old town is the longest one here")], "item_id long, text string"
                          ).write.parquet(str(tmp_path / "benchmark.parquet"))
    schema = ("doc_id long, text string, n_chars long, n_words int not null, KEPT string, row_no int not null, id array<int> not null,"
              " key string, label int, row int, component_id int, text_2 string")
    texts = {1: _text(90), 4: None}
    texts |= {2: texts[1], 3: _text(30) + "\n" + " ".join(texts[1].split()[:40]), 5: _text(30) + " which of the four rivers that cross"
              " the old town is the longest one here", None: _text(50)}
    rows = [(i, t, len(t or ""), 7, "k", 8, [9], "x", 1, 2, 3, "y") for i, t in texts.items()]
    docs, kept = spark.createDataFrame(rows, schema), []
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        found = docs.collect()
        assert docs.columns == [c.split()[0] for c in schema.split(", ")] and {str(r[3:]) for r in found} == {str(rows[0][3:])}
        kept.append({r.doc_id: r.text for r in found})
    assert [set(k) for k in kept] == [{1, 2, 3, 5, None}, {1, 3, 5, None}, {1, 3, 5, None}, {1, 3, None}]
    assert kept[2][1] == texts[1] and kept[2][3] == texts[3].split("\n")[0] + "\n"
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == {1, 3, None}


def test_bucket_links_connect_long_chains():
    chain = np.array([(1 << k) - 1 for k in range(0, 60, 3)], np.uint64)
    assert len(simhash.bucket_links(chain)) == len(chain) - 1


def test_passages_equal_brute_force(docs, nothing):
    least = {}
    for i, t in enumerate(TEXTS):
        w = _words(t)
        for k in range(len(w) - 12):
            least.setdefault(tuple(w[k:k + 13]), i)
    rows = passages.without_repeats(docs, carry=["block", "id"]).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        w = _words(TEXTS[r.doc_id])
        gone = {k + j for k in range(len(w) - 12) if least[tuple(w[k:k + 13])] < r.doc_id for j in range(13)}
        assert (r.n_words, r.n_removed, r.block, r.id) == (len(w), len(gone), 1, 2)
        assert r.kept.encode() == b" ".join(x for k, x in enumerate(w) if k not in gone)
    spaced = {r.doc_id: r for r in passages.without_repeats(docs, keep_spacing=True).collect()}
    assert all(r.kept == (TEXTS[i] or "") for i, r in spaced.items() if not r.n_removed)
    assert passages.without_repeats(nothing).count() == 0


def test_runs_are_found_by_any_number_of_automata(monkeypatch):
    words = find_words([t and t.encode() for t in TEXTS])
    runs = words.windows(passages.WINDOW)[0][::5]
    whole = sorted(zip(*map(np.ndarray.tolist, passages.run_places(words, runs))))
    monkeypatch.setattr(passages, "SHARD_RUNS", 300)
    assert whole == sorted(zip(*map(np.ndarray.tolist, passages.run_places(words, runs)))) and len(whole) > len(runs)


def test_language_model_scores(docs, nothing, monkeypatch):
    training = docs.withColumn("training", F.col("doc_id") % 5 != 1)
    rows = ngram_model.score_texts(training, "training").collect()
    monkeypatch.setattr(ngram_model, "SHARD_SEGMENTS", 8)  # the filter in four shards
    assert {r.doc_id: r for r in ngram_model.score_texts(training, "training").collect()} == {r.doc_id: r for r in rows}
    tokens = [[*(t or "").encode().translate(bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))).split(), b" "] for t in TEXTS]
    seen = Counter(x for i, t in enumerate(tokens) if i % 5 != 1 for x in t)
    total = sum(seen.values())
    pairs = Counter(p for i, t in enumerate(tokens) if i % 5 != 1 for p in zip([b" ", *t], t))
    assert len(rows) == len(TEXTS)

    def expected_score(own):
        score = 0
        for before, token in zip([b" ", *own], own):
            count = 2 ** math.floor(math.log2(pairs[before, token])) if pairs[before, token] else 0
            share = (seen[token] + 0.5) / (total + 0.5 * (len(seen) + 1))
            score += math.log10((count + ngram_model.SMOOTHING * share) / (max(seen[before], count) + ngram_model.SMOOTHING))
        return score

    # The filter takes about one pair in 80 for a commoner one, none for a rarer one.
    expected = {r.doc_id: expected_score(tokens[r.doc_id]) for r in rows}
    assert all(r.score > expected[r.doc_id] - 1e-6 for r in rows)
    assert np.mean([r.score == pytest.approx(expected[r.doc_id]) for r in rows]) > 0.5
    assert sum(r.score for r in rows) == pytest.approx(sum(expected.values()), rel=0.02)
    for r in rows:
        own = tokens[r.doc_id]
        base = sum(math.log10((seen[x] + 0.5) / (total + 0.5 * (len(seen) + 1))) for x in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(seen[x] > 0 for x in own), total)
        assert r.base_score == pytest.approx(base) and r.score < 0
    assert ngram_model.score_texts(nothing.withColumn("training", F.lit(True)), "training").count() == 0


def test_count_filter_never_forgets():
    keys = np.unique(np.random.default_rng(1).integers(0, 2**64, 5000, dtype=np.uint64))
    counts = np.arange(1, len(keys) + 1)
    size, bits = ngram_model.build_segment((keys >> np.uint64(32)).astype(np.uint32), counts)
    x = (keys >> np.uint64(32)).astype(np.uint32)
    packed = np.frombuffer(bits, np.uint8)
    for level in range(1, 14):
        inside = np.all([(packed[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1
                         for at in ngram_model._entry_bits(x, level, np.uint64(size))], axis=0)
        assert inside[counts >= 2 ** (level - 1)].all()


def test_packing_round_trip(docs, nothing):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = packing.pack_documents(docs).collect()
    for i, text in enumerate(TEXTS):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        at = 0
        for r in sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start):
            assert r.start == at and r.doc_tokens == len(ids)
            assert r.ids_crc32 == zlib.crc32(ids[at:at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    filled = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled[r.sequence_id]
        filled[r.sequence_id] += r.length
    assert all(n <= 2048 and n & (n - 1) == 0 for n in filled.values())
    assert packing.pack_documents(nothing).count() == 0


def test_packing_long_texts_takes_time_in_proportion():
    packer, ids = packing.Packer(), np.arange(20_000_000, dtype="<u4").tobytes()
    start = time.perf_counter()
    pieces = [p for window in packer.add(packing.Piece(1, ids, 0, 20_000_000)) for p in window]
    assert time.perf_counter() - start < 10
    pieces += [p for window in packer.finish() for p in window]
    assert b"".join(p.ids for p in sorted(pieces, key=lambda p: p.start)) == ids


def test_license_templates():
    found = licenses.scan(b"Released under the terms of the MIT license. Apache License, Version 2")
    assert found[1:6] == (1, 8, 8, "apache-2", "apache-2,mit")
    assert licenses.scan(b"This fine work is licensed under the GNU General Public License, version 3.")[5] == "gpl-3"
    assert licenses.scan(b"This work is licensed under the GNU General Private License, version 3.")[5] == ""
    assert licenses.scan(None) == (0, 0, None, None, "", "", 0.0)


GNU = ("This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public License"
       " as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version.")


@pytest.mark.parametrize("label, notice", [
    ("gpl-2", GNU.format("program", "General", "2")),
    ("gpl-2", GNU.format("program", "General", "2").replace("either ", "")),
    ("gpl-3", GNU.format("program", "General", "3")),
    ("lgpl-2", GNU.format("library", "Library General", "2")),
    ("lgpl-2", GNU.format("library", "Lesser General", "2")),
    ("lgpl-2.1", GNU.format("library", "Lesser General", "2.1")),
    ("lgpl-3", GNU.format("program", "Lesser General", "3")),
    ("agpl-3", GNU.format("program", "Affero General", "3")),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby"
            " granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("cc0", "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights"
            " to this software to the public domain worldwide."),
    ("cc0", "To the extent possible under law, Jane Doe has waived all copyright and related or neighboring rights to this work."),
    ("unlicense", "This is free and unencumbered software released into the public domain."),
    ("bsl-1", "Distributed under the Boost Software License, Version 1.0."),
    ("epl-1", "This program and the accompanying materials are made available under the terms of the Eclipse Public License"
              " v1.0 which accompanies this distribution"),
    ("epl-2", "This program and the accompanying materials are made available under the terms of the Eclipse Public License"
              " 2.0 which is available at"),
    ("zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be"
             " held liable for any damages arising from the use of this software."),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
])
def test_license_notices_as_projects_write_them(label, notice):
    assert licenses.scan(notice.encode())[5] == label


MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation
files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify,
merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to
do so, subject to the following conditions:\n\nThe above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.\n\n{}THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED."""
BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following
conditions are met:\n\n1. Redistributions of source code must retain the above copyright notice, this list of conditions and the
following disclaimer.\n2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
following disclaimer in the documentation and/or other materials provided with the distribution.\n{}\nTHIS SOFTWARE IS PROVIDED BY THE
COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO."""


@pytest.mark.parametrize("label, text", [
    ("mit", MIT.format("")),
    ("", MIT.format("The Software shall be used for Good, not Evil.\n\n")),
    ("bsd-2", BSD.format("")),
    ("bsd-3", BSD.format("3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote"
                         " products derived from this software without specific prior written permission.")),
    ("apache-1.1", BSD.format('3. The end-user documentation included with the redistribution, if any, must include the following'
                              ' acknowledgment: "This product includes software developed by the Apache Software Foundation'
                              ' (http://www.apache.org/)."')),
])
def test_licences_that_begin_alike(label, text):
    assert licenses.scan(f"Copyright 2018 J. Doe\n{text}".encode())[5] == label


def test_license_phrases_of_a_whole_table(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("doc_id", "text")
    found = {r.doc_id: r for r in licenses.license_notices(docs).collect()}
    for doc_id, text in docs.collect():
        words = "".join(c if c >= "\x80" or c.isalnum() else " " for c in text or "").translate({k: k + 32 for k in range(65, 91)}).split(" ")
        words = [w for w in words if w]
        places = [(at, label) for phrase, label in licenses.PHRASES.items() for at in range(len(words))
                  if words[at:at + len(phrase.split())] == phrase.split()]
        starts = [at for at, _ in places]
        assert tuple(found[doc_id])[1:6] == (len(words), len(places), min(starts, default=None), max(starts, default=None),
                                             ",".join(sorted({label for _, label in places})))


def test_licenses_of_all_rows(docs, nothing):
    assert licenses.license_notices(docs).count() == len(TEXTS)
    assert licenses.license_notices(nothing).count() == 0


def test_benchmark_questions_with_changed_numbers(spark):
    # Made-up questions; one text changes the numbers consistently, one doesn't.
    item = "A farmer has 12 sheep and buys 7 more sheep, then counts all 12 old ones again before the evening comes"
    same, other = item.replace("12", "30").upper(), item.replace("12", "30", 1)
    docs = spark.createDataFrame([(1, f"Intro words. {item} and more"), (2, f"x. {same}"), (3, f"y. {other}"), (4, None), (5, "")],
                                 "doc_id long, text string")
    items = spark.createDataFrame([(9, item), (10, None), (11, "too short")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.verbatim for r in templates.benchmark_matches(docs, items).collect()}
    assert found == {(1, 9): True, (2, 9): False}
    assert {r.doc_id for r in templates.without_benchmark(docs, items).collect()} == {3, 4, 5}
    assert templates.benchmark_matches(docs, items.limit(0)).count() == 0


def _leaked(spark, item, *texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(9, item)], "item_id long, text string")
    return {r.doc_id for r in templates.benchmark_matches(docs, items).collect()}


def test_benchmark_names_at_sentence_starts_and_in_other_case(spark):
    # Made-up questions.
    item = "Tom has 5 apples. Tom buys 3 pears. Tom eats 2 plums. How many fruits are left?"
    assert _leaked(spark, item, item.replace("Tom", "Anna"), item.lower(), item.upper(), "Tom has 5 apples.") == {0, 1, 2}
    item = "Did Anna give Bert the red ball that Carl had lent to Dora when Emil was in Rome?"
    assert _leaked(spark, item, f"so {item.lower()}", item.upper()) == {0, 1}


def test_excerpts_of_long_benchmark_items(spark):
    words = [f"w{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(300)]
    numbers = " ".join(map(str, range(100, 120)))
    item = " ".join(words) + " " + numbers
    assert _leaked(spark, item, " ".join(words[50:150]), " ".join(words[7:20]), " ".join(words[7:19]),
                   " ".join(map(str, range(500, 520)))) == {0, 1}


def test_short_benchmark_items(spark):
    texts = ["He asked: who wrote the novel Moby Dick? Nobody knew.", "Who wrote the novel Jane Eyre?", "Who wrote", None]
    assert _leaked(spark, "Who wrote the novel Moby Dick?", *texts) == {0}


def test_very_short_benchmark_items_remove_nothing_by_default(spark):
    # Made-up items.
    docs = spark.createDataFrame([(0, "She lives in Paris."), (1, "Who wrote the novel Moby Dick?"), (2, "Neither")], "doc_id long, text string")
    items = spark.createDataFrame([(7, "Paris"), (9, "Who wrote the novel Moby Dick?")], "item_id long, text string")
    assert {(r.doc_id, r.item_id, r.weak) for r in templates.benchmark_matches(docs, items).collect()} == {(0, 7, True), (1, 9, False)}
    assert {r.doc_id for r in templates.without_benchmark(docs, items).collect()} == {0, 2}
    assert {r.doc_id for r in templates.without_benchmark(docs, items, weak_too=True).collect()} == {2}


def test_benchmark_copies_with_one_inconsistent_value(spark):
    words = [f"w{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(59)]
    words[4] = words[9] = "2"
    edited = [*words[:4], "3", *words[5:9], "5", *words[10:]]
    short = "we bought 2 apples and then 2 pears at the shop"
    assert _leaked(spark, " ".join(words), " ".join(edited)) == {0}
    assert _leaked(spark, short, short.replace("2", "3"), short.replace("2", "3", 1)) == {0}


def test_benchmark_leaks_without_ids(spark):
    # Made-up questions.
    first = "How many legs do three spiders and two beetles have when they sit together"
    second = "Which of the four rivers that cross the old town is the longest one"
    docs = spark.createDataFrame([(None, f"x {first}"), (None, "clean"), (1, second), (2, None), (None, None)], "doc_id long, text string")
    items = spark.createDataFrame([(3, first), (None, second)], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in templates.benchmark_matches(docs, items).collect()} == {(None, 3), (1, None)}
    left = templates.without_benchmark(docs, items).collect()
    assert sorted(map(str, left)) == sorted(map(str, [r for r in docs.collect() if r.text in (None, "clean")]))


def test_archives_round_trip(spark, tmp_path):
    long = "<p>é" * 500
    pages = [(1, None, long), (2, "http://a b/", long), (3, "u", None), (4, "u", ""), (5, "u", "small"), (6, "u", "small"),
             (7, "u", "".join(map(chr, range(32, 5000))) * 90), (None, "u", "no id")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(2)
    files = warc.write_archives(table, str(tmp_path / "archives"))
    for split in (97, 1 << 24):  # ranges that begin inside records
        rows = warc.read_archives(files, split).collect()
        assert len(rows) == len(pages)
        assert {bytes(r.payload).decode() for r in rows if r.record_type == "response"} == {p[2] or "" for p in pages}
    rows = {r.page_id: r for r in warc.archive_round_trip(table, str(tmp_path / "again")).collect()}
    assert (rows[1].record_type, rows[1].refers_to, rows[2].record_type, rows[5].record_type) == ("revisit", 2, "response", "response")
    for page, _, html in pages:
        data = (html or "").encode()
        assert (rows[page].payload_bytes, rows[page].payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
    assert warc.archive_round_trip(table.limit(0), str(tmp_path / "none")).count() == 0


def test_quality_and_language_on_held_out_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    many = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    scores = quality.score_quality(many, quality.learn_quality(many, labels.where(~held_out))).where(held_out)
    right = scores.join(labels, "doc_id").select(F.avg(((F.col("score") >= 0.7) == (F.col("quality") == 1)).cast("int"))).first()[0]
    assert right > 0.97
    named = language.label_languages(docs, language.learn_languages(docs.where(~held_out))).where(held_out)
    right = named.join(docs, "doc_id").select(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0]
    assert right > 0.95


def test_quality_tables_of_features_with_few_values():
    features = np.random.default_rng(1).integers(0, 2, (2000, 4)).astype(float)
    labels = (features[:, 1] != features[:, 3]).astype(float)
    model = quality.fit(features[:1500], labels[:1500])
    assert np.mean((model.probability(features[1500:]) >= 0.5) == labels[1500:]) > 0.95


def test_models_without_training_rows(docs, nothing):
    tagger = language.learn_languages(nothing.withColumn("lang", F.lit("en")))
    assert {(r.lang_pred, r.score) for r in language.label_languages(docs, tagger).collect()} == {("und", 0.0)}
    model = quality.learn_quality(docs, docs.select("doc_id", F.lit(None).cast("int").alias("quality")))
    assert {r.score for r in quality.score_quality(docs, model).collect()} == {0.5}
