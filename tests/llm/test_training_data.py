"""Each operator on small made-up rows, against a plain model of what it computes."""

import hashlib
import os
import random
import re
import textwrap

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from bloomcart.llm import (bpe, components, language, licenses, mixing, near_duplicates, neighbours, samples, shards, target_likelihood,
                           weak_labels, wrappers)

DOCUMENTS = "doc_id long, text string, lang string, source string, size int, shard int"
WORDS = {"en": "the of and to in that with for was on are this from have not".split(),
         "fr": "le la les des une dans pour sur avec est pas qui par plus être".split()}


def sentence(lang, rng, n=40):
    return " ".join(rng.choice(WORDS[lang]) + rng.choice(["", "", "son", "eau"]) for _ in range(n)).capitalize() + "."


@pytest.fixture(scope="module")
def documents(spark):
    """Made-up texts with repeats, junk, nulls and columns whose names clash with the operators' own."""
    rng = random.Random(5)
    rows = [(i, sentence(lang, rng), lang, f"s{i % 3}", 1, 1) for i, lang in enumerate(["en", "fr"] * 60)]
    rows += [(200 + i, " ".join(w + "***" for w in sentence("en", rng).split()), "en", "s1", 1, 1) for i in range(20)]
    rows += [(300, None, "en", "s0", 1, 1), (301, "", None, None, None, None), (302, " \n ", "en", "s0", 1, 1), (None, "Alone.", "en", None, 1, 1),
             rows[0], (303, rows[0][1], "en", "s2", 1, 1), (304, "x" * 200_000, "en", "s0", 1, 1), (305, "é", None, "s0", 1, 1)]
    return spark.createDataFrame(rows, DOCUMENTS)


def test_every_operator_takes_odd_and_empty_tables(spark, documents):
    empty = spark.createDataFrame([], DOCUMENTS)
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    for table in (documents, empty):
        n = table.count()
        for result in (shards.shard_documents(table, [1, 2]), near_duplicates.near_duplicates(table), licenses.scan_licenses(table),
                       target_likelihood.rate_documents(table, table), bpe.encode_documents(table, vocabulary),
                       language.identify_language(table, table), mixing.planned(table, [5, 2, 1]), weak_labels.classify_quality(table)):
            assert len(result.collect()) == n


def test_shards_have_gapless_slots_and_grow_by_moving_few(spark):
    rows = shards.shard_documents(spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("é").alias("text")), [1, 1, 2]).collect()
    for shard in range(3):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert all(r.grown_shard in (r.shard, 3) for r in rows) and {r.size for r in rows} == {3}
    assert 1800 < sum(r.shard == 2 for r in rows) < 2200


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(2)
    texts = []
    for _ in range(30):
        base = [f"w{rng.randrange(10**6)}" for _ in range(rng.choice([3, 60, 200]))]
        for _ in range(rng.choice([1, 4, 12])):
            words = list(base)
            for _ in range(rng.randrange(6)):
                words[rng.randrange(len(words))] = f"n{rng.randrange(10**6)}"
            texts.append(" ".join(words))
    sets = [{tuple(t.split()[i:i + 5]) for i in range(max(1, len(t.split()) - 4))} for t in texts]
    root = list(range(len(texts)))
    for _ in texts:  # the smallest member spreads through each class
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if len(a & b) >= 0.8 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
        if all(root[root[i]] == root[i] for i in range(len(root))):
            break
    found = near_duplicates.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in found} == dict(enumerate(root))


def test_near_duplicates_that_differ_in_repeated_passages(spark):
    rng = random.Random(3)
    rows = []
    for pair in range(60):
        text, passage = (" ".join(f"w{rng.randrange(10**6)}" for _ in range(n)) for n in (200, 45))
        rows += [(2 * pair, text), (2 * pair + 1, " ".join([text] + [passage] * 20))]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert all(r.class_id == r.doc_id // 2 * 2 for r in found)


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 300).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    assert {tuple(r) for r in components.components(links).collect()} == {(i, 0) for i in range(1, 300)}


def test_text_counts_equal_a_plain_count(spark, documents):
    rated = {r.doc_id: r for r in target_likelihood.rate_documents(documents, documents.where("doc_id < 100")).collect()}
    for row in documents.where("doc_id is not null").collect():
        found, words = rated[row.doc_id], re.findall(r"[^\x20\x09-\x0D]+", row.text or "")
        assert (found.n_words, found.word_chars) == (len(words), sum(map(len, words)))
        assert found.n_symbols == len(re.findall(r"[#*$%&|<>]", row.text or ""))
        if len(words) >= 10:
            assert found.kept == ("*" not in row.text)


def test_encoding_in_pieces_equals_the_whole(spark):
    path, rng = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), random.Random(1)
    whole = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        codec = bpe.Codec(file.read())
    for alphabet in ("a", "ab", "the ", "é日😀 x", "  \n\t'sd", "<|endoftext|>"):
        for _ in range(40):
            text = "".join(rng.choice(alphabet) for _ in range(400)) if len(alphabet) < 12 else alphabet * 20
            ids = codec.encode(text, piece=24)
            assert ids == whole.encode(text, add_special_tokens=False).ids and codec.decode(ids) == text


def test_languages_held_out(spark):
    rng = random.Random(7)
    rows = [(i, sentence(lang, rng), lang) for i, lang in enumerate(["en", "fr"] * 300)]
    texts = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language.identify_language(texts, texts.where("doc_id < 400")).where("doc_id >= 400").collect()
    assert np.mean([r.lang_pred == rows[r.doc_id][2] for r in found]) > 0.98


def test_language_sample_is_the_first_of_each(spark):
    rows = spark.range(40_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 10 == 0, "b").when(F.col("id") < 30, "c").otherwise("a").alias("lang"))
    found = {}
    for r in language.first_of_each(rows, 300, 900, 3).collect():
        found.setdefault(r.lang, set()).add(r.doc_id)
    ordered = [(r.lang, r.doc_id) for r in rows.orderBy(F.xxhash64("doc_id")).collect()]
    assert found == {name: set([i for lang, i in ordered if lang == name][:300]) for name in "abc"}
    assert {r.lang for r in language.first_of_each(rows, 300, 200, 2).collect()} == {"a", "b"}
    assert language.first_of_each(rows, 300, 200, 2).count() == 200


def test_texts_in_no_learnt_language_are_left_out(spark):
    rng = random.Random(8)
    rows = [(i, sentence(lang, rng), lang) for i, lang in enumerate(["en", "fr"] * 300)]
    # Made-up texts of random letters.
    rows += [(1000 + i, " ".join("".join(rng.choices("bcdfghjkqvwxyz", k=6)) for _ in range(60)), None) for i in range(50)]
    texts = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = {r.doc_id for r in corpus_pipeline.documents_in_known_languages(spark, texts, "").collect()}
    assert kept == set(range(600))
    unnamed = texts.withColumn("lang", F.lit(None).cast("string"))
    assert corpus_pipeline.documents_in_known_languages(spark, unnamed, "").count() == 650


def test_mix_meets_its_targets_and_repeats_itself(spark):
    texts = spark.range(3000).select(F.col("id").alias("doc_id"), F.concat(F.lit("s"), F.col("id") % 4).alias("source"),
                                     F.repeat(F.lit("w "), (F.col("id") % 90).cast("int")).alias("text"))
    planned = mixing.planned(texts, [5, 2, 1]).cache()
    for row in planned.groupBy("source").agg(F.first("target").alias("target"), F.sum(F.col("size") * F.size("shards")).alias("taken")).collect():
        assert abs(row.taken - row.target) <= 1
    assert planned.where(F.size("shards") > 2).count() == 0
    mixed = [tuple(r) for r in mixing.mix_documents(texts, [5, 2, 1]).select("doc_id", "shard").collect()]
    assert sorted(mixed) == sorted((r.doc_id, s) for r in planned.collect() for s in r.shards)


def test_mix_and_pipeline_keep_the_documents_own_columns(spark, documents):
    own = {"size": 7, "shard": 8, "block": 9, "source_size": 10, "target": 11, "shards": 12}
    table = documents.withColumns({name: F.lit(value) for name, value in own.items()})
    mixed = mixing.mix_documents(table, [5, 2, 1])
    assert mixed.columns == [*table.columns, "mix_shard"]
    assert [r.asDict() for r in mixed.select(*own).distinct().collect()] == [own]
    for _, stage in corpus_pipeline.STAGES:
        table = stage(spark, table, "").localCheckpoint()
    assert table.count() > 0 and "n_tokens" in table.columns


def test_license_rules_claim_their_sentences(spark):
    # Made-up notices.
    texts = ["Released under the MIT License.", "Hi! Licensed under the Apache License, Version 2.0\nAll rights reserved.",
             "Licensed under the GNU GPL v3. Or any later version.", "We love licenses."]
    found = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.licenses for r in found] == [["MIT"], ["Apache-2.0"], ["GPL-3.0-or-later"], []]


def test_short_license_statements(spark):
    expected = {  # made-up headers and project descriptions
        "// SPDX-License-Identifier: MIT\nint main() {}": ["MIT"], "# SPDX-License-Identifier: Apache-2.0": ["Apache-2.0"],
        "SPDX-License-Identifier: GPL-3.0-or-later": ["GPL-3.0-or-later"], "SPDX-License-Identifier: BSD-3-Clause": ["BSD-3-Clause"],
        "This project is licensed under the MIT License - see the LICENSE file for details.": ["MIT"],
        "This project is licensed under the MIT License - see the [LICENSE.md](LICENSE.md) file for details": ["MIT"],
        "Released under the BSD 3-Clause License.": ["BSD-3-Clause"],
        "This is free and unencumbered software released into the public domain.": ["Unlicense"],
        "All rights reserved. Licensed under the MIT License.": ["MIT"], "Copyright 2020 A. Person. All rights reserved.": ["Proprietary"],
        "Tickets are available under the bridge. See the license plate.": []}
    table = spark.createDataFrame(list(enumerate(expected)), "doc_id long, text string")
    found = {row.doc_id: row.licenses for row in licenses.scan_licenses(table).collect()}
    assert {text: found[i] for i, text in enumerate(expected)} == expected


def test_wrapped_license_notices(spark):
    grant = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
             "files (the \"Software\"), to deal in the Software without restriction, subject to the following conditions:")
    kept = "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."
    as_is = "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED."
    bsd = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
           "conditions are met:")
    names = ("3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
             "derived from this software without specific prior written permission.")
    gnu = ("This program is free software{0} you can redistribute it and/or modify it under the terms of the GNU {1}General Public License as "
           "published by the Free Software Foundation{2} either version {3} of the License, or (at your option) any later version.")
    notices = {
        "MIT": ["MIT License", "Copyright (c) 2020 A. Person", grant, kept, as_is],
        "BSD-3-Clause": ["Copyright (c) 2020, A. Person. All rights reserved.", bsd, names],
        "BSD-2-Clause": ["Copyright (c) 2020, A. Person", "All rights reserved.", bsd],
        "GPL-3.0-or-later": [gnu.format(":", "", ",", 3)],
        "GPL-2.0-or-later": [gnu.format(";", "", ";", 2)],
        "LGPL-2.1-or-later": [gnu.format(";", "Lesser ", ";", 2.1)],
        "AGPL-3.0-or-later": [gnu.format(":", "Affero ", ",", 3)],
        "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
                    "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."],
        "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
                "provided that the above copyright notice and this permission notice appear in all copies."],
        "CC0-1.0": ["To the extent possible under law, A Person has waived all copyright and related or neighboring rights to this work."],
    }
    rows = []
    for name, paragraphs in notices.items():
        for width in (50, 79, 10_000):
            for mark, end in (("", "\n"), (" * ", "\n"), ("# ", "\r\n"), (";; ", "\n")):
                lines = [mark + line for paragraph in paragraphs for line in [*textwrap.wrap(paragraph, width), ""]]
                rows.append((len(rows), end.join(lines), name))
    found = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string, name string")).collect()
    assert {r.doc_id: r.licenses for r in found} == {i: [name] for i, _, name in rows}


def test_neighbours_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    points = rng.normal(size=(600, 8)).round(1)
    points[100:160] = points[7]  # one vector many times
    rows = [(i, [float(x) for x in p]) for i, p in enumerate(points)] + [(600, None), (601, [0.0] * 8), (602, [float("nan")] * 8), (603, [1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {(r.query_id, r["rank"]): r.vec_id for r in neighbours.nearest_neighbours(vectors, F.col("vec_id") % 50 == 0).collect()}
    hits = 0
    for query in range(0, 600, 50):
        distance = np.sqrt(((points - points[query]) ** 2).sum(1))
        distance[query] = np.inf
        hits += sum(found[query, k + 1] == i for k, i in enumerate(np.lexsort((np.arange(600), distance))[:10]))
    assert len(found) == 120 and hits >= 108


def test_forms_around_pages_and_stray_quotes(spark):
    """Made-up pages: some sites wrap a whole page in one form, and some tags hold quotes that open nothing."""
    article = "A long story about the sea and its ships. " * 5
    rows = [(i, "http://forms.test/a", f"<body><form id=page><div><p>{article}{i}</p></div></form></body>") for i in range(3)]
    rows += [(10 + i, "http://asks.test/a", f"<body><div><p>{article}{i}</p></div><form><p>Your mail?</p></form></body>") for i in range(3)]
    rows += [(20, "http://quotes.test/a", f"<body><p title=don't>{article}</p><p>It's fine. <img src=a.png\" alt='x > y'>End.</p></body>"),
             (21, "http://empty.test/a", "")]
    found = {r.page_id: r.text for r in wrappers.extract_main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    text = article.strip()
    assert found == {**{i: f"{text} {i}" for i in range(3)}, **{10 + i: f"{text} {i}" for i in range(3)},
                     20: f"{text} It's fine. End.", 21: ""}


def test_text_on_every_page_is_no_article(spark):
    # Made-up sites: a notice in a plain element, pages that differ in little, and an article element with a fixed heading.
    story = "The long story of number {0} is told here, and it goes on for a while."
    pages = [f"<p>We use cookies, accept them all.</p><p>{story}</p><p>End of {{0}}.</p><div>All rights\n reserved</div>",
             f"<p>{story.format('one')}</p><p>Seen {{0}} times</p>", f"<article><h2>Summary</h2><p>{story}</p></article>"]
    rows = [(100 * k + i, f"http://{k}.example/{i}", f"<body>{page.format(i)}</body>") for k, page in enumerate(pages) for i in range(30)]
    rows += [(300 + i, "http://copies.example/", f"<body><p>Hello there</p><p>{story}</p></body>") for i in range(10)]  # all alike
    found = {r.page_id: r.text for r in wrappers.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {**{i: f"{story.format(i)} End of {i}." for i in range(30)},
                     **{100 + i: f"{story.format('one')} Seen {i} times" for i in range(30)},
                     **{200 + i: f"Summary {story.format(i)}" for i in range(30)},
                     **{300 + i: f"Hello there {story}" for i in range(10)}}


def test_wrapper_of_a_site_without_article_elements(spark):
    # A made-up site: menus and comments are marked by class only.
    def page(i, n):
        return (f"<body><div class=menu><a>Home</a></div><div class='text'><h1>T{i} &amp; co</h1>" + "".join(f"<p>Part {i}{k} <b>b</b>old" for k in range(n))
                + "</div><div class='comments'>me too</div><script>var a='</p>'</script></body>")

    rows = [(i, "http://a.example/x", page(i, i % 4 + 1)) for i in range(12)] + [(12, None, None)]
    found = {r.page_id: r.text for r in wrappers.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[2] == "T2 & co Part 20 bold Part 21 bold Part 22 bold" and found[12] == ""


def test_articles_in_elements_with_misleading_classes(spark):
    # Made-up sites: the class of what holds the article has a word that hints at something else.
    pages = ["<div class='content has-sidebar'><article><p>{0}</article></div><div class=sidebar>Tags</div>",
             "<div class='no-comments'><div><p>{0}</div><div class=comments>me too</div></div>",
             "<main><div class='elementor-widget elementor-widget-text-editor'><p>{0}</div><div class=related>More</div></main>"]
    rows = [(10 * k + i, url, f"<body><nav>Home</nav>{page.format(f'The long story of number {i} is told here.')}</body>")
            for k, page in enumerate(pages) for i, url in enumerate([f"http://{k}.example/{i}" for i in range(5)] + [None])]
    found = wrappers.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {i: f"The long story of number {i % 10} is told here." for i, _, _ in rows}


def test_digests_of_document_tokens(spark, tmp_path):
    spark.createDataFrame([(1, "Hello world"), (2, None)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: r for r in bpe.document_tokens(spark, str(tmp_path)).collect()}
    assert rows[1].decoded_sha256 == hashlib.sha256(b"Hello world").hexdigest() and rows[1].n_tokens == 2
    assert rows[2].ids_sha256 == hashlib.sha256(b"").hexdigest() and rows[2].n_tokens == 0


def test_samples_and_plans_take_no_further_python_processes(spark, documents):
    """Idle processes stay in an executor's memory, so a task has one at a time and small tables need none."""
    labels = lambda data, offsets: pa.array(np.diff(offsets).astype(np.float64))
    vectors = samples.gram_vectors(documents, "size", "double", 4, 15, labels)
    plan = vectors._jdf.queryExecution().executedPlan().toString()
    assert plan.count("MapInArrow") == 1
    assert {r["size"] for r in vectors.collect()} == {float(len((r.text or "").encode())) for r in documents.select("text").collect()}
    rows = spark.range(100).select(F.col("id").alias("doc_id"), F.lit("Some text.").alias("text"), F.lit("en").alias("lang"), F.lit("web").alias("source"))
    for frame in (mixing.planned(rows, [5, 2, 1]), language.first_of_each(rows, 5, 20, 4)):
        assert "ExistingRDD" not in frame._jdf.queryExecution().toString()
