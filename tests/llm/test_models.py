"""Pieces, page text, fingerprints, licences, quality and toxicity: exact references and held-out accuracy."""

import hashlib
import os
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from salescast.llm import digest, html_text, licences, pieces, quality, toxicity

TEXTS = [
    "", None, " ", "  two  spaces \n and\ta tab ", "Ünïcode: ﬁ ① 日本語のテキスト。", "<0x0A> <s> </s>", "a" * 3000, "nul\0 here",
    "if (x[i] != y) { return x->z; }", "http://example.com/a?b=c&d=1,234.50", "🎉 party 🎉", "don't; can't... \"quoted\"\r\n",
]


@pytest.fixture(scope="module")
def codec():
    return pieces.Codec(pieces.Vocabulary.load())


def test_pieces_equal_the_reference_encoder_and_decode_back(codec, spark, sf0001):
    sentencepiece = pytest.importorskip("sentencepiece")
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE))
    texts = TEXTS + [r.text for r in spark.read.parquet(sf0001 + "/documents.parquet").select("text").collect()]
    coded = codec.encode(texts)
    assert [c.tolist() for c in coded] == [model.encode(t) if t else [] for t in texts]
    assert [codec.decode(c) for c in coded] == [t or "" for t in texts]


def test_large_batches_are_encoded_in_groups(codec, monkeypatch):
    """The memory of a worker must not grow with the batches that Spark hands over."""
    texts, sizes, encode = [f"line {i} of many" if i % 7 else None for i in range(2500)], [], codec.encode
    monkeypatch.setattr(codec, "encode", lambda group: (sizes.append(len(group)), encode(group))[1])
    rows = pieces.coded_batch(codec, pa.array(texts)).to_pylist()
    assert max(sizes) <= 1000 and sum(sizes) == 2500
    assert [r["tokens"] for r in rows] == [ids.tolist() for ids in encode(texts)] and all(r["round_trip"] for r in rows)
    assert pieces.coded_batch(codec, pa.array([], pa.string())).to_pylist() == []


def test_token_table(spark):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "doc_id bigint, text string")
    rows = {r.doc_id: r for r in pieces.tokenized(docs).collect()}
    assert len(rows) == len(TEXTS) and all(r.round_trip and r.n_tokens == len(r.tokens) for r in rows.values())
    assert rows[1].tokens == [] and pieces.tokenized(docs.limit(0)).count() == 0


# A made-up page with everything that surrounds an article.
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a="<p>no</p>";</script></head><body class="has-sidebar">
<header><h1>Site</h1></header><nav><ul><li><a href="/">Home</a><li><a href="/x">More</a></ul></nav><div class="cookie-notice">We use cookies, sorry.</div>
<div id="content"><h2>A &lt;title&gt;</h2><p>First&nbsp;paragraph, with <b>bold</b>
 text.<p>Second<br>one.<ul><li>item</ul><form><p>Sign up, now.</p><input></form></div>
<aside><p>Related things, and others.</p></aside><!-- <p>no</p> --><div class="ad">Buy, buy, buy!</div>
<section id="comments"><p>Great post, thank you very much, really.</p></section><footer>&copy; 2020</footer></body></html>"""


def test_main_text_of_a_page():
    assert html_text.main_text(PAGE) == "A <title>\nFirst paragraph, with bold text.\nSecond one.\nitem"
    assert html_text.main_text("<article><p>Hi.</article><div class=ad>Much, much longer text, with commas, and more.</div>") == "Hi."
    assert html_text.main_text(None) == html_text.main_text("") == html_text.main_text("<nav>x</nav><p>") == ""
    assert html_text.main_text("plain & simple < text") == "plain & simple < text"
    assert html_text.main_text("<p>" * 3000 + "deep") == "deep"


def test_short_blocks_of_the_content_region_stay():
    # a made-up page without article markup
    long = "A long paragraph, with many words, and some more of them; it goes on and on. " * 8
    page = f"""<body><div><p>Short intro.</div><div><h2>Sizes</h2><p>{long}<p>{long}<ul><li>small<li>large</ul>
<table><tr><td>1<td>2<tr><td>3<td>4</table></div></body>"""
    assert html_text.main_text(page).split("\n") == ["Short intro.", "Sizes", long.strip(), long.strip(), "small", "large", "1", "2", "3", "4"]


def test_words_in_names_cost_no_article_text():
    long = "A long paragraph, with many words, and some more of them. " * 8
    lost = f"<article><p>{long}</p><section id='related-work'><p>One.</section><p class=market-share>Two.<h2 id=search>Three</h2><p title=it's>Don't.</article>"
    assert html_text.main_text(lost).split("\n") == [long.strip(), "One.", "Two.", "Three", "Don't."]
    page = f"""<div class='site-header'>My site</div><div><p>{long}<p>{long}</div><div class=notice>We use cookies.</div>
<div class="related">More here.</div><div id="siteFooter">The end</div><div class="reader-comments"><p>{long}</div>"""
    assert html_text.main_text(page).split("\n") == [long.strip()] * 2
    assert html_text.main_text(f"<div class=notice><p>{long}</div><div><p>Short.</div>").startswith("A long")


def test_reading_time_grows_with_the_page():
    begun = time.process_time()
    for page in ("<a " * 300_000, "<div>x" * 150_000, "<x>" * 80_000 + "<p>a</p>" * 80_000, "<b>" * 90_000 + "</i></section>" * 90_000, "<a ='" * 200_000):
        html_text.main_text(page)
    assert time.process_time() - begun < 60


def test_path_weights_equal_a_plain_recomputation():
    page = html_text.read("<body><h1>Top</h1><div><p>One, two. <a>three</a></p><p>Four; five!</p><ul><li><a>Six</a><li><a>Seven</a></ul></div><p>Eight.</body>")
    by_path = {}
    for block in page.blocks:
        tags, at = [], block.element
        while at > 0:
            tags.insert(0, page.elements[at].tag)
            at = page.elements[at].parent
        by_path.setdefault(" ".join(tags), []).append(block)
    assert list(by_path) == ["body h1", "body div p", "body div ul li", "body p"]
    plain = []
    for blocks in by_path.values():
        chars, points = sum(len(b.text) for b in blocks), sum(c in ".,;!" for b in blocks for c in b.text)
        plain.append(chars / len(blocks) * (1 + points / len(blocks)) * (1 - sum(b.linked for b in blocks) / chars))
    near = [plain[1], (plain[0] + plain[2]) / 2, (plain[1] + plain[3]) / 2, plain[2]]
    smooth, mean, links = html_text.path_weights(page, page.blocks)
    assert list(smooth.values()) == pytest.approx([0.8 * a + 0.2 * b for a, b in zip(plain, near)])
    chars = [sum(len(b.text) for b in blocks) for blocks in by_path.values()]
    assert mean == pytest.approx(np.average(list(smooth.values()), weights=chars)) and len(links) == 1


def test_pages_keep_every_row(spark):
    pages = spark.createDataFrame([(1, "u", PAGE), (2, None, None), (2, None, None)], "page_id bigint, url string, html string")
    assert sorted((r.page_id, r.n_chars) for r in html_text.page_texts(pages).collect()) == [(1, 59), (2, 0), (2, 0)]


def test_window_entropies_are_exact():
    data = np.random.default_rng(5).choice(np.frombuffer(b"abcdefgh  \n", np.uint8), 3000).tobytes() + b"a" * 200
    levels = digest.window_levels(data)
    for i in range(0, len(levels), 37):
        share = np.bincount(np.frombuffer(data[i : i + digest.WINDOW], np.uint8)) / digest.WINDOW
        share = share[share > 0]
        assert abs(int(levels[i]) + 0.5 + (share * np.log2(share)).sum() / np.log2(digest.WINDOW) * 256) < 1.01


def test_fingerprints_follow_edits_and_neighbours(spark):
    rng = np.random.default_rng(6)
    text = lambda n: " ".join("".join(map(chr, rng.integers(97, 123, rng.integers(2, 9)))) for _ in range(n))
    docs = [(1, text(600)), (2, text(500)), (4, text(40)), (7, ""), (8, None), (9, text(300)), (3, text(20) * 30)]
    docs.append((6, docs[0][1]))
    got = {r.doc_id: r for r in digest.fingerprints(spark.createDataFrame(docs, "doc_id bigint, text string").repartition(5)).collect()}
    order = sorted(docs, reverse=True)
    for i, (doc_id, body) in enumerate(order):
        body, after = body or "", order[(i + 1) % len(order)][1] or ""
        third = len(body) // 3
        edited = body[: len(body) - third] + after[:third]
        assert got[doc_id].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest() and got[doc_id].n_chars == len(body)
        if len(body) > 1000 and doc_id == 9:  # an empty text follows, so the edited text is a part of this one
            assert got[doc_id].near_edited > 0.95
        elif len(body) > 1000 and doc_id != 3:
            assert 0.4 < got[doc_id].near_edited < 0.95 and got[doc_id].near_next < 0.1
    assert got[1].fingerprint == got[6].fingerprint != got[2].fingerprint
    assert got[8].near_next == 1.0 and got[8].fingerprint == ""


def test_likeness_hardly_depends_on_length():
    rng = np.random.default_rng(8)
    some = lambda n: bytes(rng.choice(np.frombuffer(b"etaoin shrdlu cmfwyp", np.uint8), n))
    ranks, near, far = np.arange(digest.LEVELS), [], []
    for n in range(95, 3000, 35):
        text, other = some(n), some(n)
        own, edited, unlike = (digest.fingerprint(t, ranks) for t in (text, text[: n - n // 3] + other[: n // 3], other))
        near.append(digest.overlap(own, edited))
        far.append(digest.overlap(own, unlike))
    assert min(near) > 0.35 and max(near[10:]) < 0.85 and np.abs(np.diff(near[10:])).max() < 0.25 and max(far) < 0.1


def test_texts_that_repeat_a_short_pattern_differ():
    ranks = np.arange(digest.LEVELS)
    a, b, c, none, tiny = (digest.fingerprint(t, ranks) for t in (b"x" * 600, b"0.00, " * 200, b".00, 0" * 150, b"", b"ab"))
    assert digest.overlap(a, b) == digest.overlap(a, none) == digest.overlap(a, tiny) == 0 and digest.overlap(tiny, tiny) == 1


def test_every_text_of_a_window_has_features():
    ranks = np.arange(digest.LEVELS)
    data = np.random.default_rng(2).bytes(3 * digest.STEP_BYTES)
    assert all(len(digest.features(data[:n], ranks)) for n in range(digest.WINDOW, 100))
    # reading in steps makes no difference
    whole, step = digest.features(data, ranks), digest.STEP_BYTES
    try:
        digest.STEP_BYTES = 1000
        assert np.array_equal(digest.features(data, ranks), whole)
    finally:
        digest.STEP_BYTES = step


def test_licences_are_found(spark):
    rows = [(1, "Some text here.\nReleased under the MIT License."), (2, "The license of the driver was renewed."), (3, None), (4, ""),
            (5, "Code: licensed under the Apache License, Version 2.0\nText: licensed under CC BY-SA 4.0."), (6, "the public, the general, the free")]
    got = {r.doc_id: r.families for r in licences.document_licences(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert got == {1: ["MIT"], 2: [], 3: [], 4: [], 5: ["Apache", "CC-BY-SA"], 6: []}


#: Notices as people write them; none is among those that the classifier learns from.
WRITTEN = {
    "MIT": ["The MIT License (MIT)", "This project is MIT licensed", "Code is made available under the MIT licence."],
    "Apache": ["Apache License 2.0", "Text of the page: distributed under the Apache license", "Licence: Apache 2"],
    "BSD": ["licensed under the BSD 2-Clause License", "BSD-3-Clause License", "All rights reserved. Licensed under the BSD license."],
    "GPL": ["License: GPLv3", "GNU GPL version 3 license", "SPDX-License-Identifier: GPL-3.0-or-later", "This file is under the GNU General Public License."],
    "LGPL": ["License: LGPL-2.1", "available under the LGPLv3"], "AGPL": ["Licensed under AGPL-3.0"], "MPL": ["SPDX-License-Identifier: MPL-2.0"],
    "CC-BY-NC-SA": ["Text is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 3.0 license"],
    "CC-BY-SA": ["Content available under CC-BY-SA 3.0"], "CC-BY": ["This image is licensed under CC BY 2.0"], "CC-BY-NC": ["Photos are under CC BY-NC 2.0"],
}
OTHER = [
    "Er kam mit der Lizenz", "He studied under MIT professors in Boston", "The Apache people lived under the open sky.",
    "A fishing license is needed here", "The museum is open to the public; a license costs ten dollars", "She works with the license office.",
]


def test_short_notices_are_found_by_name(spark):
    rows = [(family, t) for family, texts in WRITTEN.items() for t in texts] + [(None, t) for t in OTHER]
    docs = spark.createDataFrame([(i, t) for i, (_, t) in enumerate(rows)], "doc_id bigint, text string")
    got = {r.doc_id: r.families for r in licences.document_licences(docs).collect()}
    found = [family in got[i] for i, (family, _) in enumerate(rows) if family]
    assert sum(found) >= 0.9 * len(found)
    assert [t for i, (family, t) in enumerate(rows) if not family and got[i]] == []


def test_wrapped_licences_are_found(spark):
    mit = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights"""
    bsd = """ * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:"""
    gpl = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or"""
    rows = [(1, "Some text.\n\n" + mit), (2, bsd), (3, gpl + "\n\nx = 1"), (4, "Some text\nhere, and\nmore of it.")]
    got = {r.doc_id: r for r in licences.document_licences(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert {d: r.families for d, r in got.items()} == {1: ["MIT"], 2: ["BSD"], 3: ["GPL"], 4: []}
    assert [(n.line, n.text) for n in got[1].notices] == [(2, "\n".join(mit.split("\n")[:2]))]


def test_ordinary_text_of_every_document_trains_the_licence_classifier(spark, monkeypatch):
    rows = [(i, f"Room {i} has software of its own.\nNothing else.") for i in range(1500)] + [(1500, "Released under the MIT License.")]
    fitted = []
    fit = licences.LogisticRegression.fit
    monkeypatch.setattr(licences.LogisticRegression, "fit", lambda self, data: fitted.append(data) or fit(self, data))
    model = licences.LicenceClassifier(spark.createDataFrame(rows, "doc_id bigint, text string"))
    unknown = model.families.index(licences.UNKNOWN)
    assert fitted[0].filter(F.col("label") == unknown).count() == 1500 + len(licences.LOOKALIKES)


def agreement(scored, labels, label):
    known = scored.join(labels, "doc_id").filter("held_out")
    return known.select(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0]


def test_quality_on_held_out_rows(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    scored = quality.quality_scores(docs, labels)
    assert agreement(scored, labels, "quality") > 0.95 and scored.filter("score not between 0 and 1").count() == 0
    # without labels, and for odd texts, scores stay defined
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "x" * 100_000), (3, "x")], "doc_id bigint, text string")
    assert quality.quality_scores(odd, labels.limit(0)).filter("score between 0 and 1").count() == 4


def test_toxicity_on_held_out_rows(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    assert agreement(toxicity.toxicity_scores(docs, labels), labels, "toxic") > 0.93
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "x y")], "doc_id bigint, text string")
    assert toxicity.toxicity_scores(odd, labels.limit(0)).filter("score between 0 and 1").count() == 3


def test_rare_toxic_terms_count(spark):
    # made-up examples: one toxic word is common, 20 are rare, and each text has words of its own
    rows = [(f"{'vile' if i % 2 else f'slur{i // 2 % 20}'} own{i} more{i} last{i}", 1) for i in range(1200)] + [(f"fine{i} kind{i} day{i}", 0) for i in range(1200)]
    found = toxicity.telling_terms(spark.createDataFrame(rows, "text string, toxic int"))
    assert {"vile", *(f"slur{i}" for i in range(20))} <= set(found)


def test_neighbours_equal_a_full_scan():
    rng = np.random.default_rng(7)
    some = lambda: [(int(t), int(rng.integers(1, 4))) for t in np.unique(rng.integers(0, 30, rng.integers(0, 6)))]
    index = toxicity.ExampleIndex([(i, int(rng.integers(0, 2)), 1.0, some()) for i in range(700)], rng.uniform(1, 6, 30))
    for _ in range(60):
        counts = some()
        if counts:
            terms, weights = index.vector(counts)
            every = weights @ index.postings[terms]
            order = [p for p in np.lexsort((np.arange(len(every)), -every.round(9)))[: toxicity.NEIGHBOURS] if every[p] > 1e-9]
            assert index.nearest(counts)[0].tolist() == order
