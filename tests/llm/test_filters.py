"""Decontamination, near duplicates, repeated lines and language against brute force on small made-up rows."""

import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from salescast.llm import decontaminate, langid, line_runs, simhash

WORDS = [f"w{i}" for i in range(400)]


def sentence(start, n):
    return " ".join(WORDS[start : start + n])


def table(spark, rows, schema="doc_id bigint, text string"):
    return spark.createDataFrame(rows, schema)


ODD = [(100, None), (101, ""), (102, " \n\t "), (103, "é"), (104, "x" * 50_000), (105, None)]


# decontamination

def brute_contamination(text, items, window=13):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hit, found = set(), set()
    for item, body in items:
        own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), body or ""))
        for i in range(max(1, len(own) - window + 1) if own else 0):
            part = own[i : i + window]
            for j in range(len(words) - len(part) + 1):
                if words[j : j + len(part)] == part:
                    hit |= set(range(j, j + len(part)))
                    found.add(str(item))
    return len(words), len(hit), sorted(found)


def test_contamination_matches_brute_force(spark):
    items = [(1, sentence(0, 20)), (2, sentence(8, 13).upper()), (10, "Été, w50"), (3, None), (4, " !? "), (2, sentence(8, 13).upper())]
    docs = [(1, sentence(300, 5) + ". " + sentence(2, 30)), (2, "ab w50 ÉTÉ été W50 w50"), (3, sentence(0, 12)), (4, sentence(8, 13) * 2), *ODD]
    found = decontaminate.with_matches(table(spark, docs), table(spark, items, "item_id bigint, text string"), "m")
    got = {r.doc_id: r.m for r in found.collect()}
    for doc_id, text in docs:
        m = got[doc_id]
        assert (m.n_words, m.n_hit, m["items"]) == brute_contamination(text, items)
        for s in m.spans:
            assert text[s.start : s.end].lower().split()[0] in {w.lower() for w in text.lower().split()}
    assert docs[0][1][got[1].spans[0].start : got[1].spans[0].end] == sentence(2, 19)


def test_matches_in_random_words_equal_brute_force():
    rng = np.random.default_rng(8)
    for window in (1, 2, 5, 13):
        text = lambda n: " ".join(rng.choice(["a", "b", "c"], n)) if n else None
        items = [(str(i), text(rng.integers(0, 3 * window))) for i in range(6)]
        matcher = decontaminate.Matcher([(i, t and t.encode()) for i, t in items], window)
        for body in [text(n) for n in (0, 1, window, 60, 200)] + [items[0][1], f"x {items[1][1]} y {items[2][1]}"]:
            got = matcher.scan(body and body.encode())
            assert (got["n_words"], got["n_hit"], got["items"]) == brute_contamination(body, items, window)


def test_benchmarks_that_do_not_fit_are_refused(spark):
    docs = table(spark, [(1, "a")])
    with pytest.raises(ValueError, match="11 characters"):
        decontaminate.with_matches(docs, table(spark, [(1, "hello"), (2, "worlds")], "item_id bigint, text string"), "m", most_chars=10)


def test_contaminated_documents_go_and_columns_stay(spark):
    docs = table(spark, [(1, sentence(0, 20), "a"), (2, sentence(100, 400), "b"), (3, None, None)], "doc_id bigint, text string, matches string")
    kept = decontaminate.without_contaminated(docs, table(spark, [(1, sentence(0, 20))], "item_id bigint, text string"))
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {2, 3}
    assert decontaminate.contamination(docs.limit(0), docs.selectExpr("doc_id item_id", "text").limit(0)).count() == 0


# near duplicates

def brute_components(prints, bits=3):
    root = {d: d for d, _ in prints}
    changed = True
    while changed:
        changed = False
        for a, x in prints:
            for b, y in prints:
                if bin((x ^ y) & (2**64 - 1)).count("1") <= bits and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    return root


def test_fingerprint_by_definition():
    text = "The quick  brown\tFOX é jumps the quick brown fox"
    words = re.findall(r"[^\x20\x09-\x0D]+", "the quick  brown\tfox é jumps the quick brown fox")
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in range(len(words) - 2)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text.encode()) & (2**64 - 1) == want
    assert simhash.fingerprint(b"One two") & (2**64 - 1) == xxhash.xxh64_intdigest(b"one two", 42)
    assert simhash.fingerprint(None) == simhash.fingerprint(b" \n") == 0


@pytest.mark.parametrize("chunk", [4096, 8])
def test_components_match_all_pairs(spark, chunk):
    rng = np.random.default_rng(1)
    centres = rng.integers(0, 2**63, 12).tolist()
    near = lambda c, n: c ^ sum(1 << int(b) for b in rng.choice(63, n, replace=False))
    prints = sorted({near(centres[i % 12], int(rng.integers(0, 5))) for i in range(300)})
    rows = spark.createDataFrame([(p,) for p in prints], "bits bigint")
    found = {r.node: r.root for r in simhash.components(simhash.links(rows, chunk=chunk)).collect()}
    want = brute_components([(p, p) for p in prints])
    assert {p: found.get(p, p) for p in prints} == want


def test_grid_never_misses_a_close_pair():
    rng = np.random.default_rng(2)
    for _ in range(300):
        a = int(rng.integers(0, 2**63))
        b = a ^ sum(1 << int(x) for x in rng.choice(63, 3, replace=False))
        codes = [int(simhash._counts_code(np.array([x], np.uint64))[0]) for x in (a, b)]
        assert bin(codes[0] ^ codes[1]).count("1") <= 3
        assert any(codes[0] & m & (2**64 - 1) == codes[1] & m & (2**64 - 1) for m in simhash.grid_masks())


def test_one_document_of_each_group_stays(spark):
    docs = table(spark, [(5, sentence(0, 60)), (3, sentence(0, 60)), (9, sentence(100, 60)), (None, sentence(0, 60)), *ODD])
    groups = {r.doc_id: r.component_id for r in simhash.near_duplicates(docs).collect()}
    assert groups[5] == groups[3] == 3 and groups[9] == 9
    assert groups[100] == groups[101] == groups[102] == groups[105] == 100
    kept = sorted((r.doc_id for r in simhash.first_of_each_group(docs).collect()), key=str)
    assert kept == [100, 103, 104, 3, 9, None]
    assert simhash.near_duplicate_groups(docs.limit(0)).count() == 0


# repeated lines

def brute_lines(docs, least=50):
    first, windows = {}, []
    for doc_id, text in sorted(docs):
        lines = [(i, x.strip()) for i, x in enumerate((text or "").split("\n")) if x.strip()]
        for a in range(len(lines)):
            for b in range(a, len(lines)):
                if sum(len(x.split()) for _, x in lines[a : b + 1]) >= least:  # every run, so the longest ones too
                    key = tuple(x for _, x in lines[a : b + 1])
                    windows.append((key, doc_id, lines[a][0], lines[b][0]))
                    first.setdefault(key, (doc_id, lines[a][0], lines[b][0]))
    gone = {d: set() for d, _ in docs}
    for key, doc_id, a, b in windows:
        f = first[key]
        if f != (doc_id, a, b):
            gone[doc_id] |= set(range(max(a, f[2] + 1) if f[0] == doc_id else a, b + 1))
    return {d: t if t is None else "\n".join(x for i, x in enumerate(t.split("\n")) if i not in gone[d]) for d, t in docs}


def test_repeated_runs_match_brute_force(spark):
    rng = np.random.default_rng(3)
    lines = [sentence(int(rng.integers(0, 200)), int(n)) for n in rng.integers(1, 60, 25)] + ["", "w1", "w1"]
    docs = [(i, "\n".join(lines[j] for j in rng.integers(0, len(lines), rng.integers(1, 4)).tolist() + list(range(i % 9, i % 9 + 8)))) for i in range(40)]
    docs += [(50, "\n".join(["a b", "c"] * 80)), (51, "\n".join(["a b", "c"] * 80)), *ODD]
    got = {r.doc_id: r.text for r in line_runs.deduplicated(table(spark, docs)).collect()}
    assert got == brute_lines(docs)


def test_repeated_runs_go_to_their_last_line(spark):
    run = "\n".join([sentence(0, 60), sentence(60, 15), "", sentence(80, 60), "", sentence(150, 3), sentence(160, 3)])
    docs = [(1, run + "\nw1"), (2, "w2\n" + run + "\nw3"), (3, sentence(60, 15))]
    got = {r.doc_id: r.text for r in line_runs.deduplicated(table(spark, docs)).collect()}
    assert got == {1: docs[0][1], 2: "w2\nw3", 3: docs[2][1]} == brute_lines(docs)


def test_emptied_documents_go_and_lengths_follow(spark):
    docs = table(spark, [(1, sentence(0, 60), 0, "x"), (2, sentence(0, 60), 0, "x"), (3, "w9\n" + sentence(0, 60), 0, "x"), (4, "", 0, "x"), (5, None, 0, None)],
                 "doc_id bigint, text string, n_chars bigint, sign string")
    kept = line_runs.without_repeated_runs(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id: (r.text, r.n_chars) for r in kept.collect()} == {1: (sentence(0, 60), len(sentence(0, 60))), 3: ("w9", 2), 4: ("", 0), 5: (None, None)}


# languages

def test_languages_on_held_out_rows_and_odd_texts(spark, sf001):
    docs = spark.read.parquet(sf001 + "/documents.parquet")
    found = langid.languages(docs).join(docs, "doc_id").filter("held_out")
    assert found.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    model = langid.fit(spark.createDataFrame([("a", "aba bab abba"), ("b", "xyz zyx xyzzy"), (None, "q"), ("a", None)], "lang string, text string"))
    names, scores = model.predict([None, "", "123 !", "abba", "Xyz", "ab" * 30_000])
    assert names == ["und", "und", "und", "a", "b", "a"] and scores[:3].tolist() == [0, 0, 0] and (scores <= 1).all()


def test_profile_is_the_sum_of_bound_letters():
    letters = {c: langid._letter_vector(ord(c), 64).astype(int) for c in " ab"}
    grams = [" ab", "aba", "ba "]
    want = sum(np.roll(letters[g[0]], 2) * np.roll(letters[g[1]], 1) * letters[g[2]] for g in grams)
    assert (langid.profiles(["--AbA!"], 64)[0] == want).all()


def test_texts_without_letters_go(spark):
    docs = spark.createDataFrame([(i, t, l, "g") for i, (t, l) in enumerate([("aba bab", "a"), ("xyz zyx", "b"), ("12", "a"), (None, None), ("bab", None)] * 4)],
                                 "doc_id bigint, text string, lang string, guess string")
    kept = langid.in_known_language(docs)
    assert kept.columns == docs.columns and kept.filter("text is null or text = '12'").count() == 0 and kept.count() == 12
    assert langid.in_known_language(docs.limit(0)).count() == 0
