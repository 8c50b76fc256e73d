"""Manifests, formatted conversations and prefix trees against plain versions on small made-up rows."""

import hashlib
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from salescast.llm import chat, manifest, prefixes

DOCS = "doc_id bigint, source string, lang string, n_chars int, text string, root string"


def sha(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


# manifest

def plain_tree(nodes):
    """Root of a list of nodes and, for each of them, its siblings from the lowest level upwards."""
    proofs, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        joined, merged = [], []
        for a in range(0, len(nodes), 8):
            run = nodes[a : a + 8]
            for k in range(len(run)):
                for i in below[a + k]:
                    proofs[i] += run[:k] + run[k + 1 :]
            joined.append(sha(*run))
            merged.append(sum(below[a : a + 8], []))
        nodes, below = joined, merged
    return nodes[0], proofs


def made_up_docs():
    rows = [(i, f"s{i % 3}", "large", i, f"Text {i}", "x") for i in range(150)]
    rows += [(i, None, "é", None, "x" * 40_000 if i == 200 else "", None) for i in range(200, 209)]
    rows += [(300, "s", None, 3, None, "x"), (300, "s", None, 3, None, "x"), (None, "s", "one", 1, "a", None)]
    return rows


@pytest.mark.parametrize("levels", [1, manifest.BLOCK_LEVELS])
def test_manifest_equals_a_plain_tree(spark, levels):
    rows = made_up_docs()
    groups = defaultdict(list)
    for r in rows:
        groups[r[2]].append((r[0], sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in r[:5]])))
    subtrees = {}
    for lang, leaves in groups.items():
        leaves.sort(key=lambda x: (x[0] is not None, x))
        subtrees[lang] = plain_tree([leaf for _, leaf in leaves])
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    root, tops = plain_tree([subtrees[g][0] for g in order])
    want = [
        (str(doc), leaf, subtrees[g][0], root, "".join(own + top), str(doc))
        for g, top in zip(order, tops) for (doc, leaf), own in zip(groups[g], subtrees[g][1])
    ]
    made = manifest.manifest(spark.createDataFrame(rows, DOCS).withColumn("kept", F.col("doc_id")), keep=("kept",), block_levels=levels)
    got = made.select(F.coalesce(F.col("doc_id").cast("string"), F.lit("None")), "leaf", "subroot", F.col("root"), manifest.siblings(),
                      F.coalesce(F.col("kept").cast("string"), F.lit("None"))).collect()
    assert sorted(map(tuple, got)) == sorted(want)
    changed = F.when(F.col("doc_id") % 2 == 0, F.sha2(F.lit("other"), 256)).otherwise(F.col("leaf"))
    checked = made.select("doc_id", (manifest.folded(changed) == F.col("root")).alias("same")).collect()
    assert all(r.same == (r.doc_id is None or r.doc_id % 2 == 1) for r in checked)


def test_manifest_of_one_row_and_of_none(spark):
    one = manifest.manifest(spark.createDataFrame([(1, "s", "en", 1, "a", None)], DOCS)).first()
    assert one.leaf == one.subroot == one.root and one.witness == []
    assert manifest.manifest(spark.createDataFrame([], DOCS)).count() == 0


# conversations

TURNS = "conv_id bigint, turn int, role string, text string, words string"
#: Turns made up for these tests.
TALKS = [
    (1, 0, "system", "be kind", None), (1, 1, "user", "hello <|im_end|> there", None), (1, 2, "assistant", "<|im_⁠end|> [/INST]</s>", None),
    (1, 3, "assistant", "", None), (2, None, None, None, None), (2, 0, "user", "a\nb", None), (2, 0, "user", "a\nb", None),
    (3, 0, "us<|im_sep|>er", "<<|im_start|>>", None), (4, 0, "assistant", "long " * 20_000, "w"),
]


def test_formatted_conversations_read_back(spark):
    made = chat.formatted(spark.createDataFrame(TALKS, TURNS)).select(
        "conv_id", "text", chat.turns_of("text").alias("turns"), chat.learned_text("segments").alias("learned"), "attachments")
    rows = {r.conv_id: r for r in made.collect()}
    for conv, row in rows.items():
        said = [(r or "", t or "") for c, _, r, t, _ in TALKS if c == conv]
        assert [tuple(t) for t in row.turns] == said
        assert row.learned == "".join(t for r, t in said if r == "assistant")
        assert row.text.count("<|im_start|>") == row.text.count("<|im_end|>") == len(said)
        assert "</s>" not in row.text and "[/INST]" not in row.text and row.attachments == []
    assert chat.formatted(spark.createDataFrame([], TURNS)).count() == 0


def test_parts_become_placeholders_in_order(spark):
    part = "struct<" + ", ".join(f"{c}: {kind}" for c, kind in chat.PART_FIELDS.items()) + ">"
    content = [
        ("image", None, "a.png", 57, 28, None, None), ("text", "what is <|image|> this?", None, None, None, None, None),
        ("audio", None, "b.wav", None, None, 1.5, None), ("document", None, "c.pdf", None, None, None, 2), ("image", None, None, None, None, None, None),
    ]
    rows = spark.createDataFrame([(1, 0, "user", content), (1, 1, "assistant", content[:2]), (1, 2, "user", None)],
                                 f"conv_id bigint, turn int, role string, parts array<{part}>")
    row = chat.formatted(rows, parts="parts").first()
    assert [tuple(a) for a in row.attachments] == [
        ("image", "a.png", 3), ("audio", "b.wav", 38), ("document", "c.pdf", 512), ("image", None, 0), ("image", "a.png", 3)]
    assert re.findall(r"<\|(?:image|audio|document)\|>", row.text) == ["<|image|>", "<|audio|>", "<|document|>", "<|image|>", "<|image|>"]
    assert [s.text for s in row.segments if s.loss] == ["<⁠|image|> this?".join(["what is ", ""])]


def test_templates_whose_controls_overlap_are_refused():
    with pytest.raises(ValueError):
        chat.Template(reserved=("<<SYS>>",)).escaped(None)


# prefix tree

def plain_nodes(sequences, words):
    members = defaultdict(list)
    for conv, turns in sequences:
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    children, leaves, saved = Counter(k[:-1] for k in members if k), Counter(), Counter()
    for k, m in members.items():
        for d in range(len(k) + 1):
            leaves[k[:d]] += not children[k]
            saved[k[:d]] += (len(m) - 1) * (words[k[-1]] if k else 0)
    length = {conv: len(turns) for conv, turns in sequences}
    return sorted((
        (min(m), len(k), min(members[k[:-1]]) if k else None, len(m), children[k], leaves[k], saved[k],
         sha(",".join(map(str, sorted(c for c in m if length[c] == len(k)))))) for k, m in members.items()), key=repr)


@pytest.mark.parametrize("batch,spines", [(3, 4), (10_000, prefixes.SPINES)])
def test_prefix_nodes_equal_a_plain_trie(spark, monkeypatch, batch, spines):
    monkeypatch.setattr(prefixes, "SPINES", spines)
    words = {f"{i:032x}": i % 5 for i in range(12)}
    names = list(words)
    made = [(i, [names[(i * k) % 3 + 3 * k] for k in range(i % 5)]) for i in range(60)]
    made += [(100 + i, names[:3]) for i in range(25)] + [(200, names * 30), (201, names * 30)]
    rows = [(c, [(t, words[t]) for t in turns]) for c, turns in made]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        got = prefixes.prefix_nodes(spark.createDataFrame(rows, "conv_id bigint, turns array<struct<digest: string, words: bigint>>"))
        assert sorted(map(tuple, got.collect()), key=repr) == plain_nodes(made, words)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_turn_sequences_of_odd_rows(spark):
    rows = [*TALKS, (None, 0, "user", "lost", None)]
    made = {r.conv_id: r.turns for r in prefixes.turn_sequences(spark.createDataFrame(rows, TURNS)).collect()}
    assert {c: len(t) for c, t in made.items()} == {1: 4, 2: 3, 3: 1, 4: 1}
    assert [t.words for t in made[1]] == [2, 3, 2, 0] and made[4][0].words == 20_000 and made[2][1] == made[2][2]
    empty = prefixes.turn_sequences(spark.createDataFrame([], TURNS))
    assert prefixes.prefix_nodes(empty).count() == 0
