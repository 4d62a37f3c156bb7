"""Periodic runs, token counts and Merkle manifests against brute force on small made-up rows."""

import hashlib
import os
import random

import pytest
from tokenizers import Tokenizer

from metqc.llm import merkle, periodic_runs, token_counts


def brute_force_runs(words):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(12, 2 * period) and end > start:
                found.setdefault((start, end + period), period)
            start = end + 1
    return sorted(((a, b - a, q) for (a, b), q in found.items()), key=lambda r: (r[0], r[2]))


def repetitive(rng):
    words = rng.choices("abcdefghij"[: rng.choice([1, 2, 3, 10])], k=rng.choice([1, 11, 12, 60, 300]))
    for _ in range(3):
        begin = rng.randrange(len(words))
        period = rng.randint(1, max(1, (len(words) - begin) // 2))
        for i in range(begin + period, rng.randint(begin, len(words))):
            words[i] = words[i - period]
    return words


def test_runs_match_brute_force(spark):
    rng = random.Random(3)
    texts = [repetitive(rng) for _ in range(150)] + [["x"] * 30_000, ["Café", "café"] * 8, []]
    rows = [(i, "\t ".join(words) + "\n", None) for i, words in enumerate(texts)] + [(None, None, "x"), (7, "a " * 12, "x"), (7, "a " * 12, "x")]
    # The last column clashes with one of the result.
    got = periodic_runs.collapse_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string")).collect()
    assert len(got) == len(rows)
    for row, (doc_id, text, _) in zip(got, rows):
        words = (text or "").split()
        runs = brute_force_runs(words) if len(words) < 1000 else [(0, len(words), 1)]
        later = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row.doc_id == doc_id and [tuple(r) for r in row.runs] == runs
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in later)


def test_digests_of_texts_without_runs(spark):
    none = hashlib.sha256(b"").hexdigest()
    got = periodic_runs.run_digests(spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")).collect()
    assert [tuple(r) for r in got] == [(i, 0, None, None, None, None, none, none) for i in (1, 2)]
    assert periodic_runs.run_digests(spark.createDataFrame([], "doc_id long, text string")).count() == 0


ODD_TEXTS = ["", None, "<|endoftext|> sun<|startoftext|>rain", "İstanbul ΑΣ. é ́b", "a b c \x85 d\x1c", "I'LL don't 12½", "\U0001f469‍\U0001f467 <|endoftext", " \n" * 9, "z" * 3000, "sun rain " * 20_000]


@pytest.mark.parametrize("common", [2, 1_000_000])
def test_token_counts_match_the_library(spark, common):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    rows = [(i % 12, t, i) for i, t in enumerate(ODD_TEXTS * 2)] + [(None, "sun", 0)]
    want = [(i, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t, _ in rows]
    got = token_counts.count_tokens(spark.createDataFrame(rows, "doc_id long, text string, word long"), path, common).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))


def test_token_counts_need_a_tokenizer_that_drops_white_space(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    with pytest.raises(ValueError):
        token_counts.count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert token_counts.count_tokens(docs).count() == 0


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree_levels(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest("".join(levels[-1][i : i + 2])) for i in range(0, len(levels[-1]), 2)])
    return levels


def test_manifest_matches_whole_trees(spark):
    # Sizes around powers of two and of the stored levels; equal rows and null groups and ids.
    sizes = {None: 1, "": 2, "a": 257, "b": 513, "é": 600}
    rows = [(None if k == 5 else k // 2 * 2, group, f"text {k // 2}", k) for group, n in sizes.items() for k in range(n)]
    leaves = spark.createDataFrame(random.Random(1).sample(rows, len(rows)), "id long, lang string, text string, proof long").withColumn("leaf", merkle.leaf_digest("id", "lang", "text"))
    got = merkle.extract_proofs(merkle.write_manifest(leaves, "lang", ["id"]))
    got = got.select("*", merkle.fold(got.leaf, got.proof).alias("folded"), merkle.fold(merkle.leaf_digest("text"), got.proof).alias("wrong"))

    def field(v):
        return "-" if v is None else f"{len(str(v).encode())}:{v}"

    groups = {}
    for i, group, text, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        groups.setdefault(group, []).append((i is not None, i or 0, digest(field(i) + field(group) + field(text))))
    trees = {g: tree_levels([leaf for *_, leaf in sorted(groups[g])]) for g in sizes}
    top = tree_levels([trees[g][-1][0] for g in sizes])
    found = got.collect()
    assert len(found) == len(rows)
    for r in found:
        assert r.subroot == trees[r.lang][-1][0] and r.root == r.folded == top[-1][0] != r.wrong
        assert len(r.proof) == len(trees[r.lang]) + len(top) - 2


def test_manifest_without_rows(spark):
    leaves = spark.createDataFrame([], "id long, lang string, leaf string")
    assert merkle.extract_proofs(merkle.write_manifest(leaves, "lang", ["id"])).count() == 0
