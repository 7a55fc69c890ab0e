"""Repeated lines, phrases and proofs against plain Python, on small rows that include odd ones."""

import hashlib
import random
import re
from collections import Counter, defaultdict
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from emporia.llm import lines
from emporia.llm.collocations import collocations
from emporia.llm.lines import remove_repeated_lines
from emporia.llm.merkle import folded, merkle_proofs, record_digest

# All but the first five columns clash with columns that operators add or use.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_lines long, part int, at long, row string, root string, words string, h long"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    notices = ["Subscribe to our letter today", "  subscribe TO our letter today\t", "All rights reserved.", "short", "ÉCOLE fermée ce jour", "école fermée ce jour"]
    texts = []
    for i in range(120):
        own = [" ".join(rng.choice("ab cd ef, gh ij kl. mn op".split()) for _ in range(rng.randrange(1, 9))) for _ in range(rng.randrange(4))]
        texts.append("\n".join(rng.sample(own + rng.sample(notices, 2), len(own) + 2)))
    texts += [None, "", "\n", "\n\n", "All rights reserved.", texts[0], texts[0], "\x0bAll rights reserved.\r\nx", " ".join(["of the"] * 20_000)]
    texts += ["\n".join(f"line number {i % 700}" for i in range(3000)), "line number 5\n" * 3]
    found = [(i, t, [None, "en", "de"][i % 3], [None, "", "a", "é", "b"][min(i % 9, 4)], i, 7, 7, 7, "r", "x", "w", 1) for i, t in enumerate(texts)]
    return [*found, found[3], found[3], (None, "All rights reserved.\nline number 5", "en", "a", *[None] * 8)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def key(line):
    return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\f\r"))


@pytest.mark.parametrize("places", [1, 10_000])
@pytest.mark.parametrize("documents", [2, 5])
def test_repeated_lines_match_a_scan(docs, rows, documents, places, monkeypatch):
    monkeypatch.setattr(lines, "PLACES", places)  # few places: nearly all lines are joined; many: all are looked up
    last = float("inf")  # rows without an id are the last document
    holders = defaultdict(set)
    for i, t, *_ in rows:
        for line in (t or "").split("\n"):
            holders[key(line)].add(last if i is None else i)
    expected = []
    for i, t, *_ in rows:
        split = (t or "").split("\n")
        home = last if i is None else i
        kept = [x for x in split if len(key(x)) < 10 or len(holders[key(x)]) < documents or min(holders[key(x)]) == home]
        expected.append((i, None if t is None else "\n".join(kept), len(split), len(split) - len(kept)))
    got = remove_repeated_lines(docs, documents=documents)
    assert set(docs.columns) | {"n_dropped"} == set(got.columns)
    assert sorted(map(tuple, got.select("doc_id", "text", "n_lines", "n_dropped").collect()), key=str) == sorted(expected, key=str)


def test_repeated_lines_use_no_python(docs):
    plan = remove_repeated_lines(docs)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Pandas" not in plan


def phrases_by_hand(rows, longest, least, most):
    found = defaultdict(Counter)
    for _, text, lang, *_ in rows:
        for piece in re.split(rb"[.,;:!?\x0a-\x0d]", (text or "").encode().lower()):
            words = [w for w in re.split(rb"[ \t]+", piece) if w]
            for size in range(1, longest + 1):
                found[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    result = []
    for lang, f in found.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        held = {
            p[i : i + size]
            for p, a in often.items()
            for size in range(2, len(p))
            for i in range(len(p) - size + 1)
            if 2 * a >= often[p[i : i + size]]
        }
        scored = []
        for p, a in often.items():
            if p not in held:
                score, k = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, b" ".join(p), f[p[:k]], f[p[k:]]))
        total = sum(a for p, a in f.items() if len(p) == 1)
        result += [(lang, i + 1, p.decode(), -a, left, right, total, -s) for i, (s, a, p, left, right) in enumerate(sorted(scored)[:most])]
    return sorted(result)


@pytest.mark.parametrize("longest, least, most", [(3, 10, 2000), (4, 3, 5), (2, 1, 40)])
def test_phrases_match_counts_by_hand(docs, rows, longest, least, most):
    got = collocations(docs, longest=longest, least=least, most=most)
    assert sorted(map(tuple, got.collect())) == phrases_by_hand(rows, longest, least, most)


def test_phrase_scores_are_exact_beyond_64_bits(spark):
    """A pair in every line of a text: the product of its counts by a million needs more than 64 bits."""
    n = 5_000_000
    text = spark.range(8).select(F.repeat(F.lit("aa bb\n"), n // 8).alias("text"), F.lit("en").alias("lang"))
    assert [tuple(r) for r in collocations(text).collect()] == [("en", 1, "aa bb", n, n, n, 2 * n, 1_000_000)]


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][i : i + 3]) for i in range(0, len(levels[-1]), 3)])
    return levels


@pytest.mark.parametrize("height", [1, 2, 7])
def test_proofs_match_whole_trees(docs, rows, height):
    leaves = docs.withColumn("leaf", record_digest("doc_id", "lang", "text"))
    got = merkle_proofs(leaves, height).withColumn("again", folded("leaf")).withColumn("other", folded(F.sha2("leaf", 256)))

    def leaf(r):
        return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (r[0], r[2], r[1])])

    def order(r):
        return r[3] is not None, (r[3] or "").encode(), r[0] is not None, r[0] or 0, leaf(r)

    groups = [[leaf(r) for r in g] for _, g in groupby(sorted(rows, key=order), key=lambda r: r[3])]
    roots = [tree(g)[-1][0] for g in groups]
    expected = sorted((x, top) for g, top in zip(groups, roots) for x in g)
    found = got.collect()
    assert sorted((r.leaf, r.subroot) for r in found) == expected
    assert {r.root for r in found} == {r.again for r in found} == {tree(roots)[-1][0]}
    assert all(r.other != r.root for r in found)
    assert {r["row"] for r in found} == {"r", None}


def test_one_record_is_its_own_root(docs):
    row = merkle_proofs(docs.where("doc_id = 1").withColumn("leaf", record_digest("text"))).first()
    assert (row.root, row.subroot, row.before, row.after) == (row.leaf, row.leaf, [], [])


def test_empty_tables(none):
    assert remove_repeated_lines(none).collect() == []
    assert collocations(none).collect() == []
    assert merkle_proofs(none.withColumn("leaf", record_digest("text"))).collect() == []
