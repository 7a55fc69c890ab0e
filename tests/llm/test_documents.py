"""Document operators against brute force, on small rows that include odd ones."""

import hashlib
import os
import random

import numpy as np
import pytest
import xxhash

from emporia.llm.common import labelled_texts
from emporia.llm.mixing import mix_sources, poisson_count
from emporia.llm.packing import pack_documents, plan
from emporia.llm.quality import quality_scores
from emporia.llm.repeats import removal_digest, remove_repeats
from emporia.llm.simhash import keep_one_per_group, simhash_groups, trie_pairs
from emporia.llm.toxicity import toxicity_scores
from pyspark.sql import functions as F

# "fingerprint", "copy" and "score" clash with columns that operators add.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, fingerprint string, copy int, score double"


def words(rng, n, vocabulary=400):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    shared = words(rng, 30)
    texts = [words(rng, rng.choice([5, 40, 90])) for _ in range(40)]
    texts += [f"{words(rng, 20)} {shared}\n{words(rng, 20)}" for _ in range(8)]
    texts += [texts[0]] * 5 + [texts[1] + " tail", texts[1].upper(), "", None, "one", "a b", "  \t\n", "é ü ñ " * 9, words(rng, 30_000)]
    found = [(i, t, None, f"s{i % 3}" if i % 7 else None, None, "x", 9, 9.0) for i, t in enumerate(texts)]
    return [*found, found[3], (None, texts[2], "en", "s1", 1, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def fingerprint(text):
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return 0
    shingles = [b" ".join(tokens[i : i + 3]) for i in range(max(1, len(tokens) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_match_all_pairs(docs, rows):
    marks = {i: fingerprint(t) for i, t, *_ in rows if i is not None}
    group = {i: i for i in marks}
    for _ in marks:
        for i, a in marks.items():
            group[i] = min(group[j] for j, b in marks.items() if bin(a ^ b).count("1") <= 3)
    got = simhash_groups(docs).collect()
    assert len(got) == len(rows)
    for r in got:
        if r.doc_id is None:
            assert r.component_id is None
        else:
            assert (r.fingerprint, r.component_id) == (f"{marks[r.doc_id]:016x}", group[r.doc_id])
    kept = keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {None, *(i for i in group if group[i] == i)}


def test_trie_pairs_find_every_near_pair():
    rng = np.random.default_rng(3)
    centre = rng.integers(0, 1 << 63, 6, dtype=np.uint64)
    bits = np.unique(np.concatenate([centre, *(centre ^ np.uint64(1 << int(a) | 1 << int(b)) for a, b in rng.integers(0, 60, (40, 2)))]))
    pairs = {(i, j) for a, b in trie_pairs(bits, np.array([0]), 0, 3) for i, j in zip(np.minimum(a, b).tolist(), np.maximum(a, b).tolist())}
    assert pairs == {(i, j) for i in range(len(bits)) for j in range(i + 1, len(bits)) if int(np.bitwise_count(bits[i] ^ bits[j])) <= 3}


def test_repeats_match_a_scan_in_order(docs, rows):
    first, want = {}, {}
    for i, text in sorted({(i, t or "") for i, t, *_ in rows if i is not None}):
        tokens = text.encode().split()
        cut = set()
        for k in range(len(tokens) - 12):
            if first.setdefault(tuple(tokens[k : k + 13]), i) < i:
                cut.update(range(k, k + 13))
        kept = b" ".join(t for k, t in enumerate(tokens) if k not in cut)
        want[i] = (len(tokens), len(cut), hashlib.sha256(kept).hexdigest())
    got = removal_digest(remove_repeats(docs)).collect()
    assert len(got) == len(rows)
    assert all(tuple(r)[1:] == want[r.doc_id] for r in got if r.doc_id is not None)
    assert sum(r.n_removed for r in got) > 100


def test_packing_places_every_token_once(docs, rows):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    sizes = [len(Tokenizer.from_file(path).encode(t or "", add_special_tokens=False).ids) + 1 for _, t, *_ in rows]
    got = pack_documents(docs, path).collect()
    assert sum(r.length for r in got) == sum(sizes)
    sequences = {}
    for r in got:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 4096
    assert len(sequences) <= sum(sizes) / 4096 + 2


@pytest.mark.parametrize("counts", [{}, {7: 1}, {10: 3, 9: 2, 1: 1}, {5: 5}, {4: 7, 3: 2}, {6: 3, 4: 5, 2: 1}])
def test_plan_covers_all_pieces(counts):
    places = sorted(plan(counts, 10))
    assert {p.length for p in places} == set(counts)
    assert all(p.offset + p.each * p.length <= 10 for p in places)


def test_plan_uses_the_room_left_in_every_sequence():
    places = sorted(plan({3: 30, 1: 10}, 10))
    # Three long pieces and a short one fill each of ten sequences.
    assert [(p.length, p.sequence, p.each, p.offset) for p in places] == [(1, 0, 1, 9), (3, 0, 3, 0)]


def test_mix_follows_the_poisson_distribution(spark, docs):
    mixed = mix_sources(docs)
    assert mixed.columns == [*[c for c in docs.columns if c != "copy"], "copy"]
    assert sorted(map(str, mixed.collect())) == sorted(map(str, mix_sources(docs).collect()))
    many = spark.range(20_000).select((F.col("id") / 20_000).alias("u"))
    mean, spread = many.select(poisson_count(F.lit(2.5), F.col("u"), 40).alias("n")).agg(F.avg("n"), F.var_pop("n")).first()
    assert abs(mean - 2.5) < 0.01 and abs(spread - 2.5) < 0.05
    assert {r.source for r in mix_sources(docs, {"s1": 1.0, "absent": 2.0}).collect()} <= {"s1"}


def test_very_small_sources_reach_their_share(spark):
    texts = [(i, "x" * 10_000, "large") for i in range(2000)] + [(5000 + i, "y" * 10, "small") for i in range(50)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, source string")
    for weights, share in ((None, 500**0.5 / (500**0.5 + 20_000_000**0.5)), ({"large": 0.98, "small": 0.02}, 0.02)):
        sizes = {r.source: r.size for r in mix_sources(docs, weights).groupBy("source").agg(F.sum(F.length("text")).alias("size")).collect()}
        assert abs(sizes["small"] / sum(sizes.values()) / share - 1) < 0.1


def test_classifiers_learn_and_score_every_text(spark, docs, rows):
    rng = random.Random(8)
    # Made-up training texts: "blorp" marks the toxic ones, capitals and noise the poor ones.
    made = [(i, words(rng, 30) + (" blorp " if i % 4 == 0 else " ") + words(rng, 9)) for i in range(600)]
    made = [(i, t.upper().replace(" ", "!! ") if i % 3 == 0 else t) for i, t in made]
    texts = spark.createDataFrame(made, "doc_id long, text string")
    for score, period in ((toxicity_scores, 4), (quality_scores, 3)):
        labels = spark.createDataFrame([(i, int(i % period == 0)) for i in range(400)] + [(None, 1), (9999, 1), (5, None)], "doc_id long, label int")
        got = {r.doc_id: r.score for r in score(texts, labels).collect()}
        right = [(got[i] >= 0.5) == (i % period == 0) for i in range(400, 600)]
        assert sum(right) >= 190
        every = score(docs, labels).collect()
        assert len(every) == len(rows) and all(0 <= r.score <= 1 for r in every)
        assert {r.score for r in score(docs, labels.limit(0)).collect()} == {0.5}


def test_quality_tells_texts_apart_by_their_words_alone(spark):
    rng = random.Random(8)
    # Made-up texts of one shape: a third of the words of poor ones comes from another vocabulary.
    made = [(i, f"{words(rng, 30)} {' '.join(f'{"v" if i % 3 else "u"}{rng.randrange(40)}' for _ in range(15))}") for i in range(600)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(400)], "doc_id long, label int")
    got = quality_scores(spark.createDataFrame(made, "doc_id long, text string"), labels).where("doc_id >= 400").collect()
    assert sum((r.score >= 0.5) == (r.doc_id % 3 > 0) for r in got) >= 195


def test_toxicity_learns_from_mixed_classes_of_unequal_size(spark):
    """A small sample of a far larger class neither marks clean texts nor loses toxic ones."""
    rng = random.Random(8)
    # Made-up training texts: "blorp" or "snark" marks the toxic ones.
    made = [(i, words(rng, 25) + rng.choice([" blorp ", " snark "]) * (i % 10 == 0) + words(rng, 9)) for i in range(6_000)]
    texts = spark.createDataFrame(made, "doc_id long, text string").repartition(4)
    labels = spark.createDataFrame([(i, int(i % 10 == 0)) for i in range(5_000)], "doc_id long, label int")
    for per_class in (400, 8_000):
        marked = {r.doc_id for r in toxicity_scores(texts, labels, per_class).where("doc_id >= 5000 and score >= 0.7").collect()}
        assert len(marked & set(range(5_000, 6_000, 10))) >= 97
        assert len(marked - set(range(5_000, 6_000, 10))) <= 3


def test_a_labelled_sample_is_bounded_and_full(spark):
    """Labels without a document take no place, and a repeated id counts once."""
    docs = spark.createDataFrame([(i % 50, f"t{i}") for i in range(200)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(2_000)], "doc_id long, label int")
    found = labelled_texts(docs, labels, 10).collect()
    assert len(found) == len({r.doc_id for r in found}) == 20 and sum(r.label for r in found) == 10


def test_empty_tables_give_empty_results(spark, none):
    labels = spark.createDataFrame([], "doc_id long, label int")
    for result in (simhash_groups(none), remove_repeats(none), pack_documents(none), mix_sources(none), quality_scores(none, labels), toxicity_scores(none, labels)):
        assert result.collect() == []
