"""Phrases whose words stand together more often than apart.

Counts of all phrases are kept as sorted streams, as an estimator of n-gram
models keeps them outside memory.  Read in the order of their words, a phrase
follows all phrases that it begins with; read in the order of the words
backwards, it follows all that it ends with.  So two passes, each reading the
counts of every length in lockstep, give both parts of every cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporia.llm.common import in_order, settled, texts

#: Bytes of text that are counted at once, apart from a single longer document.
CHUNK = 4_000_000
#: Bytes of text whose phrases are merged at once.
BUCKET = 8_000_000
#: An odd multiplier, so that the order of words counts in a phrase's hash.
STIR = np.uint64(0xD6E8FEB86659FD93)
SPACE, BREAK = 32, 10
#: What each byte of a text counts as: A-Z in lower case, a tab as space, marks and line ends as a break.
BYTES = np.arange(256, dtype=np.uint8)
BYTES[65:91] += 32
BYTES[9] = SPACE
BYTES[[*b".,;:!?", *range(10, 14)]] = BREAK


def split_words(text: bytes) -> tuple[pa.Array, np.ndarray]:
    """The words of ``text``, and for each the number of breaks before it."""
    raw = BYTES[np.frombuffer(text, np.uint8)]
    solid = (raw != SPACE) & (raw != BREAK)
    edges = np.flatnonzero(np.diff(solid, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    offsets = np.append(0, np.cumsum(ends - starts)).astype(np.int64)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(raw[solid])]
    words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), buffers)
    return words, np.searchsorted(np.flatnonzero(raw == BREAK), starts)


def count_phrases(text: bytes, longest: int) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Distinct phrases of 1 to ``longest`` words within breaks, with counts and hashes; a phrase may come up again.

    Each phrase ends with a line feed.  The one without words counts all words.
    """
    words, piece = split_words(text)
    yield pa.array([b"\n"], pa.large_binary()), np.array([len(words)]), np.zeros(1, np.uint64)
    step = int(2 ** (62 / longest)) - longest  # so that the numbers of a phrase's words fit in 63 bits
    for start in range(0, len(words), step):
        coded = words.slice(start, step + longest - 1).dictionary_encode()
        number, known = coded.indices.to_numpy().astype(np.int64), coded.dictionary
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, known.to_pylist()), np.uint64, len(known))
        here = piece[start : start + len(number)]
        phrases = np.zeros(min(step, len(number)), dtype=np.int64)
        for size in range(1, longest + 1):
            phrases = phrases[: len(number) - size + 1]
            phrases = phrases * len(known) + number[size - 1 :][: len(phrases)]
            whole = here[size - 1 :][: len(phrases)] == here[: len(phrases)]
            found, counts = np.unique(phrases[whole], return_counts=True)
            parts, hashed = [pa.scalar(b"", pa.large_binary())], np.zeros(len(found), np.uint64)
            for _ in range(size):
                found, last = np.divmod(found, len(known))
                parts.append(known.take(pa.array(last)))
                hashed = (hashed ^ hashes[last]) * STIR
            spaced = pc.binary_join_element_wise(*reversed(parts[1:]), pa.scalar(b" ", pa.large_binary()))
            yield pc.binary_join_element_wise(spaced, parts[0], pa.scalar(b"\n", pa.large_binary())), counts, hashed


def packed(phrases: pa.Array, counts: np.ndarray, bucket: np.ndarray) -> Iterator[tuple[int, bytes, bytes]]:
    """The phrases of each bucket, one after the other, and their counts."""
    order = np.argsort(bucket, kind="stable")
    bucket, counts, phrases = bucket[order], counts[order], phrases.take(pa.array(order))
    offsets, data = np.frombuffer(phrases.buffers()[1], np.int64), phrases.buffers()[2]
    edges = np.flatnonzero(np.diff(bucket, prepend=-1, append=-1))
    for start, end in zip(edges[:-1].tolist(), edges[1:].tolist()):
        yield int(bucket[start]), data[offsets[start] : offsets[end]].to_pybytes(), counts[start:end].tobytes()


def merged(phrases: list[bytes], counts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Distinct phrases of packed ones, with the sum of their counts."""
    data = b"".join(phrases)
    offsets = np.append(0, np.flatnonzero(np.frombuffer(data, np.uint8) == BREAK) + 1)
    every = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)])
    coded = every.dictionary_encode()
    total = np.zeros(len(coded.dictionary), np.int64)
    np.add.at(total, coded.indices.to_numpy(), np.frombuffer(b"".join(counts), np.int64))
    return coded.dictionary, total


def phrase_counts(docs: DataFrame, longest: int, least: int) -> DataFrame:
    """``lang``, ``words`` and count ``n`` of every phrase found at least ``least`` times.

    The phrase without words counts all words.  Nearly all phrases are rare, so
    they travel packed: a row holds all that a chunk of text has for one bucket,
    and buckets, whose number grows with the text, are merged one at a time.
    """
    rows = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text"))
    buckets = (rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BUCKET + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in pc.unique(batch.column("lang")).to_pylist():
                chosen = texts(batch.column("text").filter(pc.equal(batch.column("lang"), lang)))
                ends = np.cumsum([len(x) for x in chosen])
                for part in np.split(np.arange(len(chosen)), np.flatnonzero(np.diff(ends // CHUNK)) + 1):
                    for phrases, counts, hashed in count_phrases(b"\n".join(chosen[i] for i in part), longest):
                        for bucket, data, n in packed(phrases, counts, (hashed % np.uint64(buckets)).astype(np.int64)):
                            yield pa.RecordBatch.from_arrays([[lang], [bucket], [data], [n]], schema=packs)

    def add(key: tuple, table: pa.Table) -> pa.Table:
        phrases, counts = merged(table.column("phrases").to_pylist(), table.column("counts").to_pylist())
        often = np.flatnonzero(counts >= least)
        found = pc.binary_slice(phrases.take(pa.array(often)).cast(pa.binary()), 0, -1).cast(pa.string())
        return pa.table({"lang": pa.repeat(key[1], len(often)), "phrase": found, "n": pa.array(counts[often])})

    packs = pa.schema([("lang", pa.string()), ("bucket", pa.int64()), ("phrases", pa.binary()), ("counts", pa.binary())])
    streams = rows.mapInArrow(count, "lang string, bucket long, phrases binary, counts binary").groupBy("bucket", "lang")
    words = F.when(F.col("phrase") == "", F.array().cast("array<string>")).otherwise(F.split("phrase", " "))
    # Sorting reads the counts twice, so they are written first.
    return settled(streams.applyInArrow(add, "lang string, phrase string, n long")).select("lang", words.alias("words"), "n")


def with_heads(counts: DataFrame, order: Column, longest: int, name: str) -> DataFrame:
    """``counts`` with the counts of all shorter phrases that a phrase begins with in ``order``.

    Column ``name`` lists them by length, from the phrase without words.  ``order``
    is the array of a phrase's words, forwards or backwards.  Every phrase comes
    with all that it begins with, and these come before it, so the last count of
    each length is the right one.  What a partition needs from earlier ones is
    one count for each length, and only these reach the driver.
    """
    rows = in_order(counts.withColumn("_order", order), F.col("lang"), F.col("_order"))
    size = F.size("words")
    last = [F.max_by("n", F.when(size == k, F.struct("lang", "_order"))).alias(f"n{k}") for k in range(longest)]
    before: dict[int, list[int]] = {}
    state = [0] * longest
    for end in sorted(rows.groupBy("part").agg(*last).collect(), key=lambda x: x["part"]):
        before[end["part"]] = state
        state = [old if new is None else new for old, new in zip(state, end[1:])]

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = None
        for batch in batches:
            if not batch.num_rows:
                continue
            state = state or before[batch.column("part")[0].as_py()]
            n, sizes = batch.column("n").to_numpy(), pc.list_value_length(batch.column("words")).to_numpy()
            place, heads = np.arange(len(n)), []
            for k, old in enumerate(state):
                latest = np.maximum.accumulate(np.where(sizes == k, place, -1))
                heads.append(np.where(latest < 0, old, n[latest]))
            state = [int(x[-1]) for x in heads]
            shorter = np.arange(longest) < sizes[:, None]
            lists = pa.ListArray.from_arrays(np.append(0, np.cumsum(sizes)).astype(np.int32), pa.array(np.stack(heads, axis=1)[shorter]))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, name])

    schema = T.StructType([*rows.schema.fields, T.StructField(name, T.ArrayType(T.LongType()))])
    return rows.mapInArrow(follow, schema).drop("part", "_order")


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, most: int = 2000, share: int = 50) -> DataFrame:
    """The ``most`` strongest phrases of 2 to ``longest`` words of each language.

    Takes ``text`` and ``lang``.  A-Z count as lower case, words are parted by
    spaces and tabs, and no phrase crosses a punctuation mark or line end.  A
    phrase found ``a`` times, at least ``least``, is cut in two at each place: with
    ``l`` and ``r`` the counts of both parts, the cut scores a million times
    ``a * a / (l * r)``, rounded down, and the weakest cut (the first of equal
    ones) counts.  A phrase goes if a longer one holds it that is found at least
    ``least`` times and at least ``share`` percent as often.

    Returns ``lang``, ``rank`` (from 1), ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words
    of the language) and ``score``.  Null texts are empty, documents without a
    language form the language ``und``, and repeated rows count each.
    """
    counts = phrase_counts(docs, longest, least)
    headed = with_heads(counts, F.col("words"), longest, "heads")
    both = with_heads(headed, F.reverse("words"), longest, "tails").where(F.size("words") > 1)

    # A phrase within a much longer one also stands in one that is a word longer, and that is at least as frequent.
    def held(counts: str, part: Column) -> Column:
        return F.when(F.col("n") * 100 >= F.element_at(counts, -1) * share, part)

    size = F.size("words")
    parts = F.array(held("heads", F.slice("words", 1, size - 1)), held("tails", F.slice("words", 2, size - 1)))
    within = both.where(size > 2).select("lang", F.explode(F.array_compact(parts)).alias("words")).distinct()

    wide = "decimal(15,0)"
    a = F.col("n").cast(wide)

    def cut(k: Column) -> Column:
        left, right = F.get("heads", k), F.get("tails", size - k)
        score = F.call_function("div", a * a * F.lit(1_000_000).cast("decimal(7,0)"), left.cast(wide) * right.cast(wide))
        return F.struct(score.alias("score"), k.alias("k"), left.alias("l"), right.alias("r"))

    best = F.array_min(F.transform(F.sequence(F.lit(1), size - 1), cut))
    scored = both.join(within.hint("merge"), ["lang", "words"], "left_anti").select(
        "lang", F.array_join("words", " ").alias("phrase"), F.col("n").alias("a"), best.alias("cut"), F.get("heads", F.lit(0)).alias("n")
    )
    rows = scored.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    order = [F.desc("score"), F.desc("a"), F.col("phrase")]
    # First the strongest of each of many parts, so that a large language isn't sorted by one task.
    part = F.pmod(F.xxhash64("phrase"), F.lit(256))
    first = rows.withColumn("_part", part).withColumn("rank", F.row_number().over(Window.partitionBy("lang", "_part").orderBy(*order)))
    ranked = first.where(F.col("rank") <= most).withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
    return ranked.where(F.col("rank") <= most).select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
