"""Removal of passages that documents repeat word by word from earlier ones."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporia.llm.common import texts

#: Bytes of text that one task holds at a time, apart from a single longer document.
HOME_BYTES = 12_000_000
#: Odd multipliers, so that the order of words counts in a window's hash.
STEP, STIR = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def word_hashes(text: bytes) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, text.split()), np.uint64)


def rolling(words: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every run of ``size`` consecutive words."""
    n = len(words) - size + 1
    if n < 1:
        return np.empty(0, np.uint64)
    total = words[:n].copy()
    for at in range(1, size):
        total *= STEP
        total += words[at : at + n]
    total ^= total >> np.uint64(32)
    total *= STIR
    total ^= total >> np.uint64(29)
    return total


def found_in(values: np.ndarray, ordered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each value is in the sorted array, and its place there."""
    if not len(ordered):
        return np.zeros(len(values), dtype=bool), np.zeros(len(values), dtype=np.int64)
    place = np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)
    return ordered[place] == values, place


def _joined(parts: list[np.ndarray], kind: type) -> np.ndarray:
    return np.concatenate(parts) if parts else np.empty(0, kind)


def _read(column: pa.ChunkedArray, kind: type) -> list[np.ndarray]:
    return [np.frombuffer(x, dtype=kind) for x in column.to_pylist()]


def _spread(keys: np.ndarray, bits: int) -> Iterator[tuple[int, slice]]:
    """The buckets of sorted 64-bit keys, by their first ``bits`` bits."""
    if not len(keys):
        return
    bucket = (keys >> np.uint64(64 - bits)).astype(np.int64)
    edges = np.flatnonzero(np.diff(bucket, prepend=-1, append=1 << bits))
    for start, end in zip(edges[:-1].tolist(), edges[1:].tolist()):
        yield int(bucket[start]), slice(start, end)


def _without(text: bytes, removed: np.ndarray) -> bytes:
    """``text`` without the marked words and the white space after them."""
    raw = np.frombuffer(text, np.uint8)
    solid = np.append(False, (raw != 32) & ((raw < 9) | (raw > 13)))
    starts = np.append(np.flatnonzero(solid[1:] & ~solid[:-1]), len(text))
    turns = np.flatnonzero(np.diff(removed.astype(np.int8), prepend=1, append=1))
    return b"".join(text[starts[a] : starts[b]] for a, b in zip(turns[::2], turns[1::2]))


def remove_repeats(docs: DataFrame, window: int = 13) -> DataFrame:
    """Documents without the passages that already stand in an earlier document.

    A word goes if it lies in ``window`` consecutive words that also start in a
    document with a smaller ``doc_id``.  Words are split at ASCII white space
    and compared as they are.  All columns of ``docs`` stay, with ``text`` cut
    (the white space between the kept words is as it was) and ``n_words`` and
    ``n_removed`` added, which replace columns of these names.

    Every block of ``(window + 1) // 2`` words, one after the other without
    overlap, is an anchor; a repeat of ``window`` words always holds a whole
    anchor of the earlier text.  All rolling runs of that length look for
    anchors.  Hits are extended on both sides to every window around them, and
    the windows that stand in an earlier document join to maximal repeats.
    Documents are dealt out by their hash, and a group sends each distinct
    block or window once, so a passage in a third of all documents costs as
    many rows as there are groups.

    Windows are compared by 64-bit hashes.  A null text counts as no words and
    stays null; a text shorter than a window stays whole.  Rows without
    ``doc_id`` have no place in the order and stay whole.  Rows with the same
    ``doc_id`` don't cut each other.
    """
    block = (window + 1) // 2
    docs = docs.withColumn("doc_id", F.col("doc_id").cast("long")).withColumn("text", F.col("text").cast("string"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    homes = size // HOME_BYTES + 1
    bits = max(1, homes.bit_length())
    home = F.pmod(F.xxhash64("doc_id", "text"), F.lit(homes)).cast("int")
    columns = [c for c in docs.columns if c not in ("n_words", "n_removed", "_home")]
    dealt = docs.select(*columns, home.alias("_home"))

    def eligible(table: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
        """Identifier and word hashes of the documents that hold a window, smallest first."""
        ids = table.column("doc_id").to_pylist()
        order = sorted((i for i, x in enumerate(ids) if x is not None), key=ids.__getitem__)
        contents = texts(table.column("text"))
        for i in order:
            words = word_hashes(contents[i])
            if len(words) >= window:
                yield ids[i], words

    def blocks(table: pa.Table) -> pa.Table:
        """Each distinct run of ``block`` words here; is it an anchor, do several documents hold it?"""
        runs, anchors = [], []
        for _, words in eligible(table):
            keys = rolling(words, block) >> np.uint64(32 - bits)  # 32 bits and those of the bucket
            anchors.append(keys[::block])
            runs.append(np.unique(keys))
        runs = np.sort(_joined(runs, np.uint64))
        first = np.append(True, runs[1:] != runs[:-1])[: len(runs)]
        keys = runs[first]
        many = np.diff(np.append(np.flatnonzero(first), len(runs))) > 1
        anchor = np.zeros(len(keys), dtype=bool)
        anchor[found_in(_joined(anchors, np.uint64), keys)[1]] = bool(len(keys))
        number = table.column("_home")[0].as_py()
        rows = [
            (bucket, number, keys[part].astype("<u4").tobytes(), np.packbits(anchor[part]).tobytes(), np.packbits(many[part]).tobytes())
            for bucket, part in _spread(keys << np.uint64(32 - bits), bits)
        ]
        return pa.Table.from_pylist([dict(zip(block_rows.names, x)) for x in rows], schema=block_rows)

    def shared(table: pa.Table) -> pa.Table:
        """For each group of documents, its runs that are an anchor somewhere and stand in two documents."""
        keys = _read(table.column("keys"), np.uint32)
        flags = [
            [np.unpackbits(x, count=len(k)).astype(bool) for x, k in zip(_read(table.column(name), np.uint8), keys)]
            for name in ("anchor", "many")
        ]
        every = np.sort(np.concatenate(keys))
        twice = np.unique(np.concatenate([every[1:][every[1:] == every[:-1]], *(k[m] for k, m in zip(keys, flags[1]))]))
        anchors = np.unique(np.concatenate([k[a] for k, a in zip(keys, flags[0])]))
        hits = twice[found_in(twice, anchors)[0]]
        bucket = table.column("bucket")[0].as_py()
        rows = [
            {"_home": h, "bucket": bucket, "keys": own.tobytes()}
            for h, k in zip(table.column("home").to_pylist(), keys)
            if len(own := k[found_in(k, hits)[0]])
        ]
        return pa.Table.from_pylist(rows, schema=hit_rows)

    def windows(table: pa.Table, hits: pa.Table) -> pa.Table:
        """Each distinct window around a hit, with the smallest document here that holds it."""
        buckets = hits.column("bucket").to_pylist()
        known = [(np.uint64(b) << np.uint64(32)) + k for b, k in zip(buckets, _read(hits.column("keys"), np.uint32))]
        known = np.sort(_joined(known, np.uint64))
        keys, owners = [], []
        for doc, words in eligible(table) if len(known) else ():
            hit = found_in(rolling(words, block) >> np.uint64(32 - bits), known)[0]
            if not hit.any():
                continue
            seen = np.concatenate(([0], np.cumsum(hit)))
            n = len(words) - window + 1
            own = np.unique(rolling(words, window)[seen[window - block + 1 :][:n] > seen[:n]])
            keys.append(own)
            owners.append(np.full(len(own), doc))
        keys, owners = _joined(keys, np.uint64), _joined(owners, np.int64)
        keys, first, count = np.unique(keys, return_index=True, return_counts=True)
        owners = owners[first]
        number = table.column("_home")[0].as_py() if len(keys) else None
        rows = [
            {"bucket": b, "home": number, "keys": keys[p].tobytes(), "owners": owners[p].tobytes(), "many": np.packbits(count[p] > 1).tobytes()}
            for b, p in _spread(keys, bits)
        ]
        return pa.Table.from_pylist(rows, schema=window_rows)

    def earliest(table: pa.Table) -> pa.Table:
        """For each group of documents, the first document of all that holds its windows."""
        keys, owners = _read(table.column("keys"), np.uint64), _read(table.column("owners"), np.int64)
        many = [np.unpackbits(x, count=len(k)).astype(bool) for x, k in zip(_read(table.column("many"), np.uint8), keys)]
        every, holders = np.concatenate(keys), np.concatenate(owners)
        order = np.lexsort((holders, every))
        every, holders = every[order], holders[order]
        first = np.append(True, every[1:] != every[:-1])
        every, holders = every[first], holders[first]
        rows = []
        for home, k, o, m in zip(table.column("home").to_pylist(), keys, owners, many):
            holder = holders[found_in(k, every)[1]]
            cut = m | (holder < o)
            if cut.any():
                rows.append({"_home": home, "keys": k[cut].tobytes(), "owners": holder[cut].tobytes()})
        return pa.Table.from_pylist(rows, schema=owner_rows)

    def cut(table: pa.Table, found: pa.Table) -> pa.Table:
        keys, owners = _joined(_read(found.column("keys"), np.uint64), np.uint64), _joined(_read(found.column("owners"), np.int64), np.int64)
        order = np.argsort(keys)
        keys, owners = keys[order], owners[order]
        contents, n_words, n_removed = texts(table.column("text")), [], []
        for i, (doc, text) in enumerate(zip(table.column("doc_id").to_pylist(), contents)):
            n = removed = 0
            if doc is None or not len(keys):
                n = len(text.split())
            else:
                words = word_hashes(text)
                n = len(words)
                hit, place = found_in(rolling(words, window), keys)
                hit[hit] = owners[place[hit]] < doc
                if hit.any():
                    depth = np.zeros(n + 1, dtype=np.int64)
                    depth[: len(hit)] += hit
                    depth[window : window + len(hit)] -= hit
                    covered = np.cumsum(depth[:n]) > 0
                    removed = int(covered.sum())
                    contents[i] = _without(text, covered)
            n_words.append(n)
            n_removed.append(removed)
        null = table.column("text").is_null().to_pylist()
        new = pa.array([None if gone else x for gone, x in zip(null, contents)], pa.binary()).cast(pa.string())
        out = table.select(columns).set_column(columns.index("text"), "text", new)
        return out.append_column("n_words", pa.array(n_words, pa.int64())).append_column("n_removed", pa.array(n_removed, pa.int64()))

    block_rows = pa.schema([("bucket", pa.int64()), ("home", pa.int32()), ("keys", pa.binary()), ("anchor", pa.binary()), ("many", pa.binary())])
    hit_rows = pa.schema([("_home", pa.int32()), ("bucket", pa.int64()), ("keys", pa.binary())])
    window_rows = pa.schema([("bucket", pa.int64()), ("home", pa.int32()), ("keys", pa.binary()), ("owners", pa.binary()), ("many", pa.binary())])
    owner_rows = pa.schema([("_home", pa.int32()), ("keys", pa.binary()), ("owners", pa.binary())])

    by_home = dealt.groupBy("_home")
    runs = by_home.applyInArrow(blocks, "bucket long, home int, keys binary, anchor binary, many binary")
    hits = runs.groupBy("bucket").applyInArrow(shared, "_home int, bucket long, keys binary")
    around = by_home.cogroup(hits.groupBy("_home")).applyInArrow(windows, "bucket long, home int, keys binary, owners binary, many binary")
    owners = around.groupBy("bucket").applyInArrow(earliest, "_home int, keys binary, owners binary")
    counts = [T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())]
    result = T.StructType([*docs.select(*columns).schema.fields, *counts])
    return by_home.cogroup(owners.groupBy("_home")).applyInArrow(cut, result)


def removal_digest(docs: DataFrame) -> DataFrame:
    """What ``remove_repeats`` left of each document: word counts and a SHA-256 of the kept words."""
    kept = F.btrim(F.regexp_replace(F.coalesce("text", F.lit("")), "[ \\x09-\\x0D]+", " "))
    return docs.select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))
