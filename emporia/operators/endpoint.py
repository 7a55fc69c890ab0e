"""Record-endpoint loads and stage-to-final promotion.

Endpoint records are compared exactly as sent: nothing is trimmed and case
counts.  Their fingerprint is the MD5 of the fields as sent with NULL
written as 'None'.

Every operator here works on one landing run at a time and reads the state
left by earlier runs.  Writers follow one pattern: the run's routing is
computed from the state and written to a routes table first; the target
partitions of that run are then written from the routes table, so no plan
overwrites a table it reads and a retried run replaces its own output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporia.functions.fingerprints import md5_raw
from emporia.operators.dedup import null_safe_join

NULL_TOKEN = "None"


def header_row(key: str = "order_id") -> Column:
    """True for repeated header lines: key NULL, '', 'order_id' or 'order_*'."""
    c = F.col(key)
    return c.isNull() | (c == "") | c.startswith("order_")


def drop_header_rows(records: DataFrame, key: str = "order_id") -> DataFrame:
    return records.where(~header_row(key))


def first_in_run(records: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The first record (lowest arrival_no) of each exact key; NULL equals NULL."""
    firsts = records.groupBy(*keys).agg(F.min("arrival_no").alias("arrival_no")).select("arrival_no")
    return records.join(firsts, "arrival_no", "left_semi")


def with_raw_hash(records: DataFrame, fields: Sequence[str]) -> DataFrame:
    return records.withColumn("md5_hash", md5_raw(list(fields), NULL_TOKEN))


def new_keys(records: DataFrame, loaded_keys: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Records whose exact key is neither loaded nor earlier in the run.

    Only keys are compared with the loaded ones; the whole records are joined once.
    """
    firsts = records.groupBy(*keys).agg(F.min("arrival_no").alias("arrival_no"))
    fresh = null_safe_join(firsts, loaded_keys, keys, "left_anti")
    return records.join(fresh.select("arrival_no"), "arrival_no", "left_semi")


def flag_matches(df: DataFrame, other: DataFrame, keys: Sequence[str], flag: str) -> DataFrame:
    """Add boolean ``flag``: whether the exact key occurs in ``other``."""
    marks = other.select(*keys).distinct().select(
        *[F.col(k).alias(f"_m_{k}") for k in keys], F.lit(True).alias(flag)
    )
    cond = [df[k].eqNullSafe(marks[f"_m_{k}"]) for k in keys]
    joined = df.join(marks, on=cond, how="left")
    return joined.drop(*[f"_m_{k}" for k in keys]).withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def route_by_key(candidates: DataFrame, final: DataFrame, archive: DataFrame, keys: Sequence[str]) -> DataFrame:
    """'final' for a key not in final, 'archive' for one in final only, else 'skip'."""
    flagged = flag_matches(flag_matches(candidates, final, keys, "_in_final"), archive, keys, "_in_archive")
    return flagged.withColumn(
        "route",
        F.when(~F.col("_in_final"), F.lit("final"))
        .when(~F.col("_in_archive"), F.lit("archive"))
        .otherwise(F.lit("skip")),
    ).drop("_in_final", "_in_archive")


def route_by_content(
    candidates: DataFrame, final: DataFrame, archive: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Known content is archived once; new pairs go to final; changed ones drop.

    'archive' when md5_hash is a final row's hash and not yet archived,
    'skip' when it is archived already, 'final' when final lacks the key,
    'drop' otherwise (changed content under a known key is lost).
    """
    flagged = flag_matches(candidates, final, ["md5_hash"], "_hash_final")
    flagged = flag_matches(flagged, archive, ["md5_hash"], "_hash_archived")
    known = flagged.where("_hash_final").withColumn("route", F.when(F.col("_hash_archived"), "skip").otherwise("archive"))
    # Only new content is compared by key.
    new = flag_matches(flagged.where("not _hash_final"), final, keys, "_key_final")
    new = new.withColumn("route", F.when(F.col("_key_final"), "drop").otherwise("final")).drop("_key_final")
    return known.unionByName(new).drop("_hash_final", "_hash_archived")


def shared_hashes(candidates: DataFrame) -> DataFrame:
    """Fingerprints that occur in more than one candidate row."""
    return (
        candidates.groupBy("md5_hash")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .select("md5_hash")
    )


def route_unique_hash(
    candidates: DataFrame, final: DataFrame, archive: DataFrame, key: str = "feedback_id"
) -> DataFrame:
    """Shared content is archived (once per id); unique content goes to final.

    A row whose md5_hash occurs in more than one candidate is 'archive'
    unless its id is archived already ('skip'); any other row is 'final'
    unless final holds its id ('drop').
    """
    flagged = flag_matches(candidates, shared_hashes(candidates), ["md5_hash"], "_shared")
    flagged = flag_matches(flagged, archive, [key], "_id_archived")
    flagged = flag_matches(flagged, final, [key], "_id_final")
    return flagged.withColumn(
        "route",
        F.when(F.col("_shared"), F.when(~F.col("_id_archived"), F.lit("archive")).otherwise(F.lit("skip")))
        .when(~F.col("_id_final"), F.lit("final"))
        .otherwise(F.lit("drop")),
    ).drop("_shared", "_id_archived", "_id_final")


def route_new_content(candidates: DataFrame, final: DataFrame, archive: DataFrame, key: str = "feedback_id") -> DataFrame:
    """New content goes to final; known content under a new id is archived once.

    'final' when final lacks the md5_hash, for every row that has it.  Else
    'archive' for the first arrival of the hash among rows whose id final
    lacks, unless the archive holds the hash.  All others 'skip'.
    """
    flagged = flag_matches(candidates, final, ["md5_hash"], "_hash_final")
    flagged = flag_matches(flagged, final, [key], "_id_final")
    flagged = flag_matches(flagged, archive, ["md5_hash"], "_hash_archived")
    rekeyed = flagged.where("_hash_final and not _id_final and not _hash_archived")
    # One row per content before it is matched, so copies of one content stay apart.
    first = rekeyed.groupBy("md5_hash").agg(F.min(F.struct("load_batch", "arrival_no")).alias("_first")).select("_first.*")
    marked = flag_matches(flagged, first, ["load_batch", "arrival_no"], "_archived_now")
    return marked.withColumn(
        "route", F.when(~F.col("_hash_final"), "final").when(F.col("_archived_now"), "archive").otherwise("skip")
    ).drop("_hash_final", "_id_final", "_hash_archived", "_archived_now")


def not_in_hashes(candidates: DataFrame, final: DataFrame) -> DataFrame:
    """Candidates whose md5_hash is NOT IN final's hashes, SQL three-valued.

    ``x NOT IN (list)`` is true only when the list has no NULL and no value
    equal to ``x`` (and ``x`` is not NULL); it is always true for an empty
    list.  Written as an ordinary anti join guarded by two existence checks,
    instead of a null-aware anti join, which Spark can only run by
    broadcasting the whole list.
    """
    hashes = final.select("md5_hash")
    if hashes.isEmpty():
        return candidates
    if not hashes.where(F.col("md5_hash").isNull()).isEmpty():
        return candidates.limit(0)
    return candidates.where(F.col("md5_hash").isNotNull()).join(hashes.distinct(), "md5_hash", "left_anti")
