"""Jobs that go on from tables which earlier calls left behind."""

import pytest
from pyspark.sql import functions as F

from emporia.operators.sessions import stage_sessions
from emporia.plans.loads import upsert_stage, upserted_stage
from emporia.plans.sessions import DIMENSION_TABLE, dimension_rows, extend_dimension
from emporia.sources.lake import Lake
from emporia.specs import SELLERS, SESSIONS


def sessions(spark, *rows):
    """Made-up sessions that differ in Region only: (region, load_batch, arrival_no)."""
    texts = [tuple(str(region) if c == "Region" else "1" for c in SESSIONS.business_columns) for region, _, _ in rows]
    return stage_sessions(spark.createDataFrame([t + r[1:] for t, r in zip(texts, rows)], SESSIONS.raw_schema()))


def test_ids_stay_dense_after_a_stop_between_rows_and_log(spark):
    lake = Lake.fresh(spark, "stopped_dimension")
    extend_dimension(lake, sessions(spark, (1, 1, 1), (2, 1, 2)))
    before = dimension_rows(lake).collect()
    left = lake.table(DIMENSION_TABLE).limit(1).withColumns({"step": F.lit(2), "dim_id": F.lit(9).cast("long")})
    lake.append(spark.createDataFrame(left.collect(), left.schema), DIMENSION_TABLE)
    assert sorted(dimension_rows(lake).collect()) == sorted(before)
    extend_dimension(lake, sessions(spark, (2, 2, 3)))
    assert sorted(dimension_rows(lake).collect()) == sorted(before)
    extend_dimension(lake, sessions(spark, (2, 3, 4), (3, 3, 5), (4, 4, 6)))
    rows = {r.Region: (r.dim_id, r.load_batch) for r in dimension_rows(lake).collect()}
    assert sorted(x for x, _ in rows.values()) == [1, 2, 3, 4]
    assert (rows[3], rows[4]) == ((3, 3), (4, 4))


def test_upsert_keeps_values_and_refreshes_the_fingerprint(spark):
    def delivery(*rows):
        return spark.createDataFrame([(k, None, city, None, run, n) for k, city, run, n in rows], SELLERS.raw_schema())

    lake = Lake.fresh(spark, "live_sellers")
    first = upsert_stage(lake, SELLERS, delivery(("a", "x", 1, 1), (" ", "x", 1, 2)))
    old = {r.seller_id: r.md5_hash for r in first.collect()}
    again = delivery(("a", "y", 2, 3), ("", "z", 2, 4), ("b", "p", 2, 5), ("b", "q", 2, 6))
    for _ in range(2):
        rows = {r.seller_id: r for r in upsert_stage(lake, SELLERS, again).collect()}
        assert {k: (r.seller_city, r.arrival_no, r.hash_arrival_no) for k, r in rows.items()} == {
            "a": ("x", 1, 3),
            "": ("x", 2, 4),
            "b": ("p", 5, 6),
        }
        assert rows["a"].md5_hash != old["a"]


def test_upsert_rewrites_only_the_buckets_it_touches(spark, monkeypatch):
    def delivery(run, *keys):
        return spark.createDataFrame([(k, None, f"c{run}", None, run, run * 1000 + n) for n, k in enumerate(keys)], SELLERS.raw_schema())

    def files():
        return {f: b for f, b in lake.table("sellers_snapshots").select(F.input_file_name(), "bucket").distinct().collect()}

    lake = Lake(spark, Lake.fresh(spark, "buckets").root, "upsert_buckets", buckets=50)
    first = upsert_stage(lake, SELLERS, delivery(1, *(f"s{i}" for i in range(300))))
    assert first.count() == 300
    before, held = files(), {r.seller_id: r.hash_batch for r in first.collect()}

    append = Lake.append
    monkeypatch.setattr(Lake, "append", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped before the log")))
    with pytest.raises(RuntimeError):
        upsert_stage(lake, SELLERS, delivery(2, "s5", "x"))
    assert {r.seller_id: r.hash_batch for r in upserted_stage(lake, SELLERS).collect()} == held
    monkeypatch.setattr(Lake, "append", append)

    got = {r.seller_id: (r.seller_city, r.hash_batch) for r in upsert_stage(lake, SELLERS, delivery(3, "s7", "y", "s8")).collect()}
    assert got == {k: ("c1", 1) for k in held} | {"s7": ("c1", 3), "s8": ("c1", 3), "y": ("c3", 3)}
    after = files()
    assert before.items() <= after.items()
    assert len({b for f, b in after.items() if f not in before}) <= 5
    assert upsert_stage(lake, SELLERS, delivery(4)).count() == 301


def test_upsert_shuffles_rows_by_key_only(spark, monkeypatch):
    plans = []
    overwrite = Lake.overwrite_runs

    def spy(lake, df, table):
        plans.append(df._jdf.queryExecution().toString())
        overwrite(lake, df, table)

    monkeypatch.setattr(Lake, "overwrite_runs", spy)
    lake = Lake.fresh(spark, "upsert_shuffles")
    for run in (1, 2):
        upsert_stage(lake, SELLERS, spark.createDataFrame([("a", None, "x", None, run, run)], SELLERS.raw_schema()))
    assert len(plans) == 2
    assert not any("hashpartitioning(bucket" in plan for plan in plans)


def test_a_first_upsert_leaves_out_what_a_stopped_one_wrote(spark, monkeypatch):
    lake = Lake.fresh(spark, "stopped_upsert")
    rows = [spark.createDataFrame([(k, None, "x", None, 1, 1)], SELLERS.raw_schema()) for k in ("a", "b")]
    with monkeypatch.context() as m:
        m.setattr(Lake, "append", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped before the log")))
        with pytest.raises(RuntimeError):
            upsert_stage(lake, SELLERS, rows[0])
    assert [r.seller_id for r in upsert_stage(lake, SELLERS, rows[1]).collect()] == ["b"]


def test_a_lake_keeps_its_number_of_buckets(spark):
    root = Lake.fresh(spark, "bucket_count").root
    assert Lake(spark, root, "bucket_count_a", buckets=12).buckets == 12
    assert Lake(spark, root, "bucket_count_b").buckets == Lake(spark, root, "bucket_count_c", buckets=5).buckets == 12
