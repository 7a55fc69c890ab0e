"""Load routing, promotion and numbering on small rows built by the tests.

Rows are written 'key:content'; a key's fingerprint covers key and content.
"""

import pytest
from pyspark.sql import functions as F

from emporia.operators import endpoint as ep
from emporia.operators.dedup import first_per_key
from emporia.operators.routing import load_with_archive, route_rows, table_names
from emporia.operators.sessions import number_rows
from emporia.sources.lake import Lake
from emporia.specs import SELLERS


def sellers(spark, runs):
    """Raw seller rows from {run: ['key:content', ...]} in arrival order."""
    rows, n = [], 0
    for run, items in sorted(runs.items()):
        for item in items:
            n += 1
            key, content = item.split(":")
            rows.append((key, content, None, None, run, n))
    return spark.createDataFrame(rows, SELLERS.raw_schema())


def routes(lake):
    got = lake.table(table_names(SELLERS)["routes"]).orderBy("load_run", "arrival_no").collect()
    return [(r.seller_id, r.route) for r in got]


def test_first_load_and_replays(spark):
    lake = Lake.fresh(spark, "routing_test")
    load_with_archive(lake, SELLERS, sellers(spark, {1: ["a:x"]}))
    batch = ["a:y", "b:x", "b:z", "b:z", "c:x"]
    load_with_archive(lake, SELLERS, sellers(spark, {2: batch}))
    assert routes(lake)[1:] == [("a", "archive"), ("b", "stage"), ("b", "archive"), ("b", "skip"), ("c", "stage")]


def test_replay_fills_archive_once(spark):
    lake = Lake.fresh(spark, "routing_replay")
    raw = sellers(spark, {1: ["a:x", "b:x", "c:x"]})
    for r in (1, 2, 3):
        load_with_archive(lake, SELLERS, raw, run=F.lit(r))
    got = lake.table(table_names(SELLERS)["routes"]).groupBy("load_run").agg(
        F.collect_set("route").alias("routes")
    )
    assert {r.load_run: sorted(r.routes) for r in got.collect()} == {1: ["stage"], 2: ["archive"], 3: ["skip"]}


def test_runs_one_by_one_equal_one_pass(spark):
    runs = {1: ["a:x", "a:X ", "b:y"], 2: ["a:x", "b:z", "c:q"], 3: ["c:q", "b:z", "d:d"]}
    one_pass = Lake.fresh(spark, "routing_pass")
    load_with_archive(one_pass, SELLERS, sellers(spark, runs))
    stepwise = Lake.fresh(spark, "routing_steps")
    raw = sellers(spark, runs)
    for run in sorted(runs):
        load_with_archive(stepwise, SELLERS, raw.where(F.col("load_batch") == run))
    assert routes(one_pass) == routes(stepwise)


def test_rerun_after_stop_before_log_matches_clean_run(spark, monkeypatch):
    raw = sellers(spark, {1: ["a:x", "b:y"], 2: ["a:z", "c:x", "c:x"]})
    clean = Lake.fresh(spark, "routing_clean")
    load_with_archive(clean, SELLERS, raw)

    lake = Lake.fresh(spark, "routing_rerun")
    load_with_archive(lake, SELLERS, raw.where("load_batch = 1"))
    original = Lake.append

    def stop_before_log(self, df, table):
        if table == table_names(SELLERS)["log"]:
            raise RuntimeError("stopped before the run was logged")
        original(self, df, table)

    monkeypatch.setattr(Lake, "append", stop_before_log)
    with pytest.raises(RuntimeError):
        load_with_archive(lake, SELLERS, raw)
    monkeypatch.setattr(Lake, "append", original)
    load_with_archive(lake, SELLERS, raw)
    assert routes(lake) == routes(clean)
    for kind in ("stage", "archive"):
        a = lake.table(table_names(SELLERS)[kind]).select("seller_id", "md5_hash", "arrival_no")
        b = clean.table(table_names(SELLERS)[kind]).select("seller_id", "md5_hash", "arrival_no")
        assert sorted(a.collect()) == sorted(b.collect())


def test_first_per_key_prefers_earlier_run(spark):
    df = spark.createDataFrame(
        [("k", "late", 2, 1), ("k", "early", 1, 9), (None, "n1", 1, 3), (None, "n2", 1, 2)],
        "k string, v string, load_batch int, arrival_no long",
    )
    got = {r.k: r.v for r in first_per_key(df, ["k"]).collect()}
    assert got == {"k": "early", None: "n2"}


def test_promote_by_content_examples(spark):
    schema = "order_id string, order_item_id string, md5_hash string"
    final = spark.createDataFrame([("a", "1", "ax"), ("b", "1", "bx")], schema)
    archive = spark.createDataFrame([], schema)
    cands = spark.createDataFrame([("a", "1", "ax"), ("b", "1", "by"), ("c", "1", "cx")], schema)
    got = ep.route_by_content(cands, final, archive, ["order_id", "order_item_id"])
    assert {(r.order_id, r.route) for r in got.collect()} == {("a", "archive"), ("b", "drop"), ("c", "final")}


def test_route_unique_hash_examples(spark):
    schema = "feedback_id string, md5_hash string"
    empty = spark.createDataFrame([], schema)
    cands = spark.createDataFrame([("a", "x"), ("b", "x"), ("c", "y")], schema)
    got = {r.feedback_id: r.route for r in ep.route_unique_hash(cands, empty, empty).collect()}
    assert got == {"a": "archive", "b": "archive", "c": "final"}


def test_not_in_three_valued(spark):
    schema = "feedback_id string, md5_hash string"
    cands = spark.createDataFrame([("a", "x"), ("b", "y")], schema)
    assert ep.not_in_hashes(cands, spark.createDataFrame([], schema)).count() == 2
    with_null = spark.createDataFrame([("z", None)], schema)
    assert ep.not_in_hashes(cands, with_null).count() == 0
    plain = spark.createDataFrame([("z", "x")], schema)
    assert [r.feedback_id for r in ep.not_in_hashes(cands, plain).collect()] == ["b"]


def test_header_rows_dropped(spark):
    df = spark.createDataFrame(
        [("a1",), ("orderX",), ("order_id",), ("order_9",), ("",), (None,)], "order_id string"
    )
    assert sorted(r[0] for r in ep.drop_header_rows(df).collect()) == ["a1", "orderX"]


@pytest.mark.parametrize("start", [0, 7])
def test_number_rows_dense_in_hash_order(spark, start):
    import hashlib

    hashes = [hashlib.md5(str(i).encode()).hexdigest() for i in range(500)]
    rows = [(i % 3, h) for i, h in enumerate(hashes)]
    df = spark.createDataFrame(rows, "load_batch int, md5_hash string")
    got = {r.md5_hash: r.dim_id for r in number_rows(df, "md5_hash", start).collect()}
    assert got == {h: start + i + 1 for i, (_, h) in enumerate(sorted(rows))}


def test_late_files_of_a_loaded_run_are_loaded(spark):
    whole = sellers(spark, {1: ["a:x", "b:x", "c:x", "a:y"], 2: ["c:z", "d:x"]})
    lake = Lake.fresh(spark, "late_files")
    for part in ("arrival_no = 1", "arrival_no in (2, 3)", "load_batch = 2", "arrival_no <= 4", "arrival_no > 0"):
        got = load_with_archive(lake, SELLERS, whole.where(part))
        assert got.where(part).count() == whole.where(part).count()
    once = load_with_archive(Lake.fresh(spark, "one_pass"), SELLERS, whole)
    pick = ["arrival_no", "seller_id", "route"]
    assert sorted(map(tuple, got.select(pick).collect())) == sorted(map(tuple, once.select(pick).collect()))


def test_blank_keys_are_one_key(spark):
    rows = [(" ", "1", None, None, 1, 1), ("", "2", None, None, 2, 2)]
    got = load_with_archive(Lake.fresh(spark, "blank_keys"), SELLERS, spark.createDataFrame(rows, SELLERS.raw_schema()))
    assert [(r.seller_id, r.route) for r in got.orderBy("arrival_no").collect()] == [("", "stage"), ("", "archive")]


def test_loads_leave_the_stage_where_it_is(spark):
    """A later load joins the staged keys and archived fingerprints without shuffling them."""
    lake = Lake.fresh(spark, "dealt_by_key")
    load_with_archive(lake, SELLERS, sellers(spark, {1: ["a:x", "b:y", "a:z"]}))
    names = table_names(SELLERS)
    stage, archive = (lake.table(names[t]) for t in ("stage", "archive"))
    prepared = lake.table(names["routes"]).drop("route")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plan = route_rows(prepared, stage, archive, SELLERS.keys)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    lines = plan.splitlines()

    def above(at):
        """Names of the operators over a scan, up to the join that it feeds."""
        depth = len(lines[at]) - len(lines[at].lstrip(" :+-"))
        for line in reversed(lines[:at]):
            here = len(line) - len(line.lstrip(" :+-"))
            if here < depth:
                depth = here
                yield line.lstrip(" :+-").split()[0]
                if "Join" in line:
                    return

    scans = [i for i, line in enumerate(lines) if "FileScan" in line and "Bucketed: true" in line]
    assert {next(t for t in ("stage", "archive") if f"sellers_{'duplicate_' * (t == 'archive')}{t}" in lines[i]) for i in scans} == {"stage", "archive"}
    assert all("Exchange" not in list(above(i)) for i in scans)


def test_staged_rows_are_written_without_a_shuffle(spark, monkeypatch):
    """Rows are shuffled when they are routed, and not again to fill the stage; readers still find them by bucket."""
    lake = Lake.fresh(spark, "staged_in_place")
    names = table_names(SELLERS)
    plans = {}
    write = Lake.overwrite_runs

    def watched(self, df, table):
        plans[table] = df._jdf.queryExecution().executedPlan().toString()
        write(self, df, table)

    monkeypatch.setattr(Lake, "overwrite_runs", watched)
    load_with_archive(lake, SELLERS, sellers(spark, {1: ["a:x", "b:y", "a:z"], 2: ["c:x", "b:y"]}))
    assert "Exchange" in plans[names["routes"]] and "Exchange" not in plans[names["stage"]]
    stage = lake.table(names["stage"])
    assert {k: stage.where(F.col("seller_id") == k).count() for k in "abcd"} == {"a": 1, "b": 1, "c": 1, "d": 0}
