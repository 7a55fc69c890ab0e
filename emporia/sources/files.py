"""Landed extract files: header CSV and JSON arrays of flat records.

Both readers return the declared raw shape (business columns as text, the
landing columns as integers) whatever the file looked like: CSV columns are
matched by stripped header name, JSON keys by name, and missing ones read as
NULL.  Landed runs sit in folders named ``run=<n>``, so one scan of the
landing folder sees every run and a filter on ``run`` reads only that folder.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporia.functions.cleaning import WHITE_SPACE
from emporia.sources.lake import settled
from emporia.specs import DatasetSpec

RUN = "run"
SPLITS = pa.schema([("file", pa.string()), ("start", pa.int64()), ("quotes", pa.int64()), ("header", pa.string())])
RECORDS = ["file", "start", "record", "continues", "open", "first"]


def _with_run(schema: T.StructType) -> T.StructType:
    return T.StructType(schema.fields + [T.StructField(RUN, T.IntegerType())])


def read_json_runs(spark: SparkSession, folder: str, spec: DatasetSpec, split_bytes: int = 64 << 20) -> DataFrame:
    """Every landed JSON-array file under ``folder``, with its ``run`` number.

    Each file holds one JSON array of flat objects.  A run with a file larger
    than ``split_bytes`` is read in splits by several tasks; else a file is one
    task.  An empty array yields no rows.  The files of a run may lie in further
    folders (``part=<n>``) below its own.
    """
    runs: dict[int, int] = {}
    for file, size in _file_sizes(spark, folder):
        run = int(re.search(rf"/{RUN}=(\d+)/", file)[1])
        runs[run] = max(size, runs.get(run, 0))
    large = [run for run, size in runs.items() if size > split_bytes]
    shape = _with_run(spec.raw_schema())
    whole = spark.read.schema(shape).option("multiLine", True).option("mode", "FAILFAST").json(folder).select(*shape.fieldNames())
    # A filter on the run leaves only that run's part to be read.
    parts = [
        json_records(spark, f"{folder}/{RUN}={run}", spec, split_bytes).withColumn(RUN, F.lit(run)) for run in sorted(large)
    ]
    return reduce(DataFrame.unionByName, parts, whole.where(~F.col(RUN).isin(large)) if large else whole)


def read_json_extract(spark: SparkSession, path: str, spec: DatasetSpec, split_bytes: int = 64 << 20) -> DataFrame:
    """One landed JSON-array extract (a file or folder) in the declared shape, large files in splits."""
    if any(size > split_bytes for _, size in _file_sizes(spark, path)):
        return json_records(spark, path, spec, split_bytes)
    return spark.read.schema(spec.raw_schema()).option("multiLine", True).option("mode", "FAILFAST").json(path)


def _file_sizes(spark: SparkSession, path: str) -> list[tuple[str, int]]:
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    return [tuple(r) for r in files.select("path", "length").collect()]


def json_records(spark: SparkSession, path: str, spec: DatasetSpec, split_bytes: int) -> DataFrame:
    """The flat objects of JSON arrays, whose files are read in splits that end at any closing brace.

    Braces within texts are told apart by the quotes before them.
    """
    records, _ = split_records(spark, path, split_bytes, "}")
    texts = F.regexp_replace("record", r"^[\s,\[\ufeff]+", "")
    is_object = ~F.col("record").rlike(r"^[\s\]]*$")  # and not the end of the array
    value = F.from_json(F.concat("record", F.lit("}")), spec.raw_schema(), {"mode": "FAILFAST"})
    # Spark may parse before it filters, so the parser is guarded too.  With inline() a record
    # is parsed once, however many values later filters look at.
    return records.select(texts.alias("record")).where(is_object).select(F.inline(F.array(F.when(is_object, value))))


def csv_cells(reader: DataFrameReader, path: str, columns: int) -> DataFrame:
    """The cells ``_0``, ``_1``, ... of each CSV record, headers included, and its ``_file``; missing ones are NULL.

    The schema has one column more than is read.  The parser then fills short
    records up itself; otherwise Spark handles each of them as malformed and
    raises an error for every missing cell, which takes most of the read's time.
    """
    cells = [f"_{i}" for i in range(columns)]
    return (
        reader.schema(T.StructType([T.StructField(c, T.StringType()) for c in [*cells, "_unread"]]))
        .option("multiLine", True)
        .option("columnPruning", True)
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .option("recursiveFileLookup", True)
        .csv(path)
        .select(*cells, F.col("_metadata.file_path").alias("_file"))
    )


def read_csv_extract(
    spark: SparkSession, path: str, spec: DatasetSpec, empty: str | None = None, max_columns: int = 100
) -> DataFrame:
    """Landed header CSV files (one, or all under a folder) in the declared shape.

    Every file is read by its own header, so files may order their columns
    differently, lack some (they read as NULL) or bring further ones (ignored).
    Header names are stripped, also of a byte-order mark and of quotes left
    around them.  Quoted fields may hold doubled quotes and line breaks, so a
    file is one task and many files spread over the cluster.  An empty field
    reads as ``empty``; a header-only file yields no rows.  ``max_columns``
    is the most columns that a file may have; a wider one fails the read.
    """
    names = spec.raw_schema().fieldNames()
    rows = csv_cells(spark.read, path, max_columns + 1)

    def by_header(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, places = None, {}
        for batch in batches:
            files = batch.column("_file").to_numpy(zero_copy_only=False)
            starts = [0, *(np.flatnonzero(files[1:] != files[:-1]) + 1), len(files)] if len(files) else []
            for start, end in zip(starts, starts[1:]):
                part = batch.slice(start, end - start)
                if files[start] != file:  # a task reads its files whole and in order: this row is a header
                    file = files[start]
                    header = [part.column(i)[0].as_py() or "" for i in range(max_columns + 1)]
                    if header.pop():
                        raise ValueError(f"{file} has more than {max_columns} columns: pass a higher max_columns")
                    places = {h.strip().lstrip("\ufeff").strip().strip('"').strip(): i for i, h in enumerate(header)}
                    part = part.slice(1)
                columns = []
                for name in names:
                    column = part.column(places[name]) if name in places else pa.nulls(part.num_rows, pa.string())
                    columns.append(column.fill_null(empty) if name in places and empty is not None else column)
                yield pa.RecordBatch.from_arrays(columns, names)

    texts = rows.mapInArrow(by_header, T.StructType([T.StructField(n, T.StringType()) for n in names]))
    return texts.select(
        *[
            F.col(f.name) if isinstance(f.dataType, T.StringType) else F.trim(f.name).try_cast(f.dataType).alias(f.name)
            for f in spec.raw_schema().fields
        ]
    )


def steady_session(spark: SparkSession, split_bytes: int) -> SparkSession:
    """A session whose scans cut the same files at the same places however large the cluster is."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            session.conf.set(key, value)
    session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    session.conf.set("spark.sql.files.minPartitionNum", 64)
    return session


def parts_by_split(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[str, int], pa.Array]]:
    """Runs of lines of one file split, as ``((file, start), lines)`` in the order of the file."""
    for batch in batches:
        files, starts = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("file", "start"))
        cuts = np.flatnonzero((files[1:] != files[:-1]) | (starts[1:] != starts[:-1])) + 1
        for a, b in zip([0, *cuts], [*cuts, len(files)]):
            if b > a:
                yield (files[a], int(starts[a])), batch.column("value").slice(a, b - a)


def count_quotes(lines: pa.Array, separator: str) -> pa.Array:
    """The quotes in each line that open or close a text: in JSON, whose records end with a brace, not escaped ones."""
    return pc.count_substring(pc.replace_substring_regex(lines, r"\\.", "") if separator == "}" else lines, '"')


def quotes_and_header(batches: Iterator[pa.RecordBatch], separator: str) -> Iterator[pa.RecordBatch]:
    """The number of quotes in each split, and the first record of each CSV file."""
    quotes: dict[tuple[str, int], int] = {}
    headers: dict[tuple[str, int], str] = {}
    for split, lines in parts_by_split(batches):
        if separator == "\n" and split[1] == 0 and headers.get(split, '"').count('"') % 2:
            for line in lines.to_pylist():
                headers[split] = f"{headers[split]}\n{line}" if split in headers else line
                if headers[split].count('"') % 2 == 0:
                    break
        quotes[split] = quotes.get(split, 0) + (pc.sum(count_quotes(lines, separator)).as_py() or 0)
    rows = [{"file": f, "start": s, "quotes": n, "header": headers.get((f, s))} for (f, s), n in quotes.items()]
    yield pa.RecordBatch.from_pylist(rows, SPLITS)


def whole_records(
    batches: Iterator[pa.RecordBatch], inside: set[tuple[str, int]], separator: str
) -> Iterator[pa.RecordBatch]:
    """Join lines to records: a separator between an odd number of quotes and the next belongs to a field.

    ``inside`` names the splits that start within a quoted field.  The part of a
    record at the edge of a split is marked: it ``continues`` an earlier one, or is
    ``open`` and goes on in a later one.
    """
    now, held, continues, first = None, pa.array([], pa.string()), False, False

    def records(lines: pa.Array, starts: np.ndarray, is_open: bool) -> pa.RecordBatch:
        offsets = pa.array([*starts, len(lines)], pa.int32())
        joined = pc.binary_join(pa.ListArray.from_arrays(offsets, lines), separator)
        flags = np.zeros((3, len(starts)), dtype=bool)
        flags[0, 0], flags[1, -1], flags[2, 0] = continues, is_open, first
        file, start = pa.repeat(now[0], len(starts)), pa.repeat(pa.scalar(now[1], pa.int64()), len(starts))
        return pa.RecordBatch.from_arrays([file, start, joined, *map(pa.array, flags)], RECORDS)

    for split, lines in parts_by_split(batches):
        if split != now:
            if len(held):
                yield records(held, np.array([0]), odd)
            now, held, continues, first = split, lines.slice(0, 0), split in inside, split[1] == 0
        lines = pa.concat_arrays([held, lines])
        # Quotes before each line, counted from where a record begins.
        quotes = np.cumsum(count_quotes(lines, separator).to_numpy(zero_copy_only=False)) + continues
        starts = np.append(0, np.flatnonzero(quotes[:-1] % 2 == 0) + 1)
        odd = bool(quotes[-1] % 2)
        if len(starts) > 1:  # the last record may go on in the next batch
            yield records(lines.slice(0, starts[-1]), starts[:-1], False)
            continues = first = False
        held = lines.slice(starts[-1])
    if len(held):
        yield records(held, np.array([0]), odd)


def csv_records(spark: SparkSession, path: str, split_bytes: int) -> tuple[DataFrame, DataFrame]:
    """The records of CSV files below their header (``file``, ``record``), and the headers (``file``, ``header``)."""
    records, splits = split_records(spark, path, split_bytes, "\n")
    return records.where("not first").select("file", "record"), splits.where("start = 0").select("file", "header")


def split_records(spark: SparkSession, path: str, split_bytes: int, separator: str) -> tuple[DataFrame, DataFrame]:
    """The records of text files, which end with a ``separator`` outside of quotes, and the splits that were read.

    ``first`` marks the first record of a file.  Large files are read in splits by several tasks.  A first pass counts quotes:
    their number before a split tells whether it starts within a quoted field.
    Only records that lie across splits are shuffled.
    """
    lines = (
        steady_session(spark, split_bytes)
        .read.option("lineSep", separator)
        .option("recursiveFileLookup", True)
        .text(path)
        .select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"))
    )
    splits = settled(lines.mapInArrow(lambda batches: quotes_and_header(batches, separator), "file string, start long, quotes long, header string"))
    earlier = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    within = splits.withColumn("before", F.sum("quotes").over(earlier)).where("before % 2 = 1").select("file", "start")
    inside = {(file, start) for file, start in within.collect()}  # fewer than the splits that Spark's driver lists
    found = lines.mapInArrow(
        lambda batches: whole_records(batches, inside, separator),
        "file string, start long, record string, continues boolean, open boolean, first boolean",
    )
    records = found.where("not continues and not open").select("file", "record", "first")
    if inside:
        edges = found.where("continues or open")
        in_file = Window.partitionBy("file").orderBy("start", F.desc("continues"))
        edges = edges.withColumn("number", F.sum(F.when(F.col("continues"), 0).otherwise(1)).over(in_file))
        parts = F.array_sort(F.collect_list(F.struct("start", (~F.col("continues")).alias("begins"), "record")))
        mended = edges.groupBy("file", "number").agg(F.array_join(parts["record"], separator).alias("record"), F.max("first").alias("first"))
        records = records.union(mended.select("file", "record", "first"))
    return records, splits


def read_large_csv(
    spark: SparkSession,
    path: str,
    spec: DatasetSpec,
    empty: str | None = None,
    max_columns: int = 100,
    split_bytes: int = 64 << 20,
) -> DataFrame:
    """The rows of :func:`read_csv_extract`, for files too large for one task.

    A file larger than ``split_bytes`` is read by several tasks, also with line breaks
    in its quoted fields.  This takes a first pass over the text, which many small
    files don't need.  Records end with a line feed, with or without a carriage
    return before it.
    """
    records, headers = csv_records(spark, path, split_bytes)
    shape = ", ".join(f"_{i} string" for i in range(max_columns + 1))

    def cells(record: str) -> Column:
        parsed = F.from_csv(F.regexp_replace(record, "\r$", ""), shape, {"multiLine": "true", "escape": '"'})
        return F.array(*[parsed[f"_{i}"] for i in range(max_columns + 1)])

    fields = spec.raw_schema().fields
    too_wide = F.concat("file", F.lit(f" has more than {max_columns} columns: pass a higher max_columns"))
    names = F.when(F.col("names")[max_columns].isNotNull(), F.raise_error(too_wide).cast("array<string>")).otherwise(
        F.transform("names", lambda x: F.btrim(F.btrim(F.btrim(F.coalesce(x, F.lit("")), F.lit("\ufeff" + WHITE_SPACE)), F.lit('"')), F.lit(WHITE_SPACE)))
    )
    places = headers.select("file", cells("header").alias("names")).select("file", names.alias("names"))
    places = places.select("file", *[F.array_position("names", f.name).cast("int").alias(f"at_{f.name}") for f in fields])
    rows = records.where(~F.col("record").isin("", "\r")).select("file", cells("record").alias("cells")).join(places, "file")

    def value(name: str) -> Column:
        place = F.col(f"at_{name}")
        return F.when(place > 0, F.coalesce(F.get("cells", place - 1), F.lit(empty)))

    return rows.select(
        *[
            (value(f.name) if isinstance(f.dataType, T.StringType) else F.trim(value(f.name)).try_cast(f.dataType)).alias(f.name)
            for f in fields
        ]
    )
