"""The lake: catalog tables with explicit locations under one root folder.

Jobs keep their state (stage, final, archive, dimensions, logs) in Parquet
tables registered in the session catalog.  Every table is created with an
explicit ``LOCATION`` under the lake root, so a new session re-attaches to
the same data by running the same ``CREATE TABLE IF NOT EXISTS``: a job that
is stopped and restarted picks up where the files left it.

Incremental tables are partitioned by landing run.  A run is written with
dynamic partition overwrite, which replaces exactly the partitions of the
runs being written, so re-running a run replaces its rows instead of adding
them a second time.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Collection, Sequence
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMPRESSION = "zstd"  # packs fingerprints and ids, which are hexadecimal text, to about half


def workspace_root(spark: SparkSession) -> str:
    """Shared folder for job tables: the cluster's checkpoint folder.

    On a single machine the SQL warehouse folder serves when none is set; on a
    cluster that may be one machine's own disk, so this is an error there.
    """
    root = None
    try:
        root = spark.sparkContext.getCheckpointDir()
    except Exception:
        root = None
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not re.match(r"local(\[|$)", spark.conf.get("spark.master", "local")):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        root = spark.conf.get("spark.sql.warehouse.dir")
    return str(root).rstrip("/")


def settled(df: DataFrame) -> DataFrame:
    """``df``, computed once and from then on read from the shared checkpoint folder."""
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(workspace_root(df.sparkSession))
    return df.checkpoint()


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


class Lake:
    """A set of tables in one catalog database rooted at one folder.

    ``buckets`` is the number of parts into which tables that later loads join by
    key are dealt by that key, by default one for each core of the cluster.  It is
    stored with the first such table and holds for the life of the lake.
    """

    def __init__(self, spark: SparkSession, root: str, database: str, buckets: int | None = None):
        self.spark = spark
        self._wanted_buckets = buckets
        self._buckets: int | None = None
        self._lock = Lock()
        self.root = root.rstrip("/")
        self.database = database
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{self.root}'")

    @classmethod
    def fresh(cls, spark: SparkSession, job: str, root: str | None = None) -> Lake:
        """A new, empty lake for one run of ``job``."""
        tag = uuid.uuid4().hex[:12]
        base = root if root is not None else workspace_root(spark)
        safe = re.sub(r"[^a-z0-9_]", "_", job.lower())
        return cls(spark, f"{base.rstrip('/')}/emporia_lake/{safe}_{tag}", f"{safe}_{tag}")

    @property
    def buckets(self) -> int:
        with self._lock:  # loads that run at the same time share a lake
            if self._buckets is None:
                path = f"{self.root}/bucket_count"
                wanted = self._wanted_buckets or self.spark.sparkContext.defaultParallelism
                self.spark.range(0, 1, 1, 1).select(F.lit(wanted).alias("buckets")).write.mode("ignore").parquet(path)
                self._buckets = self.spark.read.schema("buckets int").parquet(path).first()["buckets"]
            return self._buckets

    def name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def location(self, table: str) -> str:
        return f"{self.root}/{table}"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{table}")

    def ensure(
        self, table: str, schema: T.StructType, partition_by: tuple[str, ...] = (), cluster_by: tuple[str, ...] = ()
    ) -> None:
        """Create the table if it is missing (or re-attach to its files).

        A table with ``cluster_by`` joins on these columns without being shuffled.
        """
        parts = f" OPTIONS ('compression' '{COMPRESSION}'"
        if partition_by:
            # Overwrites of a partitioned table replace only the partitions
            # written, whatever the session's default overwrite mode is.
            parts += f", 'partitionOverwriteMode' 'dynamic') PARTITIONED BY ({', '.join(partition_by)})"
        else:
            parts += ")"
        if cluster_by:
            parts += f" CLUSTERED BY ({', '.join(cluster_by)}) INTO {self.buckets} BUCKETS"
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name(table)} ({_ddl(schema)}) USING parquet"
            f"{parts} LOCATION '{self.location(table)}'"
        )

    def clone_schema(self, source: str, table: str) -> None:
        """Create an empty table shaped like ``source`` (same partitioning)."""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name(table)} LIKE {self.name(source)} "
            f"LOCATION '{self.location(table)}'"
        )

    def add_columns(self, table: str, columns: T.StructType) -> None:
        """Add columns in place; existing rows read NULL and no file is rewritten."""
        present = set(self.columns(table))
        missing = [f for f in columns.fields if f.name not in present]
        if missing:
            self.spark.sql(f"ALTER TABLE {self.name(table)} ADD COLUMNS ({_ddl(T.StructType(missing))})")

    def table(self, table: str) -> DataFrame:
        return self.spark.table(self.name(table))

    def columns(self, table: str) -> list[str]:
        return self.table(table).columns

    def append(self, df: DataFrame, table: str) -> None:
        """Append rows; columns are matched to the table by name."""
        df.select(*self.columns(table)).write.insertInto(self.name(table))
        self._refresh(table)

    def append_values(self, rows: Sequence[tuple], table: str) -> None:
        """Append a few rows of plain values in one file, so that all of them count or none."""
        fields = self.table(table).schema.fields
        values = F.array(*[F.struct(*[F.lit(x).cast(f.dataType).alias(f.name) for x, f in zip(row, fields)]) for row in rows])
        self.append(self.spark.range(0, 1, 1, 1).select(F.inline(values)), table)

    def overwrite_runs(self, df: DataFrame, table: str) -> None:
        """Replace the partitions present in ``df`` and leave the others.

        A run of which ``df`` has no rows keeps its old ones: see :meth:`overwrite_run`.
        """
        df.select(*self.columns(table)).write.insertInto(self.name(table), overwrite=True)
        self._refresh(table)

    def empty_runs(self, table: str, runs: Collection[int]) -> None:
        """Take the rows of ``runs`` out of a table that is partitioned by run."""
        if not runs:
            return
        *rest, run = self.table(table).schema.fields
        nulls = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in rest)
        held = self.table(table).select(run.name).where(F.col(run.name).isin(list(runs))).distinct().collect()
        for (number,) in held:
            self.spark.sql(f"INSERT OVERWRITE {self.name(table)} PARTITION (`{run.name}` = {number}) SELECT {nulls} WHERE false")
        if held:
            self._refresh(table)

    def overwrite_run(self, df: DataFrame, table: str, run: int) -> None:
        """Replace what ``table`` holds of ``run`` by ``df``, also when ``df`` has no rows.

        ``df`` is read twice, so it should come from a table.
        """
        if df.isEmpty():
            self.empty_runs(table, [run])
        else:
            self.overwrite_runs(df, table)

    def replace(self, df: DataFrame, table: str) -> None:
        """Replace a whole table with ``df`` (a warehouse rebuild).

        ``df`` must not read from the table it replaces.
        """
        (
            df.write.mode("overwrite")
            .format("parquet")
            .option("compression", COMPRESSION)
            .option("path", self.location(table))
            .saveAsTable(self.name(table))
        )
        self._refresh(table)

    def _folders(self, table: str) -> tuple[str, str]:
        """The folder that holds the table's rows now, and its spare one (see :meth:`swap`)."""
        described = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name(table)}").where("col_name = 'Location'").collect()
        home, spare = self.location(table), f"{self.location(table)}_spare"
        return (spare, home) if described[-1]["data_type"].endswith("_spare") else (home, spare)

    def swap(self, df: DataFrame, table: str) -> None:
        """Replace the rows of a table without partitions by ``df``, which may be read from the table.

        The rows are written to the table's spare folder, which the table then
        points to, so readers find the old rows or the new ones.
        """
        _, spare = self._folders(table)
        df.select(*self.columns(table)).write.mode("overwrite").parquet(spare, compression=COMPRESSION)
        self.spark.sql(f"ALTER TABLE {self.name(table)} SET LOCATION '{spare}'")
        self._refresh(table)

    def empty_spare(self, table: str) -> None:
        """Take out the rows that the table held before the last swap."""
        self.table(table).limit(0).write.mode("overwrite").parquet(self._folders(table)[1])

    def _refresh(self, table: str) -> None:
        """See the new files also when another session wrote them, as a stream's micro-batch does."""
        self.spark.catalog.refreshTable(self.name(table))
