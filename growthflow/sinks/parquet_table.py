"""A keyed table stored as a plain Parquet directory."""

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit

from growthflow.files import Folder
from growthflow.operators.keys import KEYS_PER_LIST, Probe, first_per_key
from growthflow.schemas import TableSpec
from growthflow.sinks.keyed_table import KeyedTable
from growthflow.sources.folder import parquet_relation

# Spark ignores directories with a leading underscore, so these are not read along with commits.
_COMPACTED = "_compacted"
_MERGED = "_merged"
_KEYS = "_keys"

# Sizes of the commit ranges to merge. Even the largest covers only days of data, so a merge
# never blocks a stream for long.
MERGED_RUNS = (4096, 512, 64, 8)


class ParquetTable(KeyedTable):
    """A Parquet directory with one ``commit=N`` partition per write.

    Writes are staged and then renamed into place, so they are atomic to readers. Existing files
    are never modified or deleted. The file system must support atomic directory renames.

    Three kinds of data are read in place of individual commits, which avoids listing those commits:

    - ``base`` points to existing Parquet data that seeds the table as commit 0.
    - ``_merged/FIRST-LAST`` holds a range of commits sorted by key. The write that completes a
      range merges it, so a read opens only a few dozen directories after thousands of writes.
    - ``_compacted/N`` is a snapshot of the table, or of its changed partitions, as of commit N.
    """

    def __init__(
        self, spark: SparkSession, spec: TableSpec, path: str, base: str | None = None
    ) -> None:
        super().__init__(spark, spec)
        _configure_reads(spark)
        self.path = path
        self._base = base
        self._folder = Folder(spark, path)
        self._copy: str | None = None
        self._parts = {} if base is None else {"": base}
        self._listed: dict[tuple[str, ...], DataFrame] = {}

    def last_commit(self) -> int:
        """Return the latest commit number, or 0 if there are no commits.

        Commit numbers are contiguous, so an exponential search avoids a directory listing.
        """
        latest_commit, step = self.compacted_up_to(), 1
        while step:
            if self._folder.has(_partition_dir(latest_commit + step)):
                latest_commit = latest_commit + step
                step = step * 2
            else:
                step //= 2
        return latest_commit

    def compacted_up_to(self) -> int:
        """Return the last commit included in a compacted snapshot, or 0 if there is none."""
        return self._start()[0]

    def is_blank(self) -> bool:
        return self._base is None and self.last_commit() == 0

    def read(self) -> DataFrame:
        return self.read_with_commit().drop("commit")

    def keys(self) -> DataFrame:
        """Return the keys. Snapshot partitions are not sorted by key, so each has a sorted index."""
        if self.spec.revisable:
            return super().keys()
        commit, partitions = self._start()
        key_paths = [
            f"{path.removesuffix(name)}{_KEYS}/{name}" if name else path
            for name, path in partitions.items()
        ]
        source_dfs = self._read_fixed(key_paths), self.written_after(commit)
        return DataFrame.union(*[df.select(*self.spec.key) for df in source_dfs])

    def count(self) -> int:
        """Return the row count, using only Parquet footers unless the table supports upserts."""
        if self.spec.revisable:
            return super().count()
        commit, partitions = self._start()
        merged_paths, unmerged_paths = self._commit_paths(commit, self.last_commit())
        reader = _count_pushdown_session(self.spark).read.schema(self.spec.ddl)
        path_groups = [
            paths
            for paths in (partitions.values(), merged_paths + unmerged_paths)
            if paths
        ]
        return sum(reader.parquet(*paths).count() for paths in path_groups)

    def read_with_commit(self) -> DataFrame:
        """Return the current rows with the ``commit`` number that wrote each."""
        return self._current(self.history())

    def history(self) -> DataFrame:
        """Return all row versions, including superseded ones, with their ``commit`` numbers."""
        commit, partitions = self._start()
        return self._on_top(
            list(partitions.values()), commit, self.written_after(commit)
        )

    def starting_rows(self) -> DataFrame:
        """Return the base or compacted snapshot rows, which :meth:`stream` may not emit."""
        return self._read_fixed(list(self._start()[1].values()))

    def written_after(self, commit: int) -> DataFrame:
        """Return the rows written after the given commit, with their ``commit`` numbers."""
        return self._read_commits(commit, self.last_commit())

    def newest_write(self) -> DataFrame:
        """Return the rows of the latest commit, or an empty DataFrame if there are no commits."""
        latest_commit = self.last_commit()
        return self._read_commits(max(latest_commit - 1, 0), latest_commit)

    def latest(self, column: str) -> int | None:
        """Return a counter column's maximum in the latest commit, or ``None`` without commits."""
        return (
            self.newest_write().agg(F.max(column)).first()[0]
            if self.last_commit()
            else None
        )

    def lookup(self, probe: Probe) -> DataFrame:
        """Return the current rows that match a probe on a subset of the key columns."""
        return self._current(probe.hits(self.history())).drop("commit")

    def stream(self) -> DataFrame:
        """Read the committed rows as a stream."""
        reader = self.spark.readStream.schema(self.spec.ddl)
        return reader.option("recursiveFileLookup", True).parquet(self.path)

    def sql_relation(self) -> str:
        if self.spec.revisable:
            raise ValueError(
                f"Plain SQL would also show the replaced rows of {self.spec.name}."
            )
        commit, partitions = self._start()
        if self.last_commit() == commit:
            # Querying a directory in SQL requires at least one file to infer the schema from.
            self._write(self._no_rows(), keep_empty=True)
        select_sql = f"SELECT {', '.join(self.spec.columns)} FROM"
        incremental_sql = (
            f"{select_sql} {parquet_relation(self.path)} WHERE commit > {commit}"
        )
        snapshot_queries = [
            f"{select_sql} {parquet_relation(path)}" for path in partitions.values()
        ]
        return f"({' UNION ALL '.join([incremental_sql, *snapshot_queries])})"

    def upsert(self, df: DataFrame) -> int:
        """Upsert rows by key and return the number written."""
        if not self.spec.revisable:
            raise ValueError(f"Rows of {self.spec.name} cannot be replaced.")
        return self.append(df)

    def compact(
        self,
        write_fn: Callable[[DataFrame, str], None],
        partition_expr: Column | None = None,
        again: Collection[str] = (),
    ) -> None:
        """Compact the current rows into a snapshot that serves subsequent reads.

        Other jobs may write concurrently. If ``write_fn`` fails, or nothing has changed since
        the last snapshot, the table is left unchanged.

        Args:
            write_fn: Writes a DataFrame to a path.
            partition_expr: Each row's ``NAME=VALUE`` directory, if ``write_fn`` partitions its output.
                Only partitions with new rows are then rewritten. Pass it on every call or on none.
            again: Partitions to rewrite even if they have no new rows.
        """
        snapshot_commit, partitions = self._start()
        if again and self.last_commit() == snapshot_commit:
            self._write(self._no_rows(), keep_empty=True)
        commit = self.last_commit()
        snapshots_dir = Folder(self.spark, f"{self.path}/{_COMPACTED}")
        if snapshots_dir.has(_pad_commit(commit)):
            return
        incremental_df = self._read_commits(snapshot_commit, commit)
        if partition_expr is not None:
            changed = {
                "",
                *again,
                *incremental_df.agg(collect_set(partition_expr)).first()[0],
            }
            partitions = {
                name: path for name, path in partitions.items() if name in changed
            }
        df = self._current(
            self._on_top(list(partitions.values()), snapshot_commit, incremental_df)
        ).drop("commit")
        with snapshots_dir.staging() as staging_dir:
            write_fn(df, staging_dir)
            if partition_expr is not None:
                self._finish_parts(
                    staging_dir, replaced=[name for name in partitions if name]
                )
            snapshots_dir.publish_folder(staging_dir, _pad_commit(commit))

    def _finish_parts(self, staging_dir: str, replaced: Sequence[str]) -> None:
        """Write a sorted key index per new partition, and placeholders for emptied partitions."""
        written_partitions = Folder(self.spark, staging_dir).names("*=*")
        if written_partitions:
            partition_col = written_partitions[0].partition("=")[0]
            keys_df = self.spark.read.parquet(staging_dir).select(
                partition_col, *self.spec.key
            )
            keys_df.orderBy(*keys_df.columns).write.partitionBy(partition_col).parquet(
                f"{staging_dir}/{_KEYS}"
            )
        for name in set(replaced) - set(written_partitions):
            for subdir in (name, f"{_KEYS}/{name}"):
                self._no_rows().write.parquet(f"{staging_dir}/{subdir}")

    def _start(self) -> tuple[int, dict[str, str]]:
        """Return the snapshot's commit number and the path of each partition as of that commit.

        Unpartitioned data is keyed by the empty string. Each partition maps to its latest snapshot.
        """
        latest_snapshot = self._folder.last(f"{_COMPACTED}/[0-9]*")
        if latest_snapshot != self._copy:
            snapshots_dir = f"{self.path}/{_COMPACTED}"
            subdirs = Folder(self.spark, snapshots_dir).names("[0-9]*/*=*") or [
                latest_snapshot
            ]
            visible_dirs = [
                name for name in subdirs if name.partition("/")[0] <= latest_snapshot
            ]
            self._parts = {
                name.partition("/")[2]: f"{snapshots_dir}/{name}"
                for name in visible_dirs
            }
            self._copy = latest_snapshot
        return int(latest_snapshot or 0), self._parts

    def _on_top(
        self, paths: Sequence[str], commit: int, incremental_df: DataFrame
    ) -> DataFrame:
        if not paths:
            return incremental_df
        return (
            self._read_fixed(paths)
            .withColumn("commit", lit(commit))
            .unionByName(incremental_df)
        )

    def _read_fixed(self, paths: Sequence[str]) -> DataFrame:
        """Read base or snapshot data. It is immutable, so the file listing is reused across batches."""
        if not paths:
            return self._no_rows()
        if tuple(paths) not in self._listed:
            df = self.spark.read.schema(self.spec.ddl).parquet(*paths)
            self._listed = {tuple(paths): df.select(*self.spec.columns)}
        return self._listed[tuple(paths)]

    def _commit_paths(self, after: int, last: int) -> tuple[list[str], list[str]]:
        """Return merged and unmerged paths for commits ``(after, last]``, preferring larger ranges."""
        merged_paths, unmerged_paths = [], []
        while after < last:
            candidate_sizes = (
                n for n in MERGED_RUNS if after % n == 0 and after + n <= last
            )
            if size := next(
                (
                    n
                    for n in candidate_sizes
                    if self._folder.has(_merged_range_path(after, n))
                ),
                None,
            ):
                merged_paths.append(f"{self.path}/{_merged_range_path(after, size)}")
            else:
                unmerged_paths.append(f"{self.path}/{_partition_dir(after + 1)}")
            after += size or 1
        return merged_paths, unmerged_paths

    def _read_commits(self, after: int, last: int) -> DataFrame:
        merged_paths, unmerged_paths = self._commit_paths(after, last)
        df = self._no_rows().withColumn("commit", lit(0))
        for paths, options in (
            (merged_paths, {}),
            (unmerged_paths, {"basePath": self.path}),
        ):
            if paths:
                reader = self.spark.read.schema(f"{self.spec.ddl}, commit int").options(
                    **options
                )
                df = df.unionByName(reader.parquet(*paths))
        return df

    def _current(self, history: DataFrame) -> DataFrame:
        max_versions = (
            self.last_commit() + (self._base is not None) if self.spec.revisable else 1
        )
        return (
            first_per_key(history, self.spec.key, -col("commit"))
            if max_versions > 1
            else history
        )

    def _write(self, df: DataFrame, keep_empty: bool = False) -> int:
        observation = Observation()
        with self._folder.staging() as staging_dir:
            df.observe(observation, F.count("*").alias("rows")).write.parquet(
                staging_dir
            )
            row_count = observation.get["rows"]
            if row_count or keep_empty:
                self._merge_up_to(self._commit(staging_dir))
        return row_count

    def _commit(self, staging_dir: str) -> int:
        commit = self.last_commit() + 1
        while not self._folder.publish_folder(staging_dir, _partition_dir(commit)):
            commit += 1
        return commit

    def _merge_up_to(self, commit: int) -> None:
        """Merge the largest eligible commit range that ends at ``commit``, if any.

        A range left unmerged by a crash is read from its inputs until a larger merge covers it.
        """
        num_uncompacted = commit - self.compacted_up_to()
        if size := next(
            (n for n in MERGED_RUNS if commit % n == 0 and n <= num_uncompacted), None
        ):
            df = self._read_commits(commit - size, commit)
            merged_dir = Folder(self.spark, f"{self.path}/{_MERGED}")
            with merged_dir.staging() as staging_dir:
                df.orderBy(*self.spec.key, "commit").write.parquet(staging_dir)
                self._folder.publish_folder(
                    staging_dir, _merged_range_path(commit - size, size)
                )


def _configure_reads(spark: SparkSession) -> None:
    """Tune two settings that affect only read performance, unless the session already sets them.

    By default, a long IN filter on keys is pushed down only as a min/max range, and a stream lists
    the table in every micro-batch with one task per commit.
    """
    parallelism = max(spark.sparkContext.defaultParallelism, 16)
    defaults = {
        "spark.sql.parquet.pushdown.inFilterThreshold": KEYS_PER_LIST,
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism,
    }
    for name, value in defaults.items():
        spark.conf.set(name, spark.conf.get(name, str(value)))


def _count_pushdown_session(spark: SparkSession) -> SparkSession:
    """Return a copy of the session that pushes counts down to Parquet footers.

    Aggregate pushdown requires the DataSource V2 reader, which must not be enabled for other reads.
    """
    session = spark.newSession()
    inherited_conf = dict(spark.conf.getAll.items() - session.conf.getAll.items())
    pushdown_conf = {
        "spark.sql.sources.useV1SourceList": "",
        "spark.sql.parquet.aggregatePushdown": True,
    }
    for name, value in (inherited_conf | pushdown_conf).items():
        session.conf.set(name, value)
    return session


def _pad_commit(commit: int) -> str:
    return f"{commit:09d}"


def _partition_dir(commit: int) -> str:
    return f"commit={_pad_commit(commit)}"


def _merged_range_path(after: int, size: int) -> str:
    return f"{_MERGED}/{_pad_commit(after + 1)}-{_pad_commit(after + size)}"
