"""Trace job: from raw build syscall logs to the files a build really read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from srcprov.operators import origins
from srcprov.operators import trace as ops
from srcprov.session import materialize
from srcprov.sources.tables import Tables


class TraceJob:
    """Intermediate results of one folder's traces, built lazily and shared."""

    def __init__(self, spark: SparkSession, folder: str):
        t = Tables(spark, folder)
        self.lines = t.trace_lines
        self.runs = t.trace_runs
        self._cache: dict[str, DataFrame] = {}

    def _get(self, name, build):
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    @property
    def events(self) -> DataFrame:
        return self._get("events", lambda: materialize(ops.parse_trace(self.lines)))

    @property
    def calls(self) -> DataFrame:
        return self._get("calls", lambda: materialize(ops.completed_calls(self.events)))

    @property
    def moves(self) -> DataFrame:
        return self._get("moves", lambda: materialize(ops.renames(self.calls, self.cwd)))

    @property
    def tree(self) -> DataFrame:
        return self._get("tree", lambda: ops.process_tree(self.events))

    @property
    def cwd(self) -> DataFrame:
        return self._get("cwd", lambda: materialize(ops.carry_cwd(self.events, self.runs, self.calls)))

    @property
    def kinds(self) -> DataFrame:
        return self._get("kinds", lambda: materialize(ops.open_kinds(self.calls, self.runs)))

    @property
    def created(self) -> DataFrame:
        return self._get("created", lambda: ops.ignored_paths(self.events, self.runs, self.cwd, self.kinds, self.moves))

    @property
    def inputs(self) -> DataFrame:
        return self._get("inputs", lambda: ops.build_inputs(
            self.kinds, ops.dir_marks(self.calls, self.cwd, self.kinds), self.created, self.runs))

    @property
    def sources(self) -> DataFrame:
        return self._get("sources", lambda: ops.output_sources(
            self.kinds, ops.line_lives(self.lines), self.moves, self.inputs, self.created))


def read_trace(spark: SparkSession, folder: str) -> DataFrame:
    """Trace lines with a result or an interrupted call."""
    return ops.read_trace(Tables(spark, folder).trace_lines)


def parse_trace(spark: SparkSession, folder: str) -> DataFrame:
    """Structured syscall events."""
    return TraceJob(spark, folder).events.drop("pid_key")


def pid_lives(spark: SparkSession, folder: str) -> DataFrame:
    """Incarnations of every pid."""
    return ops.pid_lives(Tables(spark, folder).trace_lines)


def pair_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Interrupted calls joined with their resumed halves."""
    return ops.pair_calls(TraceJob(spark, folder).events).select(
        "trace_id", "pid", "start_line", "end_line", "call", "arg", "flags", "ret", "resolved")


def process_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Parent and depth of every traced child process."""
    return TraceJob(spark, folder).tree


def top_pid(spark: SparkSession, folder: str) -> DataFrame:
    """Pid of each trace's top process where a line reveals it."""
    job = TraceJob(spark, folder)
    return ops.top_pid(job.lines, job.events, job.tree)


def carry_cwd(spark: SparkSession, folder: str) -> DataFrame:
    """Working directory of each parsed line's process."""
    return TraceJob(spark, folder).cwd.select("trace_id", "line_no", "pid", "cwd")


def open_kinds(spark: SparkSession, folder: str) -> DataFrame:
    """Successful opens classified as DIR, CREATE or OPEN."""
    return TraceJob(spark, folder).kinds.select("trace_id", "line_no", "path", "kind", "in_base")


def normalize_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Open arguments resolved against the cwd and cleaned."""
    job = TraceJob(spark, folder)
    return ops.normalize_paths(job.events, job.cwd)


def ignored_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Files created by the build, following renames."""
    return TraceJob(spark, folder).created


def failed_opens(spark: SparkSession, folder: str) -> DataFrame:
    """Paths looked for and never found."""
    job = TraceJob(spark, folder)
    return ops.failed_opens(job.events, job.lines, job.calls)


def trace_build_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """Pre-existing source files each build read."""
    return TraceJob(spark, folder).inputs


def output_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The source files that each created file was made from."""
    return TraceJob(spark, folder).sources


def trace_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One monitoring row per build trace."""
    job = TraceJob(spark, folder)
    return ops.trace_summary(job.runs, job.lines, ops.fork_edges(job.events), job.kinds, job.inputs, job.created)


def build_origins(spark: SparkSession, folder: str) -> DataFrame:
    """Packages and trust of the source files that went into each build."""
    t = Tables(spark, folder)
    return origins.build_origins(TraceJob(spark, folder).inputs, t.trace_runs, t.file_versions, t.known_files,
                                 t.package_origins, t.trust_settings)


def write_build_inputs(inputs: DataFrame, out: str) -> None:
    """Store build inputs partitioned by trace, one folder per trace, in path order.

    Range partitioning on (trace_id, path) lets a large trace be written by
    many tasks instead of one.
    """
    (inputs.repartitionByRange("trace_id", "path").sortWithinPartitions("trace_id", "path")
     .write.mode("overwrite").partitionBy("trace_id").parquet(out))


def write_manifest(manifest: DataFrame, out: str) -> None:
    """Store the build-input manifest as one table."""
    manifest.write.mode("overwrite").parquet(out)


def source_tree_from_history(file_versions: DataFrame) -> DataFrame:
    """Each project's source tree listing taken from its stored file paths."""
    return file_versions.select("project", "filepath").distinct()


def build_manifest(inputs: DataFrame, runs: DataFrame, tree: DataFrame) -> DataFrame:
    """Manifest of build inputs that exist as files in the listing of their trace's project."""
    return ops.build_manifest(inputs.join(runs.select("trace_id", "project"), "trace_id"), tree)
