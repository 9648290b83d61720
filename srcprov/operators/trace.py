"""Build syscall traces: parsing, process tree, working directories, build inputs.

A trace is a ``strace -f -y`` log: one row per line with ``line_no`` giving
file order.  Lines of the top process carry no prefix, others start
``[pid N]``; the top process is pid key 0.  Every step is relational: a
regex projection, windows or aggregates per (trace, process), and two small
fixpoint loops (process tree depth, rename chains).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from srcprov.functions import paths
from srcprov.functions.iterate import CHANGED, fixpoint
from srcprov.functions.moves import place_from, running_moves
from srcprov.functions.ordered import last_before, neighbours, running_sums
from srcprov.session import materialize

# System calls the trace jobs understand.
CALLS = ["open", "openat", "chdir", "fchdir", "getcwd", "rename", "clone", "vfork"]
OPEN_CALLS = ["open", "openat"]
FORK_CALLS = ["clone", "vfork"]

PREFIX = r"^\[pid\s+([0-9]+)\]\s*"
# possessive groups: a path may have thousands of characters, and each would cost a stack frame
QUOTED = r'"((?:[^"\\]++|\\.)*+)"'
RESUMED = r"^<\.\.\. ([A-Za-z0-9_]+) resumed>"
CALL = r"^([A-Za-z0-9_]+)\("
RESULT = r"\)\s*=\s*(-?[0-9]+)(?:<(.*)>)?(?:\s.*)?$"
FLAGS = QUOTED + r",\s*([A-Z0-9_|]+)"
EXIT = r"^\+\+\+ (exited with -?[0-9]+|killed by .*) \+\+\+"
#: The place of a process that has not moved.
STAYS = "named_struct('rooted', false, 'up', 0, 'parts', cast(array() as array<string>))"
ERROR = r"\)\s*=\s*-1\s+([A-Z][A-Z0-9_]*)"
#: Columns of 64 bits that hold one block of a set of build inputs.
WORDS = [f"w{k}" for k in range(16)]


def read_trace(trace_lines: DataFrame) -> DataFrame:
    """Lines that can matter: a call with a result or an interrupted call."""
    line = F.col("line")
    return trace_lines.where(line.contains("=") | line.contains("unfinished")).select("trace_id", "line_no", "line")


def _nonempty(c):
    return F.when(c != "", c)


def parse_trace(trace_lines: DataFrame) -> DataFrame:
    """Structured events for the eight calls the jobs use.

    Columns: trace_id, line_no, pid (prefix number, null for the top
    process), pid_key (pid or 0), call, phase, arg, flags, ret, resolved,
    target.  Lines cut short give only what they hold.
    """
    line = F.col("line")
    body = F.regexp_replace(line, PREFIX, "")
    resumed = F.regexp_extract(body, RESUMED, 1)
    named = F.regexp_extract(body, CALL, 1)
    pid = _nonempty(F.regexp_extract(line, PREFIX, 1)).try_cast("bigint")
    call = F.coalesce(_nonempty(resumed), _nonempty(named))
    phase = (F.when(resumed != "", "resumed")
             .when(body.rlike(r"<unfinished \.\.\.>\s*$"), "unfinished").otherwise("complete"))
    staged = trace_lines.select(
        "trace_id", "line_no", pid.alias("pid"), call.alias("call"), phase.alias("phase"),
        F.when(resumed != "", F.regexp_replace(body, RESUMED, "")).otherwise(body).alias("rest"),
    ).where(F.col("call").isin(CALLS))
    rest = F.col("rest")
    arg = (F.when(F.col("call") == "fchdir", _nonempty(F.regexp_extract(rest, r"^fchdir\([0-9]+<([^>]*)>", 1)))
           .when(rest.rlike(QUOTED), F.regexp_extract(rest, QUOTED, 1)))
    flag_text = F.regexp_extract(rest, FLAGS, 2)
    flags = F.when(flag_text != "", F.array_sort(F.array_distinct(
        F.filter(F.split(flag_text, r"\|"), lambda f: f.startswith("O_")))))
    has_ret = rest.rlike(RESULT)
    target = F.when((F.col("call") == "rename") & rest.rlike(QUOTED + r",\s*" + QUOTED),
                    F.regexp_extract(rest, QUOTED + r",\s*" + QUOTED, 2))
    return staged.select(
        "trace_id", "line_no", "pid", F.coalesce("pid", F.lit(0)).alias("pid_key"), "call", "phase",
        arg.alias("arg"), flags.alias("flags"),
        F.when(has_ret, F.regexp_extract(rest, RESULT, 1)).try_cast("bigint").alias("ret"),
        F.when(has_ret, _nonempty(F.regexp_extract(rest, RESULT, 2))).alias("resolved"),
        target.alias("target"),
    )


def line_lives(trace_lines: DataFrame) -> DataFrame:
    """The process of each line: its pid key and which incarnation of it; an exit notice ends a life."""
    body = F.regexp_replace(F.col("line"), PREFIX, "")
    keyed = trace_lines.select(
        "trace_id", "line_no",
        F.coalesce(_nonempty(F.regexp_extract("line", PREFIX, 1)).try_cast("bigint"), F.lit(0)).alias("pid"),
        body.rlike(EXIT).alias("is_exit"))
    counted = running_sums(keyed, ["trace_id", "pid"], "line_no", {"exits": F.col("is_exit").cast("int")})
    return counted.select("trace_id", "line_no", "pid", (F.col("exits") - F.col("is_exit").cast("bigint")).alias("life"))


def pid_lives(trace_lines: DataFrame) -> DataFrame:
    """Incarnations of each pid key."""
    return line_lives(trace_lines).groupBy("trace_id", "pid", "life").agg(
        F.min("line_no").alias("first_line"), F.max("line_no").alias("last_line"), F.count("*").alias("n_lines"))


def pair_calls(events: DataFrame) -> DataFrame:
    """Join each interrupted call with its resumed half in the same process.

    Within a process only one call can be in flight, so among the process's
    interrupted and resumed lines an unfinished line pairs with the next one
    when that is the resumed half of the same call.  Halves without partner
    give rows with the other side null.
    """
    halves = neighbours(
        events.where(F.col("phase").isin("unfinished", "resumed")).select(
            "trace_id", "pid", "pid_key", "line_no", "call", "phase", "arg", "flags", "ret", "resolved", "target"),
        ["trace_id", "pid_key"], "line_no", ["phase", "call", "line_no", "ret", "resolved"],
    ).select("*", F.col("__next.phase").alias("n_phase"), F.col("__next.call").alias("n_call"),
             F.col("__next.line_no").alias("n_line"), F.col("__next.ret").alias("n_ret"),
             F.col("__next.resolved").alias("n_resolved"), F.col("__prev.phase").alias("p_phase"),
             F.col("__prev.call").alias("p_call"))
    paired = (F.col("n_phase") == "resumed") & (F.col("n_call") == F.col("call"))
    starts = halves.where(F.col("phase") == "unfinished").select(
        "trace_id", "pid", "pid_key", F.col("line_no").alias("start_line"),
        F.when(paired, F.col("n_line")).alias("end_line"), "call", "arg", "flags", "target",
        F.when(paired, F.col("n_ret")).alias("ret"), F.when(paired, F.col("n_resolved")).alias("resolved"))
    orphans = halves.where(
        (F.col("phase") == "resumed")
        & ~F.coalesce((F.col("p_phase") == "unfinished") & (F.col("p_call") == F.col("call")), F.lit(False))
    ).select(
        "trace_id", "pid", "pid_key", F.lit(None).cast("bigint").alias("start_line"),
        F.col("line_no").alias("end_line"), "call", F.lit(None).cast("string").alias("arg"),
        F.lit(None).cast("array<string>").alias("flags"), F.lit(None).cast("string").alias("target"),
        "ret", "resolved")
    return starts.unionByName(orphans)


def completed_calls(events: DataFrame) -> DataFrame:
    """Every call with its result: complete lines plus paired halves.

    ``line_no`` is the line holding the result; ``first_line`` the line where
    the call started (the unfinished half for pairs).
    """
    whole = events.where(F.col("phase") == "complete").select(
        "trace_id", "pid", "pid_key", "line_no", F.col("line_no").alias("first_line"),
        "call", "arg", "flags", "ret", "resolved", "target")
    pairs = pair_calls(events).where(F.col("start_line").isNotNull() & F.col("end_line").isNotNull()).select(
        "trace_id", "pid", "pid_key", F.col("end_line").alias("line_no"), F.col("start_line").alias("first_line"),
        "call", "arg", "flags", "ret", "resolved", "target")
    return whole.unionByName(pairs)


def fork_edges(events: DataFrame) -> DataFrame:
    """(trace_id, child, parent, at): the first successful clone/vfork return of each child."""
    forks = events.where(F.col("call").isin(FORK_CALLS) & F.col("phase").isin("complete", "resumed")
                         & (F.col("ret") > 0))
    return forks.groupBy("trace_id", F.col("ret").alias("child")).agg(
        F.min_by(F.struct(F.col("pid_key").alias("parent"), F.col("line_no").alias("at")), F.col("line_no")).alias("e")
    ).select("trace_id", "child", "e.parent", "e.at")


def without_cycles(edges: DataFrame, events: DataFrame) -> DataFrame:
    """Fork edges with ``anc``, the parent as far as it can be followed.

    Reused process ids can make two processes each other's parents.  A parent
    writes before its child does, so an edge that breaks this order ends the
    climb: its ``anc`` is an id that no process has.
    """
    first = events.groupBy("trace_id", "pid_key").agg(F.min("line_no").alias("at_line"))
    own = first.select("trace_id", F.col("pid_key").alias("child"), F.col("at_line").alias("child_line"))
    up = first.select("trace_id", F.col("pid_key").alias("parent"), F.col("at_line").alias("parent_line"))
    late = F.col("parent_line") >= F.col("child_line")
    return edges.join(own, ["trace_id", "child"], "left").join(up, ["trace_id", "parent"], "left").withColumn(
        "anc", F.when(late, F.lit(-1)).otherwise(F.col("parent"))).drop("child_line", "parent_line")


def _jump(links: DataFrame) -> DataFrame:
    """Pointer jumping up the process tree until every row points at a root.

    ``links`` = (trace_id, child, anc, dist, place): the child starts in ``place``, which counts from
    the start of ``anc`` unless it is rooted.  Each round replaces ``anc`` by its
    own link, so a tree of depth D needs about log2(D) rounds.
    """
    def step(cur: DataFrame) -> DataFrame:
        above = cur.select("trace_id", F.col("child").alias("anc"), F.col("anc").alias("a_anc"),
                           F.col("dist").alias("a_dist"), F.col("place").alias("a"))
        j = cur.join(above, ["trace_id", "anc"], "left")
        hop = F.col("a_anc").isNotNull()
        up, parts = paths.after_move(F.col("a.up"), F.col("a.parts"), F.col("place.up"), F.col("place.parts"))
        return j.select(
            "trace_id", "child",
            F.when(hop, F.col("a_anc")).otherwise(F.col("anc")).alias("anc"),
            F.when(hop, F.col("dist") + F.col("a_dist")).otherwise(F.col("dist")).alias("dist"),
            F.when(F.col("place.rooted") | ~hop, F.col("place")).otherwise(F.struct(
                F.col("a.rooted").alias("rooted"), up.cast("int").alias("up"), parts.alias("parts"))).alias("place"),
            hop.alias(CHANGED),
        )

    return fixpoint(links, step)


def process_tree(events: DataFrame) -> DataFrame:
    """Parent and depth of every child created by a successful clone/vfork.

    A child id returned twice counts at its first return.  Depth 1 = child of
    the top process or of a parent never created in the trace.
    """
    edges = fork_edges(events)
    links = without_cycles(edges, events).select("trace_id", "child", "anc", F.lit(1).cast("bigint").alias("dist"),
                                                 F.expr(STAYS).alias("place"))
    depth = _jump(links).select("trace_id", "child", F.col("dist").alias("depth"))
    return edges.join(depth, ["trace_id", "child"]).select("trace_id", "child", "parent", "at", "depth")


def _cwd_events(calls: DataFrame) -> DataFrame:
    """Successful chdir/fchdir with the ``place`` they leave their process in."""
    ok = calls.where(F.col("call").isin("chdir", "fchdir") & (F.col("ret") == 0) & F.col("arg").isNotNull())
    # the target of fchdir is printed as the path of its descriptor, from the root
    arg = F.when(F.col("call") == "fchdir", F.concat(F.lit("/"), F.col("arg"))).otherwise(F.col("arg"))
    return running_moves(ok.select("trace_id", "pid_key", "line_no", arg.alias("arg")), ["trace_id", "pid_key"], "line_no")


def carry_cwd(events: DataFrame, runs: DataFrame, calls: DataFrame) -> DataFrame:
    """The working directory of every parsed line's process before the line acts.

    The top process starts in its first getcwd directory, else the trace's
    base path; a child starts with its parent's directory at the clone/vfork
    line; chdir/fchdir successes move it.
    """
    state_ev = _cwd_events(calls)
    lines = events.select("trace_id", "line_no", "pid", "pid_key").join(
        state_ev, ["trace_id", "pid_key", "line_no"], "left")
    # the per-line state feeds both the clone-time lookup and the result: stored once
    lines = materialize(last_before(lines, ["trace_id", "pid_key"], "line_no", "place", "before"))

    first_cwd = events.where((F.col("call") == "getcwd") & (F.col("pid_key") == 0) & F.col("arg").isNotNull()).groupBy(
        "trace_id").agg(F.min_by("arg", "line_no").alias("getcwd"))
    default = runs.select("trace_id", "base_path").join(first_cwd, "trace_id", "left").select(
        "trace_id", F.coalesce("getcwd", "base_path").alias("default_cwd"))

    edges = fork_edges(events)
    at_clone = without_cycles(edges, events).join(
        lines.select("trace_id", F.col("line_no").alias("at"), F.col("before").alias("ps")), ["trace_id", "at"], "left")
    links = at_clone.select(
        "trace_id", "child", "anc", F.lit(1).cast("bigint").alias("dist"), F.coalesce("ps", F.expr(STAYS)).alias("place"))
    starts = _jump(links).join(default, "trace_id", "left").select(
        "trace_id", F.col("child").alias("pid_key"), place_from(F.col("default_cwd"), F.col("place")).alias("start"))
    return lines.join(starts, ["trace_id", "pid_key"], "left").join(default, "trace_id", "left").select(
        "trace_id", "line_no", "pid", "pid_key",
        place_from(F.coalesce("start", "default_cwd"), F.col("before")).alias("cwd"))


def open_kinds(calls: DataFrame, runs: DataFrame) -> DataFrame:
    """Successful opens (complete or paired) classified DIR / CREATE / OPEN, with in_base."""
    kind = (F.when(_has(F.col("flags"), "O_DIRECTORY"), "DIR")
            .when(is_create(F.col("flags")), "CREATE")
            .otherwise("OPEN"))
    opens = calls.where(
        F.col("call").isin(OPEN_CALLS) & (F.col("ret") >= 0) & F.col("resolved").isNotNull())
    return opens.join(runs.select("trace_id", "base_path"), "trace_id").select(
        "trace_id", "line_no", "first_line", "pid", "pid_key", paths.normalize(F.col("resolved")).alias("path"),
        kind.alias("kind"), "arg", "resolved",
        paths.under(paths.normalize(F.col("resolved")), F.col("base_path")).alias("in_base"))


def _has(flags, name):
    return F.array_contains(F.coalesce(flags, F.array().cast("array<string>")), name)


def is_create(flags):
    """Write access, O_CREAT, and O_EXCL or O_TRUNC (and not a directory open)."""
    return (~_has(flags, "O_DIRECTORY") & (_has(flags, "O_RDWR") | _has(flags, "O_WRONLY"))
            & _has(flags, "O_CREAT") & (_has(flags, "O_EXCL") | _has(flags, "O_TRUNC")))


def normalize_paths(events: DataFrame, cwd: DataFrame) -> DataFrame:
    """Absolute clean path of every successful complete open, against the line's cwd."""
    opens = events.where(F.col("call").isin(OPEN_CALLS) & (F.col("phase") == "complete") & (F.col("ret") >= 0)
                         & F.col("arg").isNotNull())
    joined = opens.join(cwd.select("trace_id", "line_no", "cwd"), ["trace_id", "line_no"], "left")
    norm = paths.normalize(paths.join_cwd(F.col("cwd"), F.col("arg")))
    return joined.select("trace_id", "line_no", norm.alias("normalized"),
                         F.coalesce(norm == F.col("resolved"), F.lit(False)).alias("matches_resolved"))


def renames(calls: DataFrame, cwd: DataFrame) -> DataFrame:
    """Successful renames at line ``r`` from ``src`` to ``path``, resolved where the call started."""
    done = calls.where((F.col("call") == "rename") & (F.col("ret") == 0) & F.col("arg").isNotNull() & F.col("target").isNotNull())
    return done.join(cwd.select("trace_id", F.col("line_no").alias("first_line"), "cwd"), ["trace_id", "first_line"], "left").select(
        "trace_id", F.col("line_no").alias("r"),
        paths.normalize(paths.join_cwd(F.col("cwd"), F.col("arg"))).alias("src"),
        paths.normalize(paths.join_cwd(F.col("cwd"), F.col("target"))).alias("path"))


def ignored_paths(events: DataFrame, runs: DataFrame, cwd: DataFrame, kinds: DataFrame, moves: DataFrame) -> DataFrame:
    """Files the build created itself, carried along renames in time order.

    Seeds: least line of a CREATE inside the base path, counting an
    interrupted create at its unfinished line.  A successful rename s -> t at
    line r gives t ``created_at = r`` when s was created before r; ``moves``
    are :func:`renames`.
    """
    base = runs.select("trace_id", "base_path")
    cwd_of = cwd.select("trace_id", "line_no", "cwd")
    seeds_done = kinds.where((F.col("kind") == "CREATE") & F.col("in_base")).select(
        "trace_id", "path", F.col("line_no").alias("created_at"))
    pending = events.where(F.col("call").isin(OPEN_CALLS) & (F.col("phase") == "unfinished") & is_create(F.col("flags"))
                           & F.col("arg").isNotNull()).join(cwd_of, ["trace_id", "line_no"], "left").join(base, "trace_id")
    pending_path = paths.normalize(paths.join_cwd(F.col("cwd"), F.col("arg")))
    seeds_pending = pending.where(paths.under(pending_path, F.col("base_path"))).select(
        "trace_id", pending_path.alias("path"), F.col("line_no").alias("created_at"))
    seeds = seeds_done.unionByName(seeds_pending).groupBy("trace_id", "path").agg(F.min("created_at").alias("created_at"))

    def step(cur: DataFrame) -> DataFrame:
        moved = moves.join(cur.select("trace_id", F.col("path").alias("src"), F.col("created_at").alias("src_at")),
                             ["trace_id", "src"]).where(F.col("src_at") < F.col("r")).select(
            "trace_id", "path", F.col("r").alias("created_at"), F.lit(True).alias("moved"))
        # the least (created_at, moved) per path: moved only when a rename gives a new or earlier time
        best = cur.withColumn("moved", F.lit(False)).unionByName(moved).groupBy("trace_id", "path").agg(
            F.min(F.struct("created_at", "moved")).alias("b"))
        return best.select("trace_id", "path", F.col("b.created_at").alias("created_at"), F.col("b.moved").alias(CHANGED))

    return fixpoint(seeds, step)


def dir_marks(calls: DataFrame, cwd: DataFrame, kinds: DataFrame) -> DataFrame:
    """(trace, path, line) where a path is used as a directory."""
    opened = kinds.where(F.col("kind") == "DIR").select("trace_id", "path", "line_no")
    calls = calls.where(
        ((F.col("call").isin("chdir", "fchdir") & (F.col("ret") == 0)) | (F.col("call") == "getcwd"))
        & F.col("arg").isNotNull())
    moved = calls.join(cwd.select("trace_id", F.col("line_no").alias("first_line"), "cwd"),
                       ["trace_id", "first_line"], "left").select(
        "trace_id", paths.normalize(paths.join_cwd(F.col("cwd"), F.col("arg"))).alias("path"), "line_no")
    return opened.unionByName(moved)


def build_inputs(kinds: DataFrame, dirs: DataFrame, created: DataFrame, runs: DataFrame) -> DataFrame:
    """Pre-existing files the build read: first OPEN before any DIR use and before creation."""
    first_open = kinds.where((F.col("kind") == "OPEN") & F.col("in_base")).groupBy("trace_id", "path").agg(
        F.min("line_no").alias("first_line"))
    first_dir = dirs.groupBy("trace_id", "path").agg(F.min("line_no").alias("first_dir"))
    joined = first_open.join(first_dir, ["trace_id", "path"], "left").join(created, ["trace_id", "path"], "left")
    keep = (F.col("first_line") < F.coalesce("first_dir", F.lit(1 << 62))) & (
        F.col("first_line") < F.coalesce("created_at", F.lit(1 << 62)))
    base = F.col("base_path")
    rel = F.when(F.col("path") == base, F.lit("")).otherwise(F.expr("substring(path, length(base_path) + 2)"))
    return joined.where(keep).join(runs.select("trace_id", "base_path"), "trace_id").select(
        "trace_id", "path", rel.alias("rel_path"), "first_line")


def failed_opens(events: DataFrame, trace_lines: DataFrame, calls: DataFrame) -> DataFrame:
    """Paths looked for and not found, with attempts and whether some open found them."""
    body = F.regexp_replace(F.col("line"), PREFIX, "")
    errs = trace_lines.select("trace_id", "line_no", F.regexp_extract(body, ERROR, 1).alias("error"))
    failed = events.where(F.col("call").isin(OPEN_CALLS) & (F.col("phase") == "complete") & (F.col("ret") == -1)
                          & F.col("arg").isNotNull()).join(errs, ["trace_id", "line_no"]).where(F.col("error") != "")
    agg = failed.groupBy("trace_id", "arg", "error").agg(F.count("*").alias("attempts"),
                                                          F.min("line_no").alias("first_line"))
    found = calls.where(
        F.col("call").isin(OPEN_CALLS) & (F.col("ret") >= 0) & F.col("resolved").isNotNull()).select(
        "trace_id", "resolved").distinct()
    parts = F.split(F.col("resolved"), "/")
    # every '/'-suffix of a found path, plus the path itself: the arg matches one of them
    suffixes = found.select("trace_id", F.explode(F.array_union(
        F.array(F.col("resolved")),
        F.transform(F.sequence(F.lit(2), F.greatest(F.size(parts), F.lit(2))),
                    lambda i: F.array_join(F.slice(parts, i, F.size(parts)), "/")))).alias("arg")).distinct()
    hit = suffixes.withColumn("found_later", F.lit(True))
    return agg.join(hit, ["trace_id", "arg"], "left").select(
        "trace_id", "arg", "error", "attempts", "first_line", F.coalesce("found_later", F.lit(False)).alias("found_later"))


def top_pid(trace_lines: DataFrame, events: DataFrame, tree: DataFrame) -> DataFrame:
    """Pid of each trace's top process, when a prefixed line reveals it.

    The top process prints without a prefix until strace starts prefixing it;
    the first resumed or clone/vfork result line under a pid that no
    clone/vfork created is the top process showing its pid.
    """
    created = tree.select("trace_id", F.col("child").alias("pid"))
    reveal = events.where(F.col("pid").isNotNull() & (
        (F.col("phase") == "resumed") | (F.col("call").isin(FORK_CALLS) & F.col("ret").isNotNull()))).join(
        created, ["trace_id", "pid"], "left_anti").groupBy("trace_id").agg(
        F.min_by("pid", "line_no").alias("top_pid"), F.min("line_no").alias("revealed_at"))
    return trace_lines.select("trace_id").distinct().join(reveal, "trace_id", "left")


def output_sources(kinds: DataFrame, lives: DataFrame, moves: DataFrame, inputs: DataFrame, created: DataFrame) -> DataFrame:
    """The build inputs that each created file was made from, also through intermediate files.

    A process makes every file it creates from every file it opens.  Files and
    processes are the nodes of one graph (a process that reads m files and
    writes n gives m + n edges, not m x n), and sets of inputs are passed along
    the edges until none grows.  A set takes one bit an input, in blocks, so the
    rounds store a small part of what the result spells out; files that nothing
    reads get theirs at the end.  ``lives`` are :func:`line_lives`, ``moves``
    :func:`renames`.
    """
    opens = kinds.join(lives.select("trace_id", "line_no", "life"), ["trace_id", "line_no"]).select(
        "trace_id", "kind", "path", F.concat_ws(":", "pid_key", "life").alias("process"))
    edges = materialize(
        opens.where("kind = 'OPEN'").select("trace_id", F.col("path").alias("node"), F.col("process").alias("to")).unionAll(
            opens.where("kind = 'CREATE'").select("trace_id", "process", "path")).unionAll(
            moves.select("trace_id", "src", "path")).distinct())

    inner = materialize(edges.join(edges.select("trace_id", F.col("node").alias("to")), ["trace_id", "to"], "left_semi"))

    # neighbours in (trace, path) order share a block, so a trace has few blocks and no task numbers it alone
    order = ["trace_id", "source"]
    numbered = materialize(inputs.select("trace_id", F.col("path").alias("source")).repartitionByRange(*order).sortWithinPartitions(
        *order).withColumn("n", F.monotonically_increasing_id()).select(
        *order, F.expr(f"n div {64 * len(WORDS)}").alias("block"), F.expr(f"cast(n div 64 % {len(WORDS)} as int)").alias("word"),
        F.expr("cast(n % 64 as int)").alias("bit")))

    def joined(sets: DataFrame) -> DataFrame:
        """One set for each node and block, ``fresh`` when it holds more than the ``size`` that was known."""
        size = sum((F.bit_count(w) for w in WORDS), F.lit(0))
        return sets.groupBy("trace_id", "node", "block").agg(
            *[F.bit_or(w).alias(w) for w in WORDS], F.max("size").alias("known")).select(
            "trace_id", "node", "block", *WORDS, size.alias("size"), (size > F.col("known")).alias("fresh"))

    def onward(sets: DataFrame, along: DataFrame) -> DataFrame:
        return sets.join(along, ["trace_id", "node"]).select(
            "trace_id", F.col("to").alias("node"), "block", *WORDS, F.lit(0).alias("size"))

    def step(cur: DataFrame) -> DataFrame:
        return joined(cur.drop("fresh").unionAll(onward(cur.where("fresh"), inner))).withColumn(CHANGED, F.col("fresh"))

    own = F.expr("shiftleft(1L, bit)")
    start = materialize(joined(onward(numbered.withColumnRenamed("source", "node").select(
        "trace_id", "node", "block", *[F.when(F.col("word") == k, own).otherwise(F.lit(0).cast("bigint")).alias(w)
                                       for k, w in enumerate(WORDS)]), edges)))
    passed = onward(fixpoint(start, step), edges).unionAll(start.drop("fresh"))
    made = joined(passed.join(created.select("trace_id", F.col("path").alias("node")), ["trace_id", "node"], "left_semi"))
    names = numbered.groupBy("trace_id", "block").agg(F.collect_list(F.struct("source", "word", "bit")).alias("names"))
    held = made.select("trace_id", "block", F.col("node").alias("output"), F.array(*WORDS).alias("words")).join(
        names, ["trace_id", "block"])
    there = F.expr("filter(names, s -> getbit(words[s.word], s.bit) = 1)")
    return held.select("trace_id", "output", F.explode(there).alias("s")).select("trace_id", "output", "s.source")


def build_manifest(inputs: DataFrame, tree: DataFrame) -> DataFrame:
    """Manifest rows for inputs that are files of their project's source tree listing.

    ``inputs`` carry their ``project``; ``tree`` = (project, filepath), listed
    once however many traces the project has.  A rel_path that is a directory prefix
    of some listed path is a directory and dropped.
    """
    files = tree.select("project", F.col("filepath").alias("rel_path")).distinct()
    parts = F.split(F.col("filepath"), "/")
    dirs = tree.select("project", F.explode(F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(parts) - 1, F.lit(1))),
        lambda i: F.array_join(F.slice(parts, 1, i), "/"))).alias("rel_path"),
        F.size(parts).alias("n")).where(F.col("n") > 1).select("project", "rel_path").distinct()
    kept = inputs.join(files, ["project", "rel_path"], "left_semi").join(dirs, ["project", "rel_path"], "left_anti")
    return kept.select("trace_id", "rel_path", paths.dirname(F.col("rel_path")).alias("directory"),
                       paths.basename(F.col("rel_path")).alias("filename"))


def _zero(c: str):
    return F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)


def trace_summary(runs: DataFrame, trace_lines: DataFrame, edges: DataFrame, kinds: DataFrame,
                  inputs: DataFrame, created: DataFrame) -> DataFrame:
    """One monitoring row per trace run; a trace without lines gives zeros.

    ``edges`` are :func:`fork_edges` (one row per child); the process count
    needs no tree depth.
    """
    n_lines = trace_lines.groupBy("trace_id").agg(F.count("*").alias("n_lines"))
    procs = edges.groupBy("trace_id").agg(F.count_distinct("child").alias("n_children"))
    k = kinds.groupBy("trace_id").agg(
        F.count_if(F.col("kind") == "OPEN").alias("n_open"), F.count_if(F.col("kind") == "CREATE").alias("n_create"),
        F.count_if(F.col("kind") == "DIR").alias("n_dir"))
    ins = inputs.groupBy("trace_id").agg(F.count("*").alias("n_inputs"))
    cr = created.groupBy("trace_id").agg(F.count("*").alias("n_created"))
    out = runs.select("trace_id")
    for part in (n_lines, procs, k, ins, cr):
        out = out.join(part, "trace_id", "left")
    return out.select("trace_id", _zero("n_lines"), 
                      F.when(F.col("n_lines").isNull(), 0).otherwise(1 + F.coalesce("n_children", F.lit(0))).cast("bigint").alias("n_processes"),
                      _zero("n_open"), _zero("n_create"), _zero("n_dir"), _zero("n_inputs"), _zero("n_created"))
