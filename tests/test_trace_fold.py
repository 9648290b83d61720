"""The distributed trace jobs equal a plain line-by-line fold over the same parsed events."""

import collections

import pytest

from srcprov.operators import trace as ops
from srcprov.plans import trace
from srcprov.sources.tables import Tables

INF = float("inf")


def norm(p):
    parts = []
    for x in p.split("/"):
        if x in ("", "."):
            continue
        if x == "..":
            parts = parts[:-1]
        else:
            parts.append(x)
    return "/" + "/".join(parts)


def join(cwd, arg):
    return arg if arg.startswith("/") else f"{cwd}/{arg}"


def is_create(flags):
    f = set(flags or [])
    return ("O_DIRECTORY" not in f and ("O_RDWR" in f or "O_WRONLY" in f) and "O_CREAT" in f
            and ("O_EXCL" in f or "O_TRUNC" in f))


def under(path, base):
    return path == base or path.startswith(base + "/")


def fold(events, base):
    """Build inputs, created files and per-line cwd of one trace, by direct iteration."""
    events = sorted(events, key=lambda e: e.line_no)
    # complete calls plus interrupted calls paired with their resumed half (same pid key, next half)
    calls, pending = [], {}
    for e in events:
        if e.phase == "complete":
            calls.append((e.line_no, e.line_no, e.pid_key, e.call, e.arg, e.flags, e.ret, e.resolved, e.target))
        elif e.phase == "unfinished":
            pending[e.pid_key] = e
        else:
            u = pending.pop(e.pid_key, None)
            if u is not None and u.call == e.call:
                calls.append((e.line_no, u.line_no, e.pid_key, u.call, u.arg, u.flags, e.ret, e.resolved, u.target))
    # process tree: first successful clone/vfork return of each child
    parent = {}
    for e in events:
        if e.call in ("clone", "vfork") and e.phase in ("complete", "resumed") and (e.ret or 0) > 0:
            parent.setdefault(e.ret, (e.pid_key, e.line_no))
    getcwds = [e for e in events if e.call == "getcwd" and e.pid_key == 0 and e.arg is not None]
    default = norm(getcwds[0].arg if getcwds else base)
    chdirs = collections.defaultdict(list)
    for line, first, pid, call, arg, flags, ret, resolved, target in calls:
        if call in ("chdir", "fchdir") and ret == 0 and arg is not None:
            chdirs[pid].append((line, call, arg))
    for v in chdirs.values():
        v.sort()
    memo = {}

    def start(pid):
        if pid not in memo:
            memo[pid] = default  # guards against cycles
            if pid in parent:
                p, at = parent[pid]
                memo[pid] = cwd_at(p, at)
        return memo[pid]

    def cwd_at(pid, line):
        cur = start(pid)
        for at, call, arg in chdirs.get(pid, []):
            if at >= line:
                break
            cur = norm(arg) if call == "fchdir" else norm(join(cur, arg))
        return cur

    cwd = {e.line_no: cwd_at(e.pid_key, e.line_no) for e in events}
    first_open, first_dir, created = {}, {}, {}

    def keep_min(d, k, v):
        if v < d.get(k, INF):
            d[k] = v

    renames = []
    for line, first, pid, call, arg, flags, ret, resolved, target in calls:
        if call in ("open", "openat") and ret is not None and ret >= 0 and resolved is not None:
            path = norm(resolved)
            if "O_DIRECTORY" in (flags or []):
                keep_min(first_dir, path, line)
            elif is_create(flags):
                if under(path, base):
                    keep_min(created, path, line)
            elif under(path, base):
                keep_min(first_open, path, line)
        if arg is not None and ((call in ("chdir", "fchdir") and ret == 0) or call == "getcwd"):
            keep_min(first_dir, norm(join(cwd[first], arg)), line)
        if call == "rename" and ret == 0 and arg is not None and target is not None:
            renames.append((line, norm(join(cwd[first], arg)), norm(join(cwd[first], target))))
    for e in events:
        if e.call in ("open", "openat") and e.phase == "unfinished" and is_create(e.flags) and e.arg is not None:
            path = norm(join(cwd[e.line_no], e.arg))
            if under(path, base):
                keep_min(created, path, e.line_no)
    changed = True
    while changed:
        changed = False
        for r, src, dst in renames:
            if created.get(src, INF) < r and r < created.get(dst, INF):
                created[dst] = r
                changed = True
    inputs = {p: line for p, line in first_open.items()
              if line < first_dir.get(p, INF) and line < created.get(p, INF)}
    return inputs, created, cwd


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_trace_jobs_equal_line_fold(spark, name):
    from helpers import DATA
    folder = f"{DATA}/{name}"
    t = Tables(spark, folder)
    events = collections.defaultdict(list)
    for e in ops.parse_trace(t.trace_lines).collect():
        events[e.trace_id].append(e)
    bases = {r.trace_id: r.base_path for r in t.trace_runs.collect()}
    want_inputs, want_created, want_cwd, want_norm = set(), set(), {}, {}
    for tid, evs in events.items():
        if tid not in bases:
            continue
        inputs, created, cwd = fold(evs, bases[tid])
        want_inputs |= {(tid, p, line) for p, line in inputs.items()}
        want_created |= {(tid, p, line) for p, line in created.items()}
        want_cwd.update({(tid, line): c for line, c in cwd.items()})
        for e in evs:
            if e.call in ("open", "openat") and e.phase == "complete" and (e.ret or 0) >= 0 and e.ret is not None \
                    and e.arg is not None:
                n = norm(join(cwd[e.line_no], e.arg))
                want_norm[(tid, e.line_no)] = (n, n == e.resolved)
    job = trace.TraceJob(spark, folder)
    got_cwd = {(r.trace_id, r.line_no): r.cwd for r in job.cwd.collect()}
    assert {k: v for k, v in got_cwd.items() if k[0] in bases} == want_cwd
    assert {(r.trace_id, r.path, r.created_at) for r in job.created.collect()} == want_created
    assert {(r.trace_id, r.path, r.first_line) for r in job.inputs.collect()} == want_inputs
    assert want_inputs and want_created
    got_norm = {(r.trace_id, r.line_no): (r.normalized, r.matches_resolved)
                for r in trace.normalize_paths(spark, folder).collect()}
    assert {k: v for k, v in got_norm.items() if k[0] in bases} == want_norm
