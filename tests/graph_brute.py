"""Plain-Python versions of the dependency-network results, for small inputs."""

from __future__ import annotations

import collections


def reach(adj: dict, start) -> set:
    seen, stack = set(), list(adj.get(start, ()))
    while stack:
        n = stack.pop()
        if n not in seen:
            seen.add(n)
            stack.extend(adj.get(n, ()))
    return seen


def sccs(nodes: set, edges: set[tuple]) -> dict:
    """node -> (component min id, size) for components of size >= 2 or with a self-link."""
    fwd = collections.defaultdict(set)
    for a, b in edges:
        fwd[a].add(b)
    r = {n: reach(fwd, n) for n in nodes}
    out = {}
    for n in nodes:
        comp = {m for m in nodes if m == n or (m in r[n] and n in r[m])}
        if len(comp) >= 2 or n in r[n] and (n, n) in edges or len(comp) >= 2:
            out[n] = (min(comp), len(comp))
        elif (n, n) in edges:
            out[n] = (n, 1)
    return out


def depths(nodes: set, edges: set[tuple]) -> dict:
    preds = collections.defaultdict(set)
    fwd = collections.defaultdict(set)
    for a, b in edges:
        preds[b].add(a)
        fwd[a].add(b)
    on_cycle = {n for n in nodes if n in reach(fwd, n)}
    tainted = set(on_cycle)
    for n in on_cycle:
        tainted |= reach(fwd, n)
    memo = {}

    def d(n):
        if n in tainted:
            return None
        if n not in memo:
            memo[n] = 0 if not preds[n] else 1 + max(d(p) for p in preds[n])
        return memo[n]

    return {n: d(n) for n in nodes}


def critical_paths(tasks: dict, edges: list[tuple]) -> dict:
    """tasks: id -> (project, duration); edges: (pred, succ, lag). Per project (tasks, has_cycle, days, end)."""
    preds = collections.defaultdict(list)
    fwd = collections.defaultdict(set)
    for a, b, lag in edges:
        preds[b].append((a, lag))
        fwd[a].add(b)
    cyc = {n for n in tasks if n in reach(fwd, n)}
    cyclic_projects = {tasks[n][0] for n in cyc}
    memo = {}

    def ef(n):
        if n not in memo:
            es = max([0] + [ef(p) + lag for p, lag in preds[n]])
            memo[n] = es + tasks[n][1]
        return memo[n]

    out = {}
    by_project = collections.defaultdict(list)
    for n, (p, _) in tasks.items():
        by_project[p].append(n)
    for p, ns in by_project.items():
        if p in cyclic_projects:
            out[p] = (len(ns), True, None, None)
        else:
            best = max(ef(n) for n in ns)
            out[p] = (len(ns), False, best, min(n for n in ns if ef(n) == best))
    return out
