import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from quarry.operators import graph
from quarry.plans import captions as q

TITLES = {"dr.", "mr.", "mrs.", "ms.", "mayor", "senator", "prof."}


def py_names(caption):
    """Plain-Python statement of the caption rules, used as the expected answer."""
    text = caption.strip()
    if len(text) > 250:
        return []
    segs = []
    for part in text.split(","):
        subs = re.split(r"(?i)\band\b", part)
        for i, s in enumerate(subs):
            words = s.split()
            if words and words[0].lower() in TITLES:
                words = words[1:]
            run = []
            for w in words:
                if w[0].isupper():
                    run.append(w)
                else:
                    break
            segs.append((run, i < len(subs) - 1 and len(words) == 1))
    out = []
    for i, (run, and_next) in enumerate(segs):
        name = None
        if 2 <= len(run) <= 3:
            name = " ".join(run)
        elif len(run) == 1 and and_next and i + 1 < len(segs) and 2 <= len(segs[i + 1][0]) <= 3:
            name = run[0] + " " + segs[i + 1][0][-1]
        if name:
            name = " ".join(w[:1].upper() + w[1:].lower() for w in name.split(" "))
            if name not in out:
                out.append(name)
    return out


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_names_match_plain_python(spark, request, which):
    data_dir = request.getfixturevalue(which)
    got = {(r.caption, r.name) for r in q.caption_names(spark, data_dir).collect()}
    caps = [r.caption for r in spark.read.parquet(data_dir + "/captions.parquet").select("caption").collect()]
    want = {(c, n) for c in caps for n in py_names(c)}
    assert got == want


def test_known_captions(spark):
    # Made-up captions covering titles, couples, upper case, long text and no names.
    rows = [("Mr. Xavi and Bram Selren, Tove Pemar at the gala",),
            ("  TOVE AND YARA PEMAR AND CLEO GALVA ",),
            ("Gala at the foundation",),
            ("Ada Velmont " + "x" * 260,),
            ("Ada smiles and Ben Velmont",)]
    df = spark.createDataFrame(rows, "caption string")
    from quarry.functions.names import with_caption_names
    got = [r.names for r in with_caption_names(df).collect()]
    assert got[0] == ["Xavi Selren", "Bram Selren", "Tove Pemar"]
    assert got[1] == ["Tove Pemar", "Yara Pemar", "Cleo Galva"]
    assert got[2] == [] and got[3] == []
    assert got[4] == ["Ben Velmont"]


def _py_graph(spark, data_dir):
    caps = [r.caption for r in spark.read.parquet(data_dir + "/captions.parquet").select("caption").collect()]
    verts, w = set(), Counter()
    for c in caps:
        ns = py_names(c)
        verts.update(ns)
        for a, b in combinations(sorted(set(ns)), 2):
            w[(a, b)] += 1
    return verts, w


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_graph_reports(spark, request, which):
    data_dir = request.getfixturevalue(which)
    verts, w = _py_graph(spark, data_dir)
    deg = Counter()
    adj = defaultdict(set)
    for (a, b), x in w.items():
        deg[a] += x
        deg[b] += x
        adj[a].add(b)
        adj[b].add(a)
    want_deg = sorted(((v, deg[v]) for v in verts), key=lambda t: (-t[1], t[0]))[:100]
    got_deg = [(r.name, r.degree) for r in q.name_degree(spark, data_dir).orderBy("degree", "name").collect()]
    assert sorted(got_deg, key=lambda t: (-t[1], t[0])) == want_deg
    want_bf = sorted(((a, b, x) for (a, b), x in w.items()), key=lambda t: (-t[2], t[0], t[1]))[:100]
    got_bf = sorted(((r.name_a, r.name_b, r.weight) for r in q.best_friends(spark, data_dir).collect()),
                    key=lambda t: (-t[2], t[0], t[1]))
    assert got_bf == want_bf
    # shared friends
    want_sh = Counter()
    for m in adj:
        for a, b in combinations(sorted(adj[m]), 2):
            want_sh[(a, b)] += 1
    got_sh = {(r.name_a, r.name_b): r.shared for r in q.shared_friends(spark, data_dir).collect()}
    assert got_sh == dict(want_sh)
    # components
    comp = {}
    for v in sorted(verts):
        if v in comp:
            continue
        stack, seen = [v], {v}
        while stack:
            x = stack.pop()
            for y in adj[x]:
                if y not in seen:
                    seen.add(y)
                    stack.append(y)
        label = min(seen)
        for x in seen:
            comp[x] = (label, len(seen))
    got_c = {r.name: (r.component, r.size) for r in q.name_components(spark, data_dir).collect()}
    assert got_c == comp
    # distances
    src = "Ada Velmont"
    dist = {}
    if src in verts:
        dist = {src: 0}
        frontier = [src]
        while frontier:
            nxt = []
            for x in frontier:
                for y in adj[x]:
                    if y not in dist:
                        dist[y] = dist[x] + 1
                        nxt.append(y)
            frontier = nxt
    got_d = {r.name: r.hops for r in q.name_distances(spark, data_dir).collect()}
    assert got_d == dist


def test_weighted_pagerank(spark, sf):
    verts, w = _py_graph(spark, sf)
    ids = sorted(verts)
    idx = {v: i for i, v in enumerate(ids)}
    n = len(ids)
    m = np.zeros((n, n))
    for (a, b), x in w.items():
        m[idx[a], idx[b]] += x
        m[idx[b], idx[a]] += x
    out = m.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(100):
        dang = r[out == 0].sum()
        new = (1 - 0.85) / n + 0.85 * dang / n + 0.85 * (m.T @ np.where(out > 0, r / np.where(out > 0, out, 1), 0))
        done = np.sqrt(((new - r) ** 2).sum()) < 1e-8
        r = new
        if done:
            break
    want = sorted(((ids[i], r[i]) for i in range(n)), key=lambda t: (-t[1], t[0]))[:100]
    got = q.name_pagerank(spark, sf).toPandas()
    got_map = dict(zip(got.name, got["rank"]))
    for name, val in want[:90]:
        assert abs(got_map[name] - val) < 1e-9


def test_shared_neighbours_at_hubs(spark):
    # Made-up graph: two vertices that most others know, some that few know, a vertex that knows itself, and missing ends.
    rng = np.random.default_rng(3)
    ends = {(f"v{a}", f"v{b}") for a in range(2) for b in range(2, 900) if (a + b) % 7}
    ends |= {(f"v{a}", f"v{b}") for a, b in rng.integers(0, 900, (1500, 2)).tolist()} | {("v5", "v5")}
    near = defaultdict(set)
    for a, b in ends:
        near[a].add(b)
        near[b].add(a)
    want = Counter(pair for held in near.values() for pair in combinations(sorted(held), 2))
    edges = spark.createDataFrame([*ends, ("v1", None), (None, "v2")], "src string, dst string")
    for block in (100, 2048):
        got = graph.common_neighbors(edges, block)
        assert {(r.name_a, r.name_b): r.shared for r in got.collect()} == want
        assert "hashpartitioning(name_a" not in got._jdf.queryExecution().toString()  # pairs are far more than edges and are not shuffled
