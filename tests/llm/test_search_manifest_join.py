"""Ranked search, Merkle manifests and the set join against plain versions, on rows made up for the test."""

import collections
import hashlib
import math
import random
import re
import zlib

import pytest

from posttrends.llm import merkle_manifest, ranked_search, set_join

DOCS = "doc_id long, text string, lang string, source string, n_chars long, score string, root string, size int"
WORDS = "alpha beta Gamma delta épsilon zeta eta theta iota kappa lambda mu nu xi omikron pi rho sigma tau".split()
FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def made_up_docs(n=150):
    """Texts with near copies of several strengths, exact copies, nulls, short and long ones, and clashing columns."""
    pick = random.Random(11)
    base = pick.choices(WORDS, k=80)
    rows = []
    for i in range(n):
        words = list(base) if i % 3 == 0 else pick.choices(WORDS, k=1 + i % 40)
        for _ in range(i % 7):
            words[pick.randrange(len(words))] = f"w{pick.randrange(30)}"
        rows.append((i * 7 % 1009, " ".join(words), ["en", "de", None, "fr"][min(i % 9, 3)], "s", len(words), "x", "y", 1))
    odd = [None, "", " \t\n", "one two", "ONE two", "one  two\n", "!!!", rows[5][1], rows[5][1], "long text, " * 30_000]
    return rows + [(5000 + i, t, f"l{i}", None, None, None, None, None) for i, t in enumerate(odd)]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A tables folder with these documents and queries, and one with empty tables."""
    root = tmp_path_factory.mktemp("tables")
    docs = spark.createDataFrame(made_up_docs(), DOCS)
    items = [(1, "alpha beta alpha, GAMMA"), (2, None), (3, ""), (4, "unheard"), (5, "épsilon; long two"), (5, "w3-w4 tau")]
    queries = spark.createDataFrame(items, "item_id long, text string")
    for folder, rows in (("full", 1.0), ("empty", 0.0)):
        for name, df in (("documents", docs), ("benchmark", queries)):
            (df if rows else df.limit(0)).write.parquet(f"{root}/{folder}/{name}.parquet")
    return root, items


def plain_terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(FOLD))


def plain_ranking(docs, query, top=10):
    found = [(doc_id, collections.Counter(plain_terms(text))) for doc_id, text in docs]
    held = [c for _, c in found if c]
    n_docs, n_terms = len(held), sum(sum(c.values()) for c in held)
    ranked = []
    for doc_id, counts in found:
        score = 0
        for term in set(plain_terms(query)) & set(counts):
            df = sum(term in c for c in held)
            weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
            norm = 10 + 90 * sum(counts.values()) * n_docs // n_terms
            score += weight * (10**9 * counts[term] // (1000 * counts[term] + 8 * norm))
        if score:
            ranked.append((-score, doc_id))
    return [(i, doc_id, -score) for i, (score, doc_id) in enumerate(sorted(ranked)[:top], 1)]


def test_ranked_search_equals_scoring_every_document(spark, tables, monkeypatch):
    root, items = tables
    docs = [(r[0], r[1]) for r in made_up_docs()]
    want = sorted((item, *row) for item, text in items for row in plain_ranking(docs, text))
    for leaf, per_pass in ((64, 1000), (2, 4)):  # small leaves make deep trees
        monkeypatch.setattr(ranked_search, "DOCS_PER_LEAF", leaf)
        monkeypatch.setattr(ranked_search, "QUERIES_PER_PASS", per_pass)
        got = ranked_search.benchmark_matches(spark, f"{root}/full")
        assert got.columns == ["item_id", "rank", "doc_id", "score"]
        assert sorted(map(tuple, got.collect())) == want
    assert ranked_search.benchmark_matches(spark, f"{root}/empty").count() == 0


def test_tree_leaves_out_branches_without_losing_results():
    import numpy as np

    pick = np.random.default_rng(3)
    sizes = pick.integers(0, 6, 3000)
    codes = np.concatenate([np.sort(pick.choice(20, n, replace=False)) for n in sizes]).astype(np.int32)
    tfs, norms = pick.integers(1, 9, len(codes)), pick.integers(10, 99, len(sizes))
    tree = ranked_search.FPTree(np.arange(3000), norms, sizes, codes, tfs, 20)
    query, weights = np.array([1, 4, 19]), np.array([50, 700, 2000])
    scores, ends = np.zeros(3000, np.int64), np.cumsum(sizes)
    for i, (code, tf) in enumerate(zip(codes, tfs, strict=True)):
        doc = int(np.searchsorted(ends, i, side="right"))
        if code in query:
            scores[doc] += weights[list(query).index(code)] * (10**9 * tf // (1000 * tf + 8 * norms[doc]))
    want = sorted((-s, i) for i, s in enumerate(scores) if s)[:10]
    assert tree.best(query, weights, 10) == [(-s, i) for s, i in want]


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_leaf(*values):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_tree(leaves):
    """The root and each leaf's (before, after) siblings."""
    proofs, owners, nodes = [[] for _ in leaves], [[i] for i in range(len(leaves))], leaves
    while len(nodes) > 1:
        runs = [range(s, min(s + 8, len(nodes))) for s in range(0, len(nodes), 8)]
        for run in runs:
            for k in run:
                for leaf in owners[k]:
                    proofs[leaf].append(("".join(nodes[run[0]:k]), "".join(nodes[k + 1:run[-1] + 1])))
        owners = [sum((owners[k] for k in run), []) for run in runs]
        nodes = [digest("".join(nodes[k] for k in run)) for run in runs]
    return nodes[0], proofs


def test_manifest_equals_a_tree_built_by_hand(spark, tables):
    root_dir, _ = tables
    groups = collections.defaultdict(list)
    for doc_id, text, lang, source, n_chars, *_ in sorted(made_up_docs(), key=lambda r: r[0]):
        groups[lang].append((doc_id, source, lang, n_chars, text))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [plain_tree([plain_leaf(*row) for row in groups[g]]) for g in names]
    root, above = plain_tree([t[0] for t in trees])
    want = []
    for name, (subroot, proofs), rest in zip(names, trees, above, strict=True):
        for row, proof in zip(groups[name], proofs, strict=True):
            text = row[4]
            if text and zlib.crc32(str(row[0]).encode()) % 3 == 0:
                text = text.translate(FOLD)
            node = plain_leaf(*row[:4], text)
            for before, after in proof + rest:
                node = digest(before + node + after)
            siblings = digest("".join(b + a for b, a in proof + rest))
            want.append((row[0], plain_leaf(*row), subroot, root, siblings, node, node == root))
    got = merkle_manifest.document_proofs(spark, f"{root_dir}/full")
    assert got.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    rows = sorted(map(tuple, got.collect()))
    assert rows == sorted(want) and {r[-1] for r in rows} == {True, False}
    assert merkle_manifest.document_proofs(spark, f"{root_dir}/empty").count() == 0


def test_manifest_gives_repeated_rows_their_own_leaves(spark):
    rows = spark.createDataFrame([(None, "g", "aa"), (1, "g", "bb"), (1, "g", "bb"), (2, None, "cc")],
                                 "id long, grp string, digest string")
    got = merkle_manifest.with_proofs(rows, "grp", ["id"]).collect()
    assert len(got) == 4 and len({r.root for r in got}) == 1
    pair = digest("aabbbb")
    assert sorted((r.id, r.subroot) for r in got if r.id) == [(1, pair), (1, pair), (2, "cc")]
    assert {r.root for r in got} == {digest("cc" + pair)}


def plain_groups(docs, similarity=0.8, k=4):
    sets = {}
    for doc_id, text in docs:
        words = (text or "").encode().lower().split()
        sets[doc_id] = {tuple(words[i:i + k]) for i in range(max(1, len(words) - k + 1))} if words else set()
    root = {d: d for d in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if root[a] < root[b] and sets[a] and len(sets[a] & sets[b]) >= similarity * len(sets[a] | sets[b]) - 1e-9:
                    root[b], changed = root[a], True
    return {d: (len(s), root[d]) for d, s in sets.items()}


def test_set_join_equals_comparing_all_pairs(spark, tables, monkeypatch):
    root, _ = tables
    want = plain_groups([(r[0], r[1]) for r in made_up_docs()])
    assert len({c for _, c in want.values()}) < len(want) - 20
    for node, part in ((1024, 1 << 19), (8, 500)):  # the second run branches nodes and cuts blocks into parts
        monkeypatch.setattr(set_join, "SMALL_NODE", node)
        monkeypatch.setattr(set_join, "SHINGLES_PER_PART", part)
        got = set_join.similar_documents(spark, f"{root}/full")
        assert got.columns == ["doc_id", "n_shingles", "component_id", "kept"]
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in got.collect()} == want
    assert all(r.kept == (r.doc_id == r.component_id) for r in got.collect())
    assert set_join.similar_documents(spark, f"{root}/empty").count() == 0


def test_set_join_keeps_rows_that_repeat_or_lack_an_id(spark):
    text = "a text of eight words that comes again"
    rows = spark.createDataFrame([(None, text), (3, text), (3, text), (4, "other"), (None, None)], "doc_id long, text string")
    got = [tuple(r) for r in set_join.similar_groups(rows).collect()]
    assert sorted(got, key=str) == sorted([(None, 4, 3), (3, 4, 3), (3, 4, 3), (4, 1, 4), (None, 0, None)], key=str)
