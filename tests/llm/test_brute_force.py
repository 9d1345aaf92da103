"""Clusters, filter audit and repeated strings against plain Python, on the samples and on small made-up rows."""

import hashlib
import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest

from craftmart.llm import clusters, filter_audit, queries, suffixes


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_dir):
    if not (data_dir / request.param).is_dir():
        pytest.skip("no such sample")
    return str(data_dir / request.param)


# Clusters


def clustered_by_hand(rows, k, size, rounds=10):
    """Cluster and squared distance of each vector, and the centroids, in Python's integers."""
    kept = {i: [int(np.floor(1024 * float(x))) for x in v] for i, v in rows
            if v is not None and len(v) == size and all(x is not None and np.isfinite(x) for x in v)}
    centroids = [kept[i] for i in sorted(kept, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())[:k]]
    place = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), number) for number, c in enumerate(centroids))
    for _ in range(rounds):
        groups = defaultdict(list)
        for v in kept.values():
            groups[place(v)[1]].append(v)
        centroids = [[sum(x) // len(groups[i]) for x in zip(*groups[i])] if groups[i] else c for i, c in enumerate(centroids)]
    return {i: place(v)[::-1] for i, v in kept.items()}, centroids


def test_clusters_of_the_samples(spark, folder):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()]
    want, centroids = clustered_by_hand(rows, 8, 64)
    inertia = Counter()
    for number, distance in want.values():
        inertia[number] += distance
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    got = {r.vec_id: tuple(r)[1:] for r in queries.vector_clusters(spark, folder).collect()}
    assert got == {i: (n, d, inertia[n], inertia.total(), digests[n]) for i, (n, d) in want.items()}


def test_clusters_of_odd_vectors(spark):
    rows = [(1, [0.5, 0.5]), (2, [0.5, 0.5]), (3, [0.5, 0.5]), (4, [-3.0, 2.0]), (5, [9.0, 1.0]), (6, None), (7, []), (8, [1.0]),
            (9, [1.0, None]), (10, [float("nan"), 1.0]), (11, [float("inf"), 1.0]), (12, [-0.0001, 4.0])]
    table = spark.createDataFrame([(i, v, i) for i, v in rows], "vec_id long, embedding array<double>, cluster int")
    for k in (1, 3, 9):
        want, _ = clustered_by_hand(rows, k, 2)
        assert {r.vec_id: (r.cluster, r.distance) for r in clusters.cluster(table, k, 2).collect()} == want
    assert clusters.cluster(table.where("vec_id between 6 and 11"), 3, 2).count() == 0
    twice = table.where("vec_id < 3").selectExpr("cast(null as long) vec_id", "embedding")
    assert [tuple(r)[:3] for r in clusters.cluster(twice, 2, 2).collect()] == [(None, 0, 0)] * 2
    with pytest.raises(Exception, match="too large"):
        clusters.cluster(spark.createDataFrame([(1, [1e20, 0.0])], "vec_id long, embedding array<double>"), 1, 2).count()


def test_search_finds_the_nearest_centroid():
    draw = np.random.default_rng(4)
    centroids = draw.integers(-20, 20, (40, 3))
    vectors = draw.integers(-25, 25, (2000, 3))
    distances = clusters.squared(vectors[:, None], centroids[None])
    number, distance = clusters.nearest(vectors, centroids)
    assert (number == distances.argmin(axis=1)).all() and (distance == distances.min(axis=1)).all()


# Filter audit


def audited_by_hand(docs, labels):
    """The audit's rows, one document and one order at a time."""
    first, fails = {}, {}
    for i, _, text in sorted(docs):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails[i] = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
                    "D": bool(re.search("[#$%&*|]", text)), "E": text in first}
        first.setdefault(text, i)
    rows, shapley = defaultdict(Counter), Counter()
    for order in map("".join, permutations("ABCDE")):
        for i, part, _ in docs:
            out = next((s for s, f in enumerate(order) if fails[i][f]), 5)
            for step, f in enumerate(order):
                row = rows[part, order, step + 1]
                row["kept"] += step < out
                row["removed"] += step == out
                row["redundant"] += step > out and fails[i][f]
                row["unique_fails"] += fails[i][f] and sum(fails[i].values()) == 1
                row["good_lost"] += step == out and labels.get(i, (0, 0))[0] == 1
                row["toxic_lost"] += step == out and labels.get(i, (0, 0))[1] == 1
                shapley[part, f] += step == out
    return {(part, order, step, *[row[c] for c in filter_audit.COUNTS[:-1]], shapley[part, order[step - 1]]) for (part, order, step), row in rows.items()}


def test_audit_of_the_samples(spark, folder):
    docs = [(r.doc_id, r.source or "", r.text or "") for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    labels = {r.doc_id: (r.quality, r.toxic) for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    got = [tuple(r) for r in queries.filter_interactions(spark, folder).collect()]
    assert len(got) == len(set(got)) and set(got) == audited_by_hand(docs, labels)


def test_audit_of_odd_rows(spark):
    long = " ".join(f"word{i}" for i in range(60))
    rows = [(1, None, None, 0), (2, "a", "", 1), (3, "a", long, 2), (4, None, long, 3), (5, "a", " " + "WORD " * 70, 4), (6, "a", "é#" * 9000, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, mask int")
    labels = spark.createDataFrame([(4, 1, None), (4, 1, 1), (9, 1, 1)], "doc_id long, quality int, toxic int")
    got = {tuple(r) for r in filter_audit.audit(docs, labels).collect()}
    assert got == audited_by_hand([(i, s or "", t or "") for i, s, t, _ in rows], {4: (1, 1)})
    assert filter_audit.audit(docs.limit(0), labels).count() == 0
    same = docs.where("doc_id = 3").unionAll(docs.where("doc_id = 3")).unionAll(docs.where("doc_id = 3").selectExpr("cast(null as long)", "source", "text", "mask"))
    row = filter_audit.audit(same, labels).where("filter_order = 'ABCDE' and step = 5").first()
    assert (row.kept, row.removed) == (2, 1)


def test_wide_integers_do_not_run_over():
    packed = filter_audit.outcomes("AB")
    most = 2**62
    total = packed[1] * most + packed[2] * most
    counts = filter_audit.unpack(total, "AB")
    assert counts[:, :4].tolist() == [[most, most, 0, most], [0, most, 0, most], [most, most, 0, most], [0, most, 0, most]]


# Repeated strings


def cut_by_hand(texts):
    """Each text without the bytes of its repeated strings, and the removed spans."""
    size = suffixes.LENGTH
    seen = Counter(t[i: i + size] for t in texts for i in range(len(t) - size + 1))
    out = []
    for t in texts:
        gone = np.zeros(len(t), bool)
        for i in range(len(t) - size + 1):
            if seen[t[i: i + size]] > 1:
                gone[i: i + size] = True
        spans = list(zip(*(x.tolist() for x in suffixes.stretches(gone))))
        out.append((len(t), np.frombuffer(t, np.uint8)[~gone].tobytes(), spans))
    return out


def test_repeats_in_the_samples(spark, folder):
    docs = {r.doc_id: (r.text or "").encode() for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    want = {i: (n, n - len(kept), len(spans), hashlib.sha256(kept).hexdigest()) for i, (n, kept, spans) in zip(docs, cut_by_hand(docs.values()))}
    assert {r.doc_id: tuple(r)[1:] for r in queries.repeated_strings(spark, folder).collect()} == want
    assert any(removed for _, removed, _, _ in want.values())


def edited_texts(draw):
    """Made-up texts: edited copies of a few, texts that repeat themselves, and texts around the least length."""
    letters = lambda n: "".join(draw.choices("abcdé ", k=n))
    family = letters(3000)
    texts = [family[:cut] + letters(draw.randrange(3)) + family[cut:] for cut in draw.sample(range(3000), 40)]
    texts += [letters(200) + family[a: a + draw.choice([330, 360, 500])] + letters(50) for a in draw.sample(range(2400), 20)]
    return texts + ["ab" * 400, "x" * 400, "x" * 401, "xyz" * 133, "", None, family, family, letters(900) * 2, "\0" * 500]


def test_repeats_in_odd_texts(spark):
    texts = edited_texts(random.Random(7))
    rows = [(None if i % 9 == 0 else i // 2, t, i) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, anchor int").repartition(5)
    got = Counter((r.doc_id, r.n_bytes, bytes(r.kept), tuple(map(tuple, r.spans))) for r in suffixes.cut_repeats(docs).collect())
    want = cut_by_hand([(t or "").encode() for t in texts])
    assert got == Counter((i, n, kept, tuple(spans)) for (i, _, _), (n, kept, spans) in zip(rows, want))
    assert suffixes.cut_repeats(docs.limit(0)).count() == 0


def test_runs_across_segments_and_long_texts(spark, monkeypatch):
    monkeypatch.setattr(suffixes, "SEGMENT", 1000)
    draw = random.Random(2)
    texts = ["".join(draw.choices("abcdefgh", k=20_000)) for _ in range(2)]
    texts += [texts[0][500:9000] + texts[1][:7000], "q" * 3000]
    data, offsets = np.frombuffer("".join(texts).encode(), np.uint8), np.cumsum([0, *map(len, texts)])
    places = []
    for low in range(0, len(data) - suffixes.LENGTH + 1, suffixes.SEGMENT):
        part = data[low: low + suffixes.SEGMENT + suffixes.LENGTH - 1]
        start, n, _, _ = suffixes.runs(part, np.repeat(offsets[1:], np.diff(offsets))[low: low + len(part)] - low, np.zeros(0, np.uint64))
        places += [low + i for a, b in zip(start, n) for i in range(a, a + b)]
    assert places == [i for a, b in zip(offsets, offsets[1:]) for i in range(a, b - suffixes.LENGTH + 1)]


def test_suffix_array_finds_repeated_starts():
    texts = [t.encode() for t in edited_texts(random.Random(9)) if t and len(t.encode()) >= suffixes.LENGTH]
    seen = Counter(t[i: i + suffixes.LENGTH] for t in texts for i in range(len(t) - suffixes.LENGTH + 1))
    for text, again in zip(texts, suffixes.repeated_starts(texts)):
        assert again.tolist() == [seen[text[i: i + suffixes.LENGTH]] > 1 for i in range(len(text) - suffixes.LENGTH + 1)]
