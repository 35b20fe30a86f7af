"""Web captures and vector operators against brute-force versions, on small made-up rows."""

from __future__ import annotations

import gzip
import hashlib
import pathlib

import numpy as np
import pytest

from riskloom.llm import neighbours, vectors, warc


def test_captures_come_back_whole(spark, scratch):
    big, odd = "<p>é</p>\r\n\r\n" * 200, "a\r\n\r\nWARC/1.1\r\nContent-Length: 9\r\n\r\n"
    pages = [(1, "http://a.example/x y", big), (2, "http://b.example", big), (3, None, "small"), (4, "u", "small"), (5, "u", None), (6, "u", odd), (None, "n", "no id")]
    warc.write_captures(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(2), f"{scratch}/w")
    got = warc.assemble_captures(warc.read_records(spark, f"{scratch}/w")).collect()
    assert len(got) == len(pages) and all(r.request and r.answer and r.metadata for r in got)
    kinds = sorted((r.answer.type, bytes(r.answer.payload).decode()) for r in got)
    assert kinds == sorted([("revisit", ""), ("response", big), ("response", "small"), ("response", "small"), ("response", ""), ("response", odd), ("response", "no id")])
    holder = next(r for r in got if bytes(r.answer.payload).decode() == big)
    again = next(r for r in got if r.answer.type == "revisit")
    assert again.answer.refers_to == holder.capture_id and again.answer.digest == "sha1:" + hashlib.sha1(big.encode()).hexdigest()


def test_pages_of_one_id_are_captures_of_their_own(spark, scratch):
    big = "page " * 300
    pages = [(1, "u", "a"), (1, "u", "b"), (1, "u", "a"), (None, "v", "x"), (None, "v", "x"), (2, "u", big), (3, "u", big), (3, "u", big)]
    warc.write_captures(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(2), f"{scratch}/w")
    got = warc.assemble_captures(warc.read_records(spark, f"{scratch}/w")).collect()
    assert sorted(bytes(r.answer.payload).decode() for r in got) == sorted(["a", "a", "b", "x", "x", "", big, big])
    assert next(r for r in got if r.answer.type == "revisit").answer.refers_to in {r.capture_id for r in got if bytes(r.answer.payload).decode() == big}


def test_archives_are_compressed_and_plain_ones_read_too(spark, scratch):
    pages = spark.range(40).selectExpr("id AS page_id", "'u' AS url", "concat(id, repeat(' page', 2000)) AS html")
    warc.write_captures(pages.coalesce(1), f"{scratch}/w")
    files = [f.read_bytes() for f in pathlib.Path(scratch, "w").glob("part-*")]
    assert 0 < sum(map(len, files)) < 40 * 10_000 / 4
    plain = [record for f in files for record in warc.parse_records(gzip.decompress(f))]
    assert len(plain) == 120 and plain == [record for f in files for record in warc.parse_records(f)]


def made_up_vectors() -> list[tuple]:
    rng = np.random.default_rng(3)
    base = rng.normal(size=(300, 24))
    near = base[:40] + rng.normal(size=(40, 24)) * 0.05
    rows = [(i, v.tolist(), int(i % 3) if i < 300 else int((i - 300) % 3)) for i, v in enumerate([*base, *near, *[base[0]] * 30])]
    return [*rows, (900, None, 1), (901, [0.0] * 24, 1), (902, [float("nan")] * 24, 1), (903, [None] * 24, 1), (904, base[1].tolist(), None)]


@pytest.fixture(scope="module")
def table(spark):
    return spark.createDataFrame(made_up_vectors(), "vec_id long, embedding array<double>, label int").repartition(3)


def usable_rows(need_label: bool):
    return [(i, np.array(v), g) for i, v, g in made_up_vectors() if v is not None and None not in v and np.isfinite(v).all() and any(v) and (g is not None or not need_label)]


def test_similar_vectors_equal_all_pairs(table, monkeypatch):
    monkeypatch.setattr(vectors, "TILE", 32)
    rows = usable_rows(True)
    unit = np.array([v / np.linalg.norm(v) for _, v, _ in rows])
    label = np.array([g for *_, g in rows])
    link = (unit @ unit.T >= 0.98) & (label[:, None] == label)
    np.fill_diagonal(link, False)
    ids = np.array([i for i, *_ in rows])
    group = ids.copy()
    for _ in rows:
        group = np.minimum(group, np.where(link, group, 1 << 40).min(axis=1))
    want = {i: (0, i) for i, *_ in made_up_vectors()} | {int(i): (int(n), int(g)) for i, n, g in zip(ids, link.sum(axis=1), group, strict=True)}
    assert {r.id: (r.n_links, r.component) for r in vectors.similar_vectors(table).collect()} == want
    assert vectors.similar_vectors(table.limit(0)).count() == 0


def test_recall_of_nearest_vectors(table, spark, sf001):
    rows = usable_rows(False)
    got = neighbours.nearest_vectors(table, table.filter("vec_id % 5 = 0"), k=5).collect()
    everything = {i: v for i, v, _ in rows}
    assert len(got) == 5 * sum(i % 5 == 0 for i in everything)
    assert all(abs(r.score - everything[r.query_id] @ everything[r.vec_id]) < 1e-9 and r.query_id != r.vec_id for r in got)
    stored = spark.read.parquet(f"{sf001}/embeddings.parquet").select("vec_id", "embedding").toPandas()
    data, ids = np.array(stored["embedding"].tolist(), dtype=np.float64), stored["vec_id"].to_numpy()
    found, hits = neighbours.nearest_report(spark, sf001).toPandas(), 0
    for query, own in found.groupby("query_id"):
        score = data @ data[ids == query][0]
        score[ids == query] = -np.inf
        hits += (own["score"] >= np.sort(score)[-20] - 1e-9).sum()
    assert hits / len(found) >= 0.9
    assert neighbours.nearest_vectors(table.limit(0), table).count() == 0


def test_recall_of_nearest_vectors_in_tight_clusters(spark):
    rng = np.random.default_rng(8)
    data = np.repeat(rng.normal(size=(40, 16)), 300, axis=0) + rng.normal(size=(12000, 16)) * 0.05
    assert len(data) // neighbours.CELL > 5 * neighbours.MIN_VISITED
    table = spark.createDataFrame(list(enumerate(data.tolist())), "vec_id long, embedding array<double>")
    found, hits = neighbours.nearest_vectors(table, table.filter("vec_id % 60 = 0"), k=10).toPandas(), 0
    for query, own in found.groupby("query_id"):
        score = data @ data[query]
        score[query] = -np.inf
        hits += (own["score"] >= np.sort(score)[-10] - 1e-9).sum()
    assert len(found) == 2000 and hits / len(found) >= 0.9
