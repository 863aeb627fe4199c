"""Archives come back whole, or with their damage reported; neighbours against brute force."""

import gzip
import random

import numpy as np

from emporium.llm import archives, neighbours


def test_pages_come_back_from_archives(spark, tmp_path):
    rng = random.Random(3)
    noise = "".join(chr(rng.randint(32, 126)) for _ in range(2000))
    bodies = [None, "", "same", "same", "é" * 5000, noise, "WARC/1.1\r\n\r\n", "same", noise * 9000]
    pages = spark.createDataFrame([(i, None if i == 2 else f"http://x/{i}", b) for i, b in enumerate(bodies)],
                                  "page_id long, url string, html string")
    archives.write_archives(pages, str(tmp_path / "a"))
    got = {r.page_id: r for r in archives.read_archives(spark, str(tmp_path / "a")).collect()}
    last = {(b or ""): i for i, b in enumerate(bodies)}
    for i, body in enumerate(b or "" for b in bodies):
        assert got[i].payload_bytes == len(body.encode()) and got[i].problem is None
        assert (got[i].record_type, got[i].refers_to) == (
            ("response", None) if last[body] == i else ("revisit", last[body]))
        assert bytes(got[i].payload) == (body.encode() if last[body] == i else b"")
    for file in (tmp_path / "a").glob("part-*"):
        assert gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1") or not file.stat().st_size


def test_salvage_after_damage():
    import base64
    import hashlib
    digest = lambda b: base64.b32encode(hashlib.sha1(b).digest()).decode()
    plain = [archives.record(i, "u", b"page %d " % i * 50, digest(b"page %d " % i * 50), None) for i in range(5)]
    for stored in (plain, [archives.compressed(r) for r in plain]):
        # Deliberately damaged: bytes overwritten inside the second record, junk before the fourth, the last cut off.
        hurt = bytearray(stored[1])
        hurt[len(hurt) // 2:len(hurt) // 2 + 4] = b"\0\0\0\0"
        data = stored[0] + bytes(hurt) + stored[2] + b"junk" + stored[3] + stored[4][:-9]
        found = list(archives.salvage(data))
        assert [h and h["warc-record-id"] for _, _, h, _ in found] == [
            "<urn:page:0>", None, "<urn:page:2>", None, "<urn:page:3>", None]
        assert sum(length for _, length, _, _ in found) == len(data)


def test_damaged_bytes_are_logged(spark, tmp_path):
    pages = spark.createDataFrame([(i, "http://x", f"page {i} " * 40) for i in range(50)], "page_id long, url string, html string")
    archives.write_archives(pages.coalesce(1), str(tmp_path / "a"))
    file = next(f for f in (tmp_path / "a").glob("part-*") if f.stat().st_size)
    data = bytearray(file.read_bytes())
    starts = [at for at, length, _, _ in archives.salvage(bytes(data))]
    data[starts[7] + 40:starts[7] + 60] = b"\0" * 20  # deliberately damaged: the eighth record
    hurt = tmp_path / "hurt"
    hurt.mkdir()
    (hurt / "a.warc.gz").write_bytes(data)
    records, gaps = archives.recover(archives.read_archives(spark, str(hurt)), str(tmp_path / "found"))
    assert records.count() == 49
    assert [(g.path.rsplit("/")[-1], g.offset, g.length) for g in gaps.collect()] == [
        ("a.warc.gz", starts[7], starts[8] - starts[7])]


def test_archived_pages_of_odd_tables(spark, tmp_path):
    rows = [(1, "u", "same"), (1, "u", "same"), (2, None, "same"), (None, "v", None), (3, "w", "")]
    for name, pages in (("odd", rows), ("empty", [])):
        spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(str(tmp_path / name / "pages.parquet"))
    got = archives.archived_pages(spark, str(tmp_path / "odd")).collect()
    assert sorted((r.page_id or 0, r.payload_bytes, r.record_type, r.refers_to or 0) for r in got) == [
        (0, 0, "response", 0), (1, 4, "revisit", 2), (1, 4, "revisit", 2), (2, 4, "response", 0), (3, 0, "response", 0)]
    assert archives.archived_pages(spark, str(tmp_path / "empty")).count() == 0


def test_recall_and_odd_vectors(spark):
    rng = np.random.default_rng(0)
    vectors = rng.standard_normal((6000, 24))
    vectors[10:40] = vectors[10]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(9001, None), (9002, [0.0] * 24), (9003, [float("nan")] * 24), (9004, [None] * 24), (9005, [1.0, 2.0]), (9006, [])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = {}
    for r in neighbours.nearest(table, table.where("vec_id % 50 = 0 or vec_id in (10, 9001, 9005)")).collect():
        got.setdefault(r.query_id, {})[r["rank"]] = r.vec_id
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 6000, 50):
        near = unit @ unit[q]
        near[q] = -2
        hits += len(set(np.argsort(-near)[:5]) & set(got[q].values()))
    assert hits >= 0.9 * 5 * 120
    assert [got[10][k] for k in range(1, 6)] == [11, 12, 13, 14, 15]
    assert 9001 not in got and 9005 not in got
    few = table.where("vec_id < 3")
    assert neighbours.nearest(few, few).count() == 6
    assert neighbours.nearest(table.limit(0), table.limit(0)).count() == 0


def test_repeated_ids_tiny_vectors_and_large_equal_groups(spark):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((9000, 16))
    vectors[:3000] = vectors[0] + 0.0  # a third of all are equal
    vectors[8000:] *= 1e-200
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows + rows[3000:3100] + [(None, rows[5][1])], "vec_id long, embedding array<double>")
    asked = table.where("vec_id % 50 = 0 or vec_id is null")
    got = {}
    for r in neighbours.nearest(table, asked).collect():
        got.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    assert set(got) == set(range(0, 9000, 50))
    vectors[8000:] *= 1e200
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for q, found in got.items():
        assert sorted(found) == [1, 2, 3, 4, 5] and len({i for i, _ in found.values()}) == 5
        near = unit @ unit[q]
        near[q] = -2
        hits += sum(score >= np.sort(near)[-5] - 1e-9 for _, score in found.values())
        assert all(abs(near[i] - score) < 1e-9 for i, score in found.values())
    assert hits >= 0.9 * 5 * len(got)
    assert [got[100][k][0] for k in range(1, 6)] == [0, 1, 2, 3, 4]
