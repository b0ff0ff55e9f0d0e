"""The archive gives back every page, and stores each payload once."""

import base64
import gzip
import hashlib
import os
import glob

import pytest
from pyspark.sql import functions as F

from flowsieve.llm import jobs
from flowsieve.llm.warc import base32_sha1, read_headers, read_payloads, restore_records, write_archive
from flowsieve.session import new_run_dir

PAGES = [(5, "http://a/5", "<p>one</p>"), (3, "http://a/3", "<p>one</p>"), (9, None, None), (2, "http://b\r\nX: y", ""),
         (7, "http://a/7", "é\r\n\r\nWARC/1.1\r\n\r\n😀" * 500), (8, "http://a/8", "<p>two</p>"), (8, "http://a/8", "<p>two</p>"), (None, "u", "<p>one</p>")]


def archive(spark, pages, **options):
    folder = new_run_dir(spark, "test")
    write_archive(spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, key string"), folder, **options)
    return folder


def test_round_trip(spark):
    folder = archive(spark, PAGES)
    got = sorted((r.id is None, r.id or 0, r.record.split(b"\r\n\r\n", 1)[1].removesuffix(b"\r\n\r\n")) for r in restore_records(spark, folder).collect())
    assert got == sorted((i is None, i or 0, (t or "").encode()) for i, _, t in PAGES)
    assert read_payloads(spark, folder).count() == len({t or "" for _, _, t in PAGES})
    rows = {r.id: r for r in read_headers(spark, folder).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in rows.items()} == {
        3: ("response", None), 5: ("revisit", 3), None: ("revisit", 3), 2: ("response", None), 9: ("revisit", 2), 7: ("response", None), 8: ("response", None)}
    assert "X: y" not in rows[2].header.split("\r\n")


def test_small_payloads_are_responses(spark):
    rows = read_headers(spark, archive(spark, PAGES, least_bytes=11)).collect()
    assert {r.record_type for r in rows} == {"response"}


def test_large_payloads_fill_few_to_a_file(spark):
    folder = archive(spark, [(i, "u", chr(97 + i) * size) for i, size in enumerate([9, 99, 1 << 16, (1 << 16) + 1, 1 << 22, (1 << 22) + 1, 5 << 20])])
    files = glob.glob(os.path.join(folder.removeprefix("file:"), "payloads", "*.gz"))
    held = [[len(r) for r in gzip.open(f).read().split(b"\r\n\r\n")[1::2]] for f in files]
    assert sorted(n for f in held for n in f) == [9, 99, 1 << 16, (1 << 16) + 1, 1 << 22, (1 << 22) + 1, 5 << 20]
    assert all(len(f) == 1 for f in held if max(f, default=0) > 1 << 22)
    assert restore_records(spark, folder).count() == 7


def test_damage_is_noticed(spark):
    folder = archive(spark, PAGES[:1])
    path, = (p for p in glob.glob(os.path.join(folder.removeprefix("file:"), "payloads", "*.gz")) if gzip.open(p).read())
    with open(path, "rb") as file:
        data = gzip.decompress(file.read())
    with open(path, "wb") as file:
        file.write(gzip.compress(data.replace(b"one", b"0ne")))
    for crc in glob.glob(os.path.join(os.path.dirname(path), ".*.gz.crc")):
        with open(crc, "wb"):
            pass
    with pytest.raises(Exception, match="damaged payload|[Cc]hecksum|EOF"):
        read_payloads(spark, folder).collect()


def test_digest_and_empty_table(spark):
    text = "<p>é</p>"
    want = base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()
    assert spark.createDataFrame([(text,)], "t string").select(base32_sha1("t")).first()[0] == want
    folder = archive(spark, [])
    assert restore_records(spark, folder).count() == 0


def test_the_job_believes_the_records_alone(spark, tmp_path, monkeypatch):
    """What it reports is in the headers; one that is changed changes the result or stops it."""
    spark.createDataFrame(PAGES, "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    digest = lambda t: base64.b32encode(hashlib.sha1((t or "").encode()).digest()).decode()
    least = {t or "": min(i for i, _, u in PAGES if i is not None and (u or "") == (t or "")) for _, _, t in PAGES}
    want = [(i, len((t or "").encode()), digest(t), *(("response", None) if i == least[t or ""] else ("revisit", least[t or ""]))) for i, _, t in PAGES]
    assert sorted(map(tuple, jobs.web_archive(spark, str(tmp_path)).collect()), key=str) == sorted(want, key=str)
    monkeypatch.setattr(jobs.warc, "read_headers", lambda *a: read_headers(*a).withColumn("header", F.regexp_replace("header", "revisit\r", "metadata\r")))
    assert {r.record_type for r in jobs.web_archive(spark, str(tmp_path)).collect()} == {"response", "metadata"}
    monkeypatch.setattr(jobs.warc, "read_headers", lambda *a: read_headers(*a).withColumn("header", F.regexp_replace("header", "sha1:.", "sha1:9")))
    with pytest.raises(Exception, match="wrong digest"):
        jobs.web_archive(spark, str(tmp_path)).collect()
