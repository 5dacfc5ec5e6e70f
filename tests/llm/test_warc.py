import gzip
import hashlib
import random
from pathlib import Path

from groundtime.llm.warc import LoserTree, merged_index, read_archives, read_records, url_key, write_archives


def test_loser_tree_merges_runs():
    rng = random.Random(1)
    for count in (0, 1, 2, 3, 7, 16):
        runs = [sorted((str(rng.randrange(20)), "t", rng.randrange(5)) for _ in range(rng.randrange(9))) for _ in range(count)]
        assert list(LoserTree(runs)) == sorted(row for run in runs for row in run)


def test_url_key():
    assert url_key("https://Me@WWW.Example.com:8080/a?b#c") == "com,example,www)/a?b"
    assert url_key("http://example.com") == "com,example)/"
    assert url_key("no url") == "no url"


def test_round_trip(spark, tmp_path):
    long, short = "<p>ünï\r\n\r\nWARC/1.1\r\n" + "x" * 100, "<p>"
    rows = [(i, f"http://h{i % 3}.example.com/{i % 4}", [long, short, f"{long}{i}", None, ""][i % 5]) for i in range(60)]
    rows += [(60, None, long), (None, "http://a b\r\n/c", long), (61, "http://x.example.com/", "y" * 200), (61, "http://x.example.com/", "y" * 200)]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 as digest").repartition(5)
    folder = f"{tmp_path}/archives"
    write_archives(frame, folder)
    index = merged_index(read_archives(spark, folder)).collect()

    order = [(r.url_key, r.captured_at, r.page_id is not None, r.page_id or 0) for r in index]
    assert order == sorted(order)
    assert len(index) == len(rows)
    first = {}
    for page, _, text in rows:
        if page is not None and len((text or "").encode()) >= 100:
            first[text] = min(page, first.get(text, page))
    payload = {page: text for page, _, text in rows}
    for r in index:
        text = payload[r.page_id]
        data = (text or "").encode()
        origin = first.get(text, r.page_id)
        assert (r.payload_bytes, r.payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        assert (r.record_type, r.refers_to) == (("response", None) if origin == r.page_id else ("revisit", origin))

    with gzip.open(next(Path(folder).glob("*.gz"))) as stream:
        assert all(fields["WARC-Record-ID"] for _, fields, _ in read_records(stream))


def test_empty_table(spark, tmp_path):
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{tmp_path}/none")
    assert merged_index(read_archives(spark, f"{tmp_path}/none")).collect() == []
