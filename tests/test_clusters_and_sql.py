"""Connected components against union-find, and reports against their SQL."""

import math
import os
import random

import duckdb
import pytest

from groundtime import jobs
from groundtime.operators.clusters import component_roots, connected_components
from groundtime.plans import analytics, feed_quality

TABLES = ["interruptions", "stored_events", "fail_codes", "root_codes", "component_suppliers", "event_code_links",
          "part_removals", "review_rows", "feed_files", "file_log"]


def test_a_long_chain_is_one_component(spark):
    chain = list(range(1000))
    random.Random(3).shuffle(chain)
    links = spark.createDataFrame(list(zip(chain, chain[1:])), "node long, other long")
    roots = component_roots(links).collect()
    assert len(roots) == 999
    assert {r.root for r in roots} == {0}


def test_components_match_union_find(spark):
    random.seed(3)
    nodes = [(f"f{i % 3}", i) for i in range(60)]
    edges = [(f, i, f"h{random.randrange(25)}") for (f, i) in nodes if random.random() < 0.8]
    edges += [(f, i, "chain" + str(i // 2)) for (f, i) in nodes]
    got = connected_components(
        spark.createDataFrame(nodes, "source_file string, row_idx bigint"),
        spark.createDataFrame(edges, "source_file string, row_idx bigint, hub string"),
        ["source_file", "row_idx"],
    ).collect()
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    hubs = {}
    for f, i, h in edges:
        hubs.setdefault(h, []).append((f, i))
    for members in hubs.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = {}
    for n in nodes:
        comps.setdefault(find(n), []).append(n)
    want = {n: (min(c), len(c)) for c in comps.values() for n in c}
    for r in got:
        rep, size = want[(r.source_file, r.row_idx)]
        assert (r.label.source_file, r.label.row_idx) == rep and r.size == size


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    return v


CASES = [
    ("downtime_by_aircraft_month", analytics.DOWNTIME_BY_AIRCRAFT_MONTH_SQL),
    ("store_interruption_coverage", analytics.STORE_INTERRUPTION_COVERAGE_SQL),
    ("repeat_defects", analytics.REPEAT_DEFECTS_SQL),
    ("open_events", analytics.OPEN_EVENTS_SQL),
    ("top_fail_codes", analytics.TOP_FAIL_CODES_SQL),
    ("supplier_downtime", analytics.SUPPLIER_DOWNTIME_SQL),
    ("downtime_by_chapter", analytics.DOWNTIME_BY_CHAPTER_SQL),
    ("orphan_links", analytics.ORPHAN_LINKS_SQL),
    ("split_problem_action", jobs.SPLIT_PROBLEM_ACTION_SQL),
    ("route_by_path", jobs.ROUTE_BY_PATH_SQL),
    ("scan_records", jobs.SCAN_RECORDS_SQL),
    ("null_placeholder_parts", jobs.NULL_PLACEHOLDER_PARTS_SQL),
    ("parse_flag", jobs.PARSE_FLAG_SQL),
    ("null_sentinels", jobs.NULL_SENTINELS_SQL),
    ("pad_chapter", jobs.PAD_CHAPTER_SQL),
    ("html_to_text", jobs.HTML_TO_TEXT_SQL),
    ("chapter_alerts", analytics.CHAPTER_ALERTS_SQL),
    ("file_status_periods", feed_quality.FILE_STATUS_PERIODS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_against_sql(spark, data_root, scale, name, sql):
    folder = f"{data_root}/{scale}"
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    got = sorted((tuple(_norm(x) for x in r) for r in getattr(jobs, name)(spark, folder).collect()), key=repr)
    want = sorted((tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()), key=repr)
    assert got == want
