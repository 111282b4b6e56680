"""Helpers for building small input tables and comparing results. All data is synthetic."""

import gzip
import itertools
import math
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from navflow import schemas
from navflow.sources.scratch import IterationState

TABLES = {
    "webrequest": schemas.REQUESTS,
    "page_raw": schemas.PAGE_DUMP,
    "redirect_raw": schemas.REDIRECT_DUMP,
    "pagelinks_raw": schemas.PAGELINKS_DUMP,
    "past_releases": schemas.RELEASES,
    "release_lines": schemas.RELEASE_LINES,
    "job_runs": schemas.JOB_RUNS,
    "namespace_prefixes": schemas.NAMESPACE_PREFIXES,
}

SEARCH_REFERER_CLASS = "external (search engine)"

_request_ids = itertools.count(1)


def url(title, lang="en"):
    return f"https://{lang}.encyclopedia.example/wiki/{title}"


def make_request(
    title, referer=None, lang="en", ts="2017-01-10 12:00", filed=None, **overrides
):
    """Build a human page view, with partition columns from ``filed`` if given, otherwise from ``ts``."""
    event_time = datetime.fromisoformat(ts) if isinstance(ts, str) else ts
    filed = (
        datetime.fromisoformat(filed) if isinstance(filed, str) else filed or event_time
    )
    return {
        "request_id": next(_request_ids),
        "ts": event_time,
        "referer": referer,
        "referer_class": None,
        "uri_path": f"/wiki/{title}",
        "pageview_info": [("page_title", title)],
        "normalized_host": {"project_class": "encyclopedia", "project": lang},
        "is_pageview": True,
        "agent_type": "user",
        "webrequest_source": "text",
        "year": filed.year,
        "month": filed.month,
        "day": filed.day,
        "hour": filed.hour,
        **overrides,
    }


def requests(n, *args, **kwargs):
    return [make_request(*args, **kwargs) for _ in range(n)]


def site(titles, redirects=(), links=(), lang="en", first_id=1):
    """Build the dump tables for one edition. Page IDs are sequential, and ``Talk:`` is namespace 1."""
    redirects = dict(redirects)
    ids = {
        title: page_id for page_id, title in enumerate([*titles, *redirects], first_id)
    }

    def split_namespace(title):
        return (
            (1, title.removeprefix("Talk:"))
            if title.startswith("Talk:")
            else (0, title)
        )

    return {
        "page_raw": [
            (ids[t], split_namespace(t)[0], t in redirects, split_namespace(t)[1], lang)
            for t in ids
        ],
        "redirect_raw": [
            (ids[src], *split_namespace(dst), lang) for src, dst in redirects.items()
        ],
        "pagelinks_raw": [
            (ids[src], *split_namespace(dst), lang) for src, dst in links
        ],
    }


def union_tables(*datasets):
    """Concatenate the rows of several datasets by table name."""
    names = {name for dataset in datasets for name in dataset}
    return {
        name: [row for dataset in datasets for row in dataset.get(name, [])]
        for name in names
    }


def make_link_rows(edges, month="2016-08", lang="en"):
    """Build archive rows of type ``link`` from (prev, curr, n) tuples."""
    return [(month, lang, prev, curr, "link", n) for prev, curr, n in edges]


def write_table(path, name, rows):
    schema = to_arrow_schema(TABLES[name])
    records = [
        r if isinstance(r, dict) else dict(zip(schema.names, r, strict=True))
        for r in rows
    ]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(folder, tables):
    for name in TABLES:
        write_table(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def run_sql(folder, sql):
    """Run ``sql`` in DuckDB against the tables in ``folder`` and return the column names and rows."""
    with duckdb.connect() as conn:
        for name in TABLES:
            conn.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        result = conn.sql(sql)
        return result.columns, result.fetchall()


def rows(df):
    """Collect ``df`` as a sorted list of tuples."""
    return sort_rows(tuple(row) for row in df.collect())


def sort_rows(tuples):
    def sort_key(row):
        return [(v is None, v) for v in row if not isinstance(v, float | list)]

    return sorted(tuples, key=sort_key)


def assert_same_rows(actual, expected):
    """Assert that two multisets of rows are equal, within a small floating-point tolerance."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for row, expected_row in zip(actual, expected, strict=False):
        assert all(map(_values_match, row, expected_row)) and len(row) == len(
            expected_row
        ), f"{row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


def _values_match(a, b):
    if isinstance(a, float) and b is not None:
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b


def read_data_files(folder):
    """Return the text of each part file directly under ``folder``."""
    return [
        (
            gzip.decompress(path.read_bytes())
            if path.suffix == ".gz"
            else path.read_bytes()
        ).decode()
        for path in sorted(Path(folder).glob("part-*"))
    ]


def final_plan(df):
    """Execute ``df`` and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def plan_nodes(df):
    """Execute ``df`` and return each physical plan node with its ancestors, nearest first."""

    def walk(node, ancestors):
        yield node, ancestors
        if node.nodeName() == "AdaptiveSparkPlan":
            children = [node.executedPlan()]
        elif node.nodeName().endswith("QueryStage"):
            children = [node.plan()]
        else:
            children = [node.children().apply(i) for i in range(node.children().size())]
        for child in children:
            yield from walk(child, [node, *ancestors])

    df.collect()
    return list(walk(df._jdf.queryExecution().executedPlan(), []))


def sum_plan_metric(df, node_prefix, metric_name):
    """Execute ``df`` and sum a Spark metric over plan nodes whose names start with ``node_prefix``."""
    nodes = [
        node for node, _ in plan_nodes(df) if node.nodeName().startswith(node_prefix)
    ]
    return sum(node.metrics().apply(metric_name).value() for node in nodes)


@contextmanager
def stages_run(spark):
    """Yield a list that is populated on exit with the metrics of each Spark stage run in the block."""
    sc, stages = spark.sparkContext, []
    job_group, jvm_sc = uuid4().hex, sc._jsc.sc()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield stages
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    jvm_sc.listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    stages += map(jvm_sc.statusStore().lastStageAttempt, sorted(stage_ids))


def track_shuffled_rows_per_iteration(monkeypatch):
    """Patch ``IterationState.advance`` to append each iteration's shuffled row count to the returned list."""
    row_counts = []
    original_advance = IterationState.advance

    def record_and_advance(state, table):
        row_counts.append(sum_plan_metric(table, "Exchange", "shuffleRecordsWritten"))
        return original_advance(state, table)

    monkeypatch.setattr(IterationState, "advance", record_and_advance)
    return row_counts


@contextmanager
def settings(spark, values):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class Stopped(Exception):
    """Raised to simulate a killed job."""


def fail_on_nth_call(monkeypatch, target, name, call_no=1):
    """Patch ``target.name`` to raise ``Stopped`` on call number ``call_no``; other calls run normally."""
    original = getattr(target, name)
    call_counter = itertools.count(1)

    def wrapper(*args, **kwargs):
        if next(call_counter) == call_no:
            raise Stopped
        return original(*args, **kwargs)

    monkeypatch.setattr(target, name, wrapper)
