"""Helpers for building small tables and comparing results."""

import io
import json
import os
import time
from collections import Counter
from contextlib import redirect_stdout
from datetime import datetime, timezone
from itertools import combinations
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import udf

from pagetide import sql_checks
from pagetide.schemas import EVENT_COLUMNS, INPUT_TABLE_SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "map<string,bigint>": pa.map_(pa.string(), pa.int64()),
}


def parse_utc(text):
    """Parse an ISO timestamp as UTC. The date defaults to 2024-01-01 if omitted."""
    return datetime.fromisoformat(
        text if "-" in text else f"2024-01-01 {text}"
    ).replace(tzinfo=timezone.utc)


def event(seq, time="06:00", domain="a.org", user_id=1, **overrides):
    """Build a ``page_events`` row, using defaults for unspecified fields."""
    timestamp = parse_utc(time) if isinstance(time, str) else time
    row = {
        "seq": seq,
        "broker_time": timestamp,
        "event_time": timestamp,
        "domain": domain,
        "user_name": f"User{user_id}",
    }
    return (
        row
        | {
            "user_id": user_id,
            "user_is_bot": False,
            "page_id": seq,
            "page_title": f"P{seq}",
        }
        | overrides
    )


def make_arrow_table(table_name, rows):
    columns = (
        column.split(" ") for column in INPUT_TABLE_SCHEMAS[table_name].split(", ")
    )
    return pa.Table.from_pylist(
        list(rows),
        pa.schema((column, _ARROW_TYPES[data_type]) for column, data_type in columns),
    )


def write_tables(data_dir, **tables):
    """Write every input table to ``data_dir`` as Parquet. Omitted tables are written empty."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for table_name in INPUT_TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            Path(data_dir) / f"{table_name}.parquet",
        )
    return str(data_dir)


def append_table_file(data_dir, table_name, rows):
    """Add a part file to a table directory, with a later modification time than the existing files."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_index = len(list(table_dir.iterdir()))
    staging_path = Path(data_dir) / f"_{table_name}-{part_index}"
    pq.write_table(make_arrow_table(table_name, rows), staging_path)
    os.utime(staging_path, (time.time() - 1000 + 10 * part_index,) * 2)
    staging_path.rename(table_dir / f"part-{part_index}.parquet")


def drop_last_commit(storage_dir, stream_glob="*"):
    """Delete each matching checkpoint's latest commit to simulate a crash between writing and committing a batch."""
    for commits_dir in Path(storage_dir).glob(f"checkpoints/{stream_glob}/commits"):
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        for path in commits_dir.glob(f"*{last_batch_id}*"):
            path.unlink()


def flat(row):
    """Serialize an event as a flat topic record with a JSON payload."""
    fields = {name: row[name] for name in EVENT_COLUMNS} | {
        "event_time": row["event_time"].isoformat()
    }
    return {"seq": row["seq"], "payload": json.dumps(fields).encode()}


def frame(spark, rows, table_name="page_events"):
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def records(rows):
    """Collect a DataFrame as dictionaries, with timestamps in UTC regardless of the system time zone."""
    return rows.toArrow().to_pylist()


def collect_tuples(rows):
    return [tuple(row.values()) for row in records(rows)]


def to_row_multiset(table):
    """Convert an Arrow table to a multiset of rows, ignoring row order and floating-point noise."""
    return Counter(_normalize_value(row) for row in table.to_pylist())


def query(data_dir, sql):
    """Run a DuckDB query against the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_name in INPUT_TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        connection.execute(
            "CREATE VIEW events AS FROM page_events WHERE COLUMNS(*) IS NOT NULL"
        )
        return connection.sql(sql).to_arrow_table()


def query_rows(data_dir, sql):
    return list(zip(*(column.to_pylist() for column in query(data_dir, sql).columns)))


def assert_matches_sql(result_df, job_name, data_dir):
    actual = result_df.toArrow()
    expected = query(data_dir, sql_checks.load(job_name))
    assert actual.column_names == expected.column_names
    actual = to_row_multiset(actual)
    expected = to_row_multiset(expected)
    assert (actual - expected, expected - actual) == (Counter(), Counter())


def read_published_report(storage_dir, report_name):
    """Read the JSON Lines records from the latest version of a report."""
    latest_version_dir = max(
        Path(storage_dir, "reports", report_name).glob("version=*")
    )
    return [
        json.loads(line)
        for part in sorted(latest_version_dir.glob("part-*"))
        for line in part.read_bytes().splitlines()
    ]


def get_query_plan(rows, mode="simple"):
    """Return a DataFrame's query plan as a string."""
    with redirect_stdout(io.StringIO()) as output:
        rows.explain(mode)
    return output.getvalue()


def with_read_counter(rows):
    """Return a DataFrame with the same rows and an accumulator that counts every row evaluation."""
    read_counter = rows.sparkSession.sparkContext.accumulator(0)

    def count_read():
        read_counter.add(1)
        return True

    return (
        rows.filter(udf(count_read, "boolean", useArrow=False).asNondeterministic()()),
        read_counter,
    )


def best_modularity_gain(edge_weights, communities):
    """Return the maximum modularity gain from moving one node or merging two communities."""
    total_weight = sum(edge_weights.values())

    def compute_modularity(labels):
        strengths = Counter()
        for (a, b), weight in edge_weights.items():
            strengths[labels[a]] += weight
            strengths[labels[b]] += weight
        internal_weight = sum(
            weight for (a, b), weight in edge_weights.items() if labels[a] == labels[b]
        )
        return internal_weight / total_weight - sum(
            (strength / (2 * total_weight)) ** 2 for strength in strengths.values()
        )

    distinct_labels = sorted(set(communities.values()))
    moves = [
        communities | {node: label}
        for node in communities
        for label in [*distinct_labels, None]
    ]
    merges = [
        {node: a if label == b else label for node, label in communities.items()}
        for a, b in combinations(distinct_labels, 2)
    ]
    return max(map(compute_modularity, moves + merges)) - compute_modularity(
        communities
    )


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, list):
        return tuple(map(_normalize_value, value))
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)
    return round(value, 9) if isinstance(value, float) else value
