"""Helpers for building inputs and comparing results."""

import json
import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from talentlens import schemas
from talentlens.jobs import read_reference_sql
from talentlens.operators.sizing import create_local_dataframe

DATA_TABLES = (
    schemas.LANDED_FILES,
    schemas.RAW_OFFERS,
    schemas.SURVEY_RESPONSES,
    schemas.COURSE_PAGES,
    schemas.SKILL_ALIASES,
    schemas.DEPARTMENTS,
    *schemas.LOADED_TABLES,
)


def make_arrow_table(table, records):
    """Build an Arrow table from dicts or tuples of leading columns. Missing columns are null."""
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(table.columns, row))
        for row in records
    ]
    return pa.Table.from_pylist(
        row_dicts, to_arrow_schema(StructType.fromDDL(table.ddl))
    )


def make_dataframe(spark, table, records):
    """Build a DataFrame with the table's schema from records in ``make_arrow_table`` format."""
    full_rows = [row.values() for row in make_arrow_table(table, records).to_pylist()]
    return create_local_dataframe(spark, full_rows, table.ddl)


def write_tables(data_dir, **records_by_table):
    """Write every data table as Parquet and return the directory. Omitted tables are empty."""
    assert set(records_by_table) <= {table.name for table in DATA_TABLES}
    for table in DATA_TABLES:
        arrow_table = make_arrow_table(table, records_by_table.get(table.name, []))
        pq.write_table(arrow_table, Path(data_dir) / f"{table.name}.parquet")
    return str(data_dir)


def read_records(data_dir, table_name):
    """Read a Parquet table from the data directory as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def rows(df, *columns):
    """Collect a DataFrame as a list of tuples, optionally selecting columns first."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def evaluate(spark, column_fn, values, data_type="string"):
    """Apply a column function to the values and return a dict mapping each to its result."""
    df = create_local_dataframe(
        spark, [(value,) for value in values], f"value {data_type}"
    )
    return dict(rows(df, "value", column_fn(df["value"])))


def run_reference_sql(job_name, data_dir):
    """Run a job's reference SQL in DuckDB and return the column names and rows."""
    with duckdb.connect() as connection:
        for table in DATA_TABLES:
            connection.read_parquet(f"{data_dir}/{table.name}.parquet").create_view(
                table.name
            )
        result = connection.sql(read_reference_sql(job_name))
        return list(result.columns), result.fetchall()


def physical_plan(df):
    """Return the physical plan as text: the final plan after execution, else the initial one."""
    return df._jdf.queryExecution().executedPlan().toString()


def collect_shuffle_stats(df):
    """Execute a DataFrame and return the schema and row count of each shuffle."""

    def walk_plan(node):
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            yield from walk_plan(node.executedPlan())
        elif node_type.endswith("QueryStageExec"):
            yield from walk_plan(node.plan())
        elif node_type == "ShuffleExchangeExec":
            records_written = node.metrics().apply("shuffleRecordsWritten").value()
            yield StructType.fromJson(json.loads(node.schema().json())), records_written
        for i in range(node.children().size()):
            yield from walk_plan(node.children().apply(i))

    df.collect()
    return list(walk_plan(df._jdf.queryExecution().executedPlan()))


def _sort_key(row):
    return [
        f"{value:.6e}" if isinstance(value, float) else repr(value) for value in row
    ]


def _values_match(found, expected):
    if isinstance(found, float) and expected is not None:
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-12)
    return found == expected


def assert_same_rows(found, expected, ordered=False):
    """Assert that two lists of tuples contain the same rows, with a small tolerance for floats."""
    if not ordered:
        found = sorted(found, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for found_row, expected_row in zip(found, expected):
        assert len(found_row) == len(expected_row) and all(
            map(_values_match, found_row, expected_row)
        ), f"{found_row} != {expected_row}"
    assert len(found) == len(expected), f"{len(found)} rows instead of {len(expected)}"


def write_landing_folder(data_dir, landing_dir):
    """Export raw inputs as plain landing files, including only the active alias dictionary."""
    aliases = {
        row["alias"]: row["canonical"]
        for row in read_records(data_dir, "skill_aliases")
    }
    contents = {("aliases", "aliases.json"): json.dumps(aliases)}
    for file in read_records(data_dir, "landed_files"):
        if file["kind"] != "aliases":
            contents[file["kind"], Path(file["path"]).name] = file["content"]
    for page in sorted(
        read_records(data_dir, "course_pages"), key=lambda page: page["path"]
    ):
        name = page["slug"] if page["kind"] == "detail" else Path(page["path"]).stem
        contents.setdefault((page["kind"], f"{name}.html"), page["html"] or "")
    for (kind, name), content in contents.items():
        (landing_dir / kind).mkdir(parents=True, exist_ok=True)
        (landing_dir / kind / name).write_bytes(content.encode())
    return str(landing_dir)
