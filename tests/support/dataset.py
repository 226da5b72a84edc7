"""A folder of input tables, as the jobs and as DuckDB see it."""

import os
from collections.abc import Mapping, Sequence
from importlib import resources
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

_ID = pa.int64()
_TEXT = pa.string()
_TIME = pa.timestamp("us")
_NUMBERS = pa.list_(pa.float64())
_LOG_COLUMNS = {
    "user_id": _ID,
    "movie_id": _ID,
    "rating": pa.float64(),
    "rated_at": _TIME,
}

COLUMNS = {
    "ratings": _LOG_COLUMNS,
    "new_ratings": _LOG_COLUMNS,
    "movies": {"movie_id": _ID, "title": _TEXT, "genres": _TEXT},
    "movie_tags": {"user_id": _ID, "movie_id": _ID, "tag": _TEXT, "tagged_at": _TIME},
    "csv_files": {
        "file_id": _ID,
        "feed": _TEXT,
        "delivered_at": _TIME,
        "csv_text": _TEXT,
    },
    "requests": {
        "request_id": _ID,
        "asked_at": _TIME,
        "user_id": _ID,
        "title": _TEXT,
        "genre": _TEXT,
        "top_n": pa.int32(),
    },
    "user_vectors": {"user_id": _ID, "dot_vec": _NUMBERS, "mlp_vec": _NUMBERS},
    "movie_vectors": {"movie_id": _ID, "dot_vec": _NUMBERS, "mlp_vec": _NUMBERS},
    "dense_layers": {
        "layer_no": _ID,
        "n_in": pa.int32(),
        "n_out": pa.int32(),
        "weights": _NUMBERS,
        "bias": _NUMBERS,
    },
}


def get_sample_folder(name: str) -> Path:
    """One set of sample tables, such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"]) / name


def read_reference_sql(job) -> str:
    """The SQL kept beside a job that states the job's result."""
    package = job.__module__.rpartition(".")[0]
    return (resources.files(package) / "sql" / f"{job.__name__}.sql").read_text(
        encoding="utf-8"
    )


def write_rows(path: Path, table: str, rows: Sequence[tuple]) -> None:
    """Write tuples as one Parquet file with the columns of an input table."""
    columns = COLUMNS[table]
    records = [dict(zip(columns, row)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, pa.schema(columns)), path)


class Dataset:
    """The input tables in ``folder``, with a DuckDB view of each."""

    def __init__(self, folder: Path | str):
        self.folder = str(folder)
        self.database = duckdb.connect()
        for table in COLUMNS:
            self.database.read_parquet(f"{folder}/{table}.parquet").create_view(table)

    @classmethod
    def write(cls, folder: Path, rows: Mapping[str, Sequence[tuple]]) -> "Dataset":
        """Write the given rows. Tables that are not named are empty."""
        folder.mkdir(exist_ok=True)
        for table in COLUMNS:
            write_rows(folder / f"{table}.parquet", table, rows.get(table, ()))
        return cls(folder)

    def query(self, sql: str, **more_tables: pa.Table | pd.DataFrame) -> pa.Table:
        for name, table in more_tables.items():
            self.database.register(name, table)
        return self.database.sql(sql).to_arrow_table()

    def frame(self, sql: str, **more_tables: pa.Table | pd.DataFrame) -> pd.DataFrame:
        return self.query(sql, **more_tables).to_pandas()

    def rows(self, sql: str, **more_tables: pa.Table | pd.DataFrame) -> list[tuple]:
        return list(
            zip(*(column.to_pylist() for column in self.query(sql, **more_tables)))
        )
