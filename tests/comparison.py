"""Helpers for running SQL in DuckDB and comparing results regardless of row order."""

from __future__ import annotations

import duckdb
import numpy as np
import pyarrow as pa

from ledgercast.sources.tables import SCHEMAS, location

# These metrics divide by a standard deviation floored at 1e-6, which amplifies floating-point error on constant columns.
COLUMN_TOLERANCES = {"mean_shift": 1e-6, "std_ratio": 1e-6}


def run_statement(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{location(data_dir, name)}')"
            )
        return pa.table(connection.sql(sql))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    actual, expected = _sort_canonically(actual), _sort_canonically(expected)
    assert actual.column_names == expected.column_names, (
        actual.column_names,
        expected.column_names,
    )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name]
        assert actual_col.type == expected_col.type, (
            name,
            actual_col.type,
            expected_col.type,
        )
        if pa.types.is_floating(actual_col.type):
            is_close = np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=COLUMN_TOLERANCES.get(name, 1e-10),
            )
            matches = is_close | (
                actual_col.is_null().to_numpy() & expected_col.is_null().to_numpy()
            )
        else:
            matches = np.array(
                [
                    a == b
                    for a, b in zip(actual_col.to_pylist(), expected_col.to_pylist())
                ],
                dtype=bool,
            )
        mismatches = np.flatnonzero(~matches)
        assert not mismatches.size, (
            name,
            mismatches.size,
            [t.slice(mismatches[0], 1).to_pylist() for t in (actual, expected)],
        )


def _sort_canonically(table: pa.Table) -> pa.Table:
    def normalize_type(data_type: pa.DataType) -> pa.DataType:
        if pa.types.is_timestamp(data_type):
            return pa.timestamp("us")
        return (
            pa.string()
            if pa.types.is_large_string(data_type) or pa.types.is_string_view(data_type)
            else data_type
        )

    table = table.cast(
        pa.schema([(field.name, normalize_type(field.type)) for field in table.schema])
    )
    return table.sort_by(
        [
            (field.name, "ascending")
            for field in table.schema
            if not pa.types.is_floating(field.type)
        ]
    )
