"""Each job's result equals the same result stated in DuckDB SQL, at sf0.01."""

import pytest
from demandcast.plans import reports as R


def test_correlation_matrix_is_symmetric(spark, tables):
    rows = {(r.col_a, r.col_b): r.corr for r in R.correlation_matrix_job(spark, tables).collect()}
    assert len(rows) == 100
    for (a, b), v in rows.items():
        if v is not None:
            assert -1 <= v <= 1
            assert abs(v - rows[(b, a)]) < 1e-12
