"""Every result with a DuckDB statement matches it, on clean and odd data."""

import pytest

from reviewscope import oracles
from reviewscope.plans import jobs
from tests.compare import diff

# Results built by streams are checked with the streams themselves.
BATCH_ORACLES = sorted(n for n in oracles.ORACLE_SQL if not n.startswith("stream_"))


@pytest.mark.parametrize("name", BATCH_ORACLES)
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_duckdb_statement(spark, request, name, which):
    data_dir = request.getfixturevalue(which)
    df = getattr(jobs, f"{name}_job")(spark, data_dir)
    only_spark, only_sql = diff(df, oracles.ORACLE_SQL[name], data_dir)
    assert not only_spark and not only_sql, (only_spark[:3], only_sql[:3])
