"""Column profiles of loaded runs."""

import pytest
from pyspark.sql import functions as F

from tests.oracle import duck
from threadlens.plans import profiles
from threadlens.sources import schemas

COUNTS = ["n_rows", "n_null", "n_empty", "n_distinct", "prev_run_id", "rows_ratio", "null_share_change"]


def expected(tables_dir):
    con = duck(tables_dir)
    out = {}
    for table in profiles.RAW_TABLES:
        for field in schemas.TABLES[table].fields[2:]:
            c = field.name
            empty = f"count(*) FILTER ({c} IN ('', '['''']'))" if field.dataType.typeName() == "string" else "0"
            rows = con.execute(
                f"""WITH p AS (SELECT community, run_id, count(*) AS n, count(*) - count({c}) AS nulls, {empty} AS empty,
                                      count(DISTINCT {c}) AS kinds FROM {table} GROUP BY ALL)
                SELECT *, lag(run_id) OVER w, n / lag(n) OVER w, nulls / n - lag(nulls / n) OVER w
                FROM p WINDOW w AS (PARTITION BY community ORDER BY run_id)"""
            ).fetchall()
            out.update({(table, community, run, c): tuple(rest) for community, run, *rest in rows})
    return out


def same(found, tables_dir):
    rows = found.collect()
    wanted = expected(tables_dir)
    assert len(rows) == len(wanted)
    for r in rows:
        want = wanted[r.table_name, r.community, r.run_id, r.column_name]
        assert [r[c] for c in COUNTS] == [pytest.approx(x) if isinstance(x, float) else x for x in want]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_profiles_match_plain_counts(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    same(profiles.profile_loaded_runs(spark, tables_dir), tables_dir)


def test_runs_loaded_later_are_profiled_alone(spark, odd_dir, tmp_out):
    def load(condition):
        for name in profiles.RAW_TABLES:
            rows = spark.read.parquet(f"{odd_dir}/{name}.parquet").where(condition)
            rows.write.mode("append").parquet(f"{tmp_out}/{name}.parquet")
        same(profiles.profile_loaded_runs(spark, tmp_out, f"{tmp_out}/profiles"), tmp_out)
        stored = spark.read.parquet(f"{tmp_out}/profiles")
        newest = stored.agg(F.max("batch_id")).first()[0]
        return {r.run_id for r in stored.where(F.col("batch_id") == newest).select("run_id").distinct().collect()}

    runs = [r.run_id for r in spark.read.parquet(f"{odd_dir}/raw_comments.parquet").select("run_id").distinct().collect()]
    runs.sort()
    early, late = runs[20], runs[21]
    assert max(load(F.col("run_id") <= early)) == early
    assert min(load(F.col("run_id") > early)) == late
    assert load(F.col("run_id") == early) == {early}  # loaded twice
    assert load(F.lit(False)) == {early}  # nothing new: the last stored profiles are still the newest


def test_smallest_and_greatest_values(spark):
    rows = spark.createDataFrame([("a", "1", 9, "b"), ("a", "1", 10, None), ("a", "1", None, "B")], "community string, run_id string, n long, t string")
    found = {r.column_name: (r.min_value, r.max_value, r.n_distinct) for r in profiles.profile_runs(rows).collect()}
    assert found == {"n": ("9", "10", 2), "t": ("B", "b", 2)}
