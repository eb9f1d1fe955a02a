"""Upvote forecasts: which posts get one, how good they are, and odd feeds."""

import math

import pytest
from pyspark.ml import PipelineModel

from tests.oracle import duck
from threadlens.plans import forecasts
from threadlens.sources import schemas

POSTS = """WITH c AS (SELECT date_trunc('day', max(fetched_at)) - INTERVAL 14 DAY AS cutoff FROM post_feed),
p AS (SELECT id, min(fetched_at) AS a, max(fetched_at) AS b FROM post_feed GROUP BY id)
SELECT id, (SELECT min(ups) FROM post_feed f WHERE f.id = p.id AND fetched_at = a),
       CASE WHEN b - a >= INTERVAL 36 HOUR THEN (SELECT max(ups) FROM post_feed f WHERE f.id = p.id AND fetched_at = b) END
FROM p, c WHERE a >= cutoff"""


@pytest.mark.parametrize("folder", ["data_root", "odd_dir"])
def test_forecasts_of_new_posts(spark, request, folder, tmp_out):
    tables_dir = request.getfixturevalue(folder)
    if folder == "data_root":
        tables_dir += "/sf0.1"
    rows = forecasts.forecast_post_upvotes(spark, tables_dir, f"{tmp_out}/model").collect()
    assert sorted((r.submission_id, r.first_ups, r.final_ups) for r in rows) == sorted(duck(tables_dir).execute(POSTS).fetchall())
    assert all(r.forecast_ups >= 0 for r in rows)
    settled = [r for r in rows if r.final_ups is not None]

    def error(column):
        return sum(abs(math.log1p(max(r[column], 0)) - math.log1p(max(r.final_ups, 0))) for r in settled) / len(settled)

    if folder == "data_root":
        assert error("forecast_ups") <= 0.4 * error("first_ups")
    seen = forecasts.first_and_last_fetch(spark.read.parquet(f"{tables_dir}/post_feed.parquet"))
    again = {r.submission_id: r.forecast_ups for r in forecasts.forecast(PipelineModel.load(f"{tmp_out}/model"), seen).collect()}
    assert all(again[r.submission_id] == r.forecast_ups for r in rows)


def test_empty_feed(spark, tmp_out):
    spark.createDataFrame([], schemas.POST_FEED).write.parquet(f"{tmp_out}/post_feed.parquet")
    assert forecasts.forecast_post_upvotes(spark, tmp_out).count() == 0
