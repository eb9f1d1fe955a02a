"""Topics of comments."""

import datetime as dt
import random
from collections import Counter

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from threadlens.plans import topics
from threadlens.sources import schemas

LATER = dt.datetime(2026, 6, 1)


def write_tables(spark, folder, bodies):
    """Made-up comments, one a second from 2026-01-05, a Monday."""
    start = dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc).timestamp()
    rows = [(str(k), "p", None, None, body, 1, 0, start + k, LATER) for k, body in enumerate(bodies)]
    spark.createDataFrame(rows, schemas.COMMENT_FEED).repartition(4).write.parquet(f"{folder}/comment_feed.parquet")
    lexicon = spark.createDataFrame([("good", "polar", 70)], schemas.SENTIMENT_LEXICON)
    lexicon.write.parquet(f"{folder}/sentiment_lexicon.parquet")


def test_planted_topics_are_found(spark, tmp_out):
    draw = random.Random(3)
    letters = "abcdefghij"
    bodies = [" ".join(f"{g}{letters[draw.randrange(10)]}{letters[draw.randrange(10)]}" for _ in range(12)) for g in letters for _ in range(1000)]
    shuffled = [" ".join(sorted(b.upper().split())) for b in bodies[::100]]
    write_tables(spark, tmp_out, bodies + shuffled + ["[deleted]", "", "neverseen"])
    found = {int(r.comment_id): r for r in topics.discussion_topics(spark, tmp_out, f"{tmp_out}/out").collect()}
    assert len(found) == 10_103
    groups = Counter((found[k].topic, k // 1000) for k in range(10_000))
    assert sum(max(n for (t, _), n in groups.items() if t == topic) for topic in {t for t, _ in groups}) >= 7_000
    assert all(1 <= found[k].topic <= 10 and 0 < found[k].weight <= 1 for k in range(10_100))
    assert all(found[10_000 + k].topic == found[100 * k].topic for k in range(100))
    assert all((found[k].topic, found[k].weight) == (None, None) for k in range(10_100, 10_103))

    weeks = spark.read.parquet(f"{tmp_out}/out/weeks")
    assert weeks.agg(F.sum("n_comments")).first()[0] == 10_100
    assert {r.week for r in weeks.collect()} == {dt.date(2026, 1, 5)}
    words = spark.read.parquet(f"{tmp_out}/out/leading_words").collect()
    assert len(words) == 200 and {r.place for r in words} == set(range(1, 21))
    later = spark.createDataFrame([(bodies[0].split(),)], "terms array<string>")
    assert topics.label_topics(PipelineModel.load(f"{tmp_out}/out/model"), later).first().topic == found[0].topic


def test_no_word_to_learn_from(spark, tmp_out):
    write_tables(spark, tmp_out, ["one", "[removed]"])
    rows = topics.discussion_topics(spark, tmp_out).collect()
    assert sorted(map(tuple, rows)) == [("0", None, None), ("1", None, None)]
