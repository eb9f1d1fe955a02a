"""Influence, circles, coordination, lifetimes and audiences."""

import datetime as dt
import itertools
import random

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.oracle import check, duck
from threadlens.operators import audience, author_graph, coordination, lifetimes, shared_audiences, triads
from threadlens.oracle import reference_sql
from threadlens.plans import communities
from threadlens.sources import schemas

DAY = 86_400
LATER = dt.datetime(2026, 6, 1)


def comments_of(spark, rows):
    """Made-up comments: id, post, parent, author, seconds since 1970."""
    full = [(i, post, parent, author and (author,), "text", 1, 0, float(at), LATER) for i, post, parent, author, at in rows]
    return spark.createDataFrame(full, schemas.COMMENT_FEED)


def posts_of(spark, rows):
    """Made-up posts: id, community, author, seconds since 1970."""
    full = [(i, sub, author and (author,), "t", "", 1, 0, float(at), "u", 0, LATER) for i, sub, author, at in rows]
    return spark.createDataFrame(full, schemas.POST_FEED)


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
@pytest.mark.parametrize("job", [communities.author_triads, communities.synchronised_commenters, communities.thread_lifetimes])
def test_matches_reference_sql(spark, request, folder, job):
    tables_dir = request.getfixturevalue(folder)
    check(job(spark, tables_dir), tables_dir, reference_sql(job.__name__))


def test_answers_of_a_small_forum(spark):
    posts = posts_of(spark, [("p", "s", "ann", 0), ("q", "s", None, 0)])
    comments = comments_of(
        spark,
        [
            ("1", "p", None, "bob", 1), ("2", "p", "1", "ann", 2), ("3", "p", "1", "ann", 3), ("4", "p", "1", "bob", 4),
            ("5", "q", None, "bob", 5), ("6", "p", "gone", "cat", 6), ("7", "p", None, None, 7), ("8", "p", "7", "cat", 8),
            ("p", "p", None, "dan", 9), ("9", "nowhere", None, "dan", 9),
        ],
    )
    found = author_graph.author_answers(posts, comments)
    assert sorted(map(tuple, found.collect())) == [("ann", "bob", 2), ("bob", "ann", 1), ("dan", "ann", 1)]


def test_influence_of_a_solved_graph(spark):
    # b and c answer a; a answers nobody.  With x for b and c: x = 0.05 + 0.85 / 3 * a and a = x + 1.7 * x.
    answers = spark.createDataFrame([("b", "a", 3), ("c", "a", 1)], "answerer string, answered string, n long")
    found = {r.author: tuple(r)[1:] for r in author_graph.author_influence(answers).collect()}
    x = 0.05 / (1 - 0.85 * 2.7 / 3)
    assert found["a"] == (pytest.approx(2.7 * x, rel=1e-4), 4, 2)
    assert found["b"] == found["c"] == (pytest.approx(x, rel=1e-4), 0, 0)


def test_influence_equals_the_linear_system(spark):
    draw = random.Random(2)
    edges = {(f"u{draw.randrange(60) ** 2 // 60}", f"u{draw.randrange(60)}"): draw.randint(1, 9) for _ in range(200)}
    edges = {k: n for k, n in edges.items() if k[0] != k[1]}
    names = sorted({x for k in edges for x in k})
    w = np.zeros((len(names), len(names)))
    for (b, a), n in edges.items():
        w[names.index(a), names.index(b)] = n
    given = w.sum(0)
    passed = np.where(given > 0, w / np.maximum(given, 1), 1 / len(names))
    wanted = np.linalg.solve(np.eye(len(names)) - 0.85 * passed, np.full(len(names), 0.15 / len(names)))
    rows = spark.createDataFrame([(*k, n) for k, n in edges.items()], "answerer string, answered string, n long")
    found = {r.author: r.influence for r in author_graph.author_influence(rows).collect()}
    assert [found[n] for n in names] == pytest.approx(wanted, rel=5e-4)
    assert sum(found.values()) == pytest.approx(1)


def test_no_answers(spark):
    none = spark.createDataFrame([], "answerer string, answered string, n long")
    assert author_graph.author_influence(none).count() == 0
    assert author_graph.author_circles(none).count() == 0


def test_circles_are_the_planted_groups(spark):
    draw = random.Random(4)
    names = [f"{draw.randrange(10**6):06}" for _ in range(100)]
    group = {n: k // 20 for k, n in enumerate(names)}
    edges = {(a, b): 1 for a in names for b in names if a != b and group[a] == group[b]}
    while sum(group[a] != group[b] for a, b in edges) < 0.02 * len(edges):
        a, b = draw.sample(names, 2)
        edges[a, b] = 1
    rows = spark.createDataFrame([(*k, n) for k, n in edges.items()], "answerer string, answered string, n long")
    found = author_graph.author_circles(rows).collect()
    assert sorted(map(tuple, author_graph.author_circles(rows.repartition(7, "n", "answered")).collect())) == sorted(map(tuple, found))
    least = {g: min(n for n in names if group[n] == g) for g in group.values()}
    assert all((r.circle, r.n_authors) == (least[group[r.author]], 20) for r in found)
    assert all(r.n_inside == 38 and r.n_answers >= 38 for r in found)


def test_circles_hold_together(spark, small_dir):
    found = {r.author: r for r in communities.author_circles(spark, small_dir).collect()}
    for circle in {r.circle for r in found.values()}:
        members = {a for a, r in found.items() if r.circle == circle}
        assert min(members) == circle and all(found[a].n_authors == len(members) for a in members)
        assert len(members) == 1 or all(found[a].n_inside > 0 for a in members)


def test_meetings_at_the_edges_of_a_minute(spark):
    # Invented times: 60 seconds apart counts, also across a bucket's edge; 60.5 doesn't.
    rows = []
    for k, (t, gap) in enumerate([(59.5, 60), (0, 60), (119, -60), (60, 60.5), (30, 0)]):
        rows += [(f"a{k}", f"p{k}", None, "ann", 600 + t), (f"b{k}", f"p{k}", None, "Bob", 600 + t + gap)]
    rows += [("x", "p0", None, "ann", 640), ("y", "p0", None, None, 640)]
    found = coordination.synchronised_commenters(comments_of(spark, rows)).collect()
    assert list(map(tuple, found)) == [("Bob", "ann", 4, 5, 0.8)]


@pytest.mark.parametrize(("crowd", "looked_up"), [(0, 9), (4, 6), (6, 0)])
def test_shared_posts_of_small_and_crowded_posts(spark, monkeypatch, crowd, looked_up):
    # Made-up comments, some without post, author or time and some repeated: six authors are on six posts, two on three others.
    draw = random.Random(7)
    names = ["Ann", "bob", "cat", "dan", "eve", "Zoë"]
    rows = [(f"{k}", draw.choice([*"pqrstu", None]), None, draw.choice([*names, None]), draw.randrange(900)) for k in range(200)]
    rows += [(f"{p}{a}0", p, None, a, 5000) for p in "pqrstu" for a in names[::5]] + [(f"{p}{a}9", p, None, a, 0) for p in "pqrstu" for a in names]
    rows += [(f"{p}{a}", p, None, a, 5000) for p in "vwx" for a in ("bob", "Zoë")]
    on, met = {}, {}
    for (i, p, _, a, t), (j, q, _, b, u) in itertools.product(rows, repeat=2):
        if p and p == q and a and b and a < b:
            on.setdefault((a, b), set()).add(p)
            if not i.endswith("9") and not j.endswith("9") and abs(t - u) <= 60:
                met.setdefault((a, b), set()).add(p)
    want = sorted((*k, len(v), len(on[k]), len(v) / len(on[k])) for k, v in met.items() if len(v) >= 3)

    seen, both_on = [], coordination._both_on
    monkeypatch.setattr(coordination, "_both_on", lambda pairs, posts: seen.append(posts.select("submission_id").distinct().count()) or both_on(pairs, posts))
    comments = comments_of(spark, rows + rows[:30]).withColumn("created_utc", F.expr("IF(id LIKE '%9', NULL, created_utc)"))
    found = coordination.synchronised_commenters(comments, crowd=crowd).collect()
    assert len(want) > 3 and sorted(map(tuple, found)) == want
    assert seen == [looked_up]


def test_open_threads_are_not_counted_as_ended(spark):
    # Ages 0, 2, 2 (open) and 4 (open); comments end on day 20.
    posts = posts_of(spark, [("a", "S", "x", 0), ("b", "s", "x", 0), ("c", "s", "x", 17 * DAY), ("d", "s", "x", 16 * DAY), ("e", "t", "x", 0)])
    last = [("a", 5), ("b", 2.5 * DAY), ("c", 19.5 * DAY), ("d", 20 * DAY)]
    comments = comments_of(spark, [(p, p, None, "y", at) for p, at in last] + [("z", "unknown", None, "y", 90 * DAY)])
    found = sorted(map(tuple, lifetimes.thread_lifetimes(posts, comments).collect()))
    survival = [0.75, 0.75, 0.5, 0.5, 0.5]
    assert found == [("s", k, n, e, pytest.approx(s)) for k, (n, e, s) in enumerate(zip([4, 3, 3, 1, 1], [1, 0, 1, 0, 0], survival, strict=True))]


def test_audience_of_any_range(spark, sf_dir, tmp_out):
    found = communities.audience_by_range(spark, sf_dir, f"{tmp_out}/daily").collect()
    con: duckdb.DuckDBPyConnection = duck(sf_dir)
    con.execute(
        """CREATE TABLE c AS WITH p AS (SELECT id, lower(arg_max(subreddit, (fetched_at, ups))) AS community FROM post_feed GROUP BY id)
        SELECT community, author.name AS author, CAST(to_timestamp(created_utc) AS DATE) AS day
        FROM (SELECT * FROM comment_feed QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, ups DESC) = 1) c
        JOIN p ON p.id = submission_id"""
    )
    exact = "SELECT count(*), count(DISTINCT author) FROM c WHERE community = ? AND day BETWEEN CAST(? AS DATE) - CAST(? AS INT) + 1 AND ?"
    assert len(found) == 2 * con.execute("SELECT sum(n) FROM (SELECT max(day) - min(day) + 1 AS n FROM c GROUP BY community)").fetchone()[0]
    other = spark.createDataFrame([("chainlab", dt.date(2026, 2, 11), 45), ("chainlab", dt.date(2030, 1, 1), 3)], "community string, last_day date, days int")
    found += audience.audience_of_ranges(spark.read.parquet(f"{tmp_out}/daily"), other).collect()
    for r in found:
        n, authors = con.execute(exact, [r.community, r.last_day, r.days, r.last_day]).fetchone()
        assert r.n_comments == n
        assert abs(r.approx_authors - authors) <= (1 if authors < 20 else 0.05 * authors)


def test_triads_around_an_author_whom_all_answer(spark):
    # A made-up announcer with 300 answering authors; every third of them also answers the one before.
    answers = [(f"u{i}", "announcer", 2) for i in range(300)] + [(f"u{i}", f"u{i - 1}", 1) for i in range(1, 300, 3)]
    graph = spark.createDataFrame(answers + [("announcer", "u1", 1)], "answerer string, answered string, n long")
    pairs, found = triads.triads(graph)
    assert pairs.count() == 400
    assert {frozenset(r) for r in found.collect()} == {frozenset(("announcer", f"u{i - 1}", f"u{i}")) for i in range(1, 300, 3)}
    rows = {r.author: r for r in triads.author_triads(graph).collect()}
    assert (rows["announcer"].n_partners, rows["announcer"].n_triads) == (300, 100)
    assert rows["announcer"].closure == pytest.approx(200 / (300 * 299))
    assert (rows["u1"].n_triads, rows["u1"].closure) == (1, 1.0)
    assert (rows["u2"].n_triads, rows["u2"].closure) == (0, None)


def test_no_answers_no_triads(spark):
    assert triads.author_triads(spark.createDataFrame([], "answerer string, answered string, n long")).collect() == []


def test_shared_audiences_equal_a_count_of_all_sets(spark):
    # Made-up members of ten communities, a few of them popular; rows repeat.
    rng = random.Random(11)
    members = {f"a{i}": {c for c in range(10) if rng.random() < (0.7 if c < 4 else 0.2)} for i in range(500)}
    rows = [(a, f"c{c}") for a, cs in members.items() for c in cs] * 2 + [(None, "c1"), ("a1", None)]
    found = shared_audiences.shared_audiences(spark.createDataFrame(rows, "author string, community string"), min_share=0.05)
    baskets = [cs for cs in members.values() if cs]
    sizes = [sum(c in cs for cs in baskets) / len(baskets) for c in range(10)]
    want = {}
    for size in range(3, 11):
        for chosen in itertools.combinations(range(10), size):
            n = sum(cs.issuperset(chosen) for cs in baskets)
            if n >= 0.05 * len(baskets):
                lift = n / len(baskets) / np.prod([sizes[c] for c in chosen])
                want[tuple(f"c{c}" for c in chosen)] = (n, pytest.approx(lift))
    assert len(want) > 10
    assert {tuple(r.communities): (r.n_authors, r.lift) for r in found.collect()} == want


def test_shared_audiences_of_the_feeds(spark, sf_dir, odd_dir):
    for folder in (sf_dir, odd_dir):
        rows = communities.shared_audiences(spark, folder).collect()
        assert all(len(r.communities) >= 3 and 0.01 <= r.share <= 1 for r in rows)
    nobody = spark.createDataFrame([], "author string, community string")
    assert shared_audiences.shared_audiences(nobody).collect() == []
