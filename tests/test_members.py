"""Member statistics against plain versions on small rows."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import Counter

import numpy as np

from statlake.operators import members
from statlake.plans.members import active_members, add_active_days

ACTIVITY = "user_id string, calendar_date date, sessions long"


def test_condition_sets_equal_a_count_of_all_sets(spark):
    rng, names = random.Random(2), ["a", "b", "c, d", " a", "e", "f"]
    held = [rng.sample(names, rng.randint(0, 5)) + rng.choice([[], ["a"], [None], [""]]) for _ in range(300)] + [None]
    held.append([])
    clean = [{n for n in h or [] if n} for h in held]
    clean = [c for c in clean if c]
    share = Counter(s for c in clean for k in range(1, 7) for s in itertools.combinations(sorted(c), k))
    want = {s: n for s, n in share.items() if len(s) > 1 and n >= 0.05 * len(clean)}
    found = members.condition_sets(spark.createDataFrame([(h,) for h in held], "condition_names array<string>"), 0.05).collect()
    assert {tuple(r.conditions): r.members for r in found} == want and max(map(len, want)) > 2
    for r in found:
        expected = np.prod([share[c,] / len(clean) for c in r.conditions])
        assert r.size == len(r.conditions) and np.isclose(r.share, r.members / len(clean)) and np.isclose(r.lift, r.share / expected)


def test_condition_sets_keep_a_set_held_by_exactly_the_least_share(spark):
    rows = [(["a", "b"],)] * 7 + [(["c"],)] * 693
    assert [r.members for r in members.condition_sets(spark.createDataFrame(rows, "condition_names array<string>")).collect()] == [7]


def test_influence_solves_its_equations(spark):
    rng = random.Random(3)
    posts = [(i, "post", rng.randint(0, 12), None) for i in range(30)]
    comments = [(100 + i, "comment", rng.randint(8, 20), rng.choice([None, 99, *range(30), 3, 3, 3])) for i in range(80)]
    feed = spark.createDataFrame(posts + comments, "stream_event_id long, event_kind string, site_user_id long, parent_event_id long")
    author, people = {p[0]: p[2] for p in posts}, sorted({r[2] for r in posts + comments})
    links = Counter((a, author[p]) for _, _, a, p in comments if p in author and author[p] != a)
    n, matrix = len(people), np.zeros((len(people),) * 2)
    for a in people:
        made = sum(c for (x, _), c in links.items() if x == a)
        for b in people:
            matrix[people.index(b), people.index(a)] = links[a, b] / made if made else 1 / n
    exact = np.linalg.solve(np.eye(n) - 0.85 * matrix, np.full(n, 0.15))
    found = {r.site_user_id: r for r in members.feed_influence(feed).collect()}
    assert sorted(found) == people
    for person, score in zip(people, exact):
        row = found[person]
        assert abs(row.score / score - 1) < 1e-3
        assert row.comments_received == sum(c for (_, b), c in links.items() if b == person)
        assert row.commenters == sum(b == person for _, b in links)
    assert members.feed_influence(feed.limit(0)).count() == 0


def test_active_members_come_from_stored_summaries(spark, scratch):
    rng, start = random.Random(4), dt.date(2024, 1, 1)
    days = [d for d in range(200) if not 20 < d < 50]  # with a gap
    rows = [(f"u{rng.randint(0, 400)}", start + dt.timedelta(days=d), rng.choice([None, 0, 1, 3])) for d in days for _ in range(20)]
    store = f"{scratch}/summaries"
    for part in (rows[:1500], rows[1500:], rows[:100]):  # late rows and repeated ones
        add_active_days(spark, spark.createDataFrame(part, ACTIVITY), store)
    exact = lambda first, last: len({u for u, d, s in rows if s and first <= (d - start).days <= last})
    assert abs(active_members(spark, store, start, start + dt.timedelta(days=99)) / exact(0, 99) - 1) < 0.05
    found = members.rolling_active_members(spark.read.parquet(store)).orderBy("date").collect()
    assert [(r.date - start).days for r in found] == list(range(200))
    for day, row in enumerate(found):
        for span in (1, 7, 30, 90):
            want = exact(day - span + 1, day)
            assert abs(row[f"users_{span}d"] - want) <= 0.05 * want
    assert members.rolling_active_members(members.daily_active_summaries(spark.createDataFrame([], ACTIVITY))).count() == 0


def test_rating_intervals_match_users_drawn_one_by_one(spark):
    rng = random.Random(5)
    rated = {f"u{i}": [rng.choice(["Major", "Slight", "None"]) for _ in range(rng.choice([1, 1, 2, 5]))] for i in range(40)}
    rows = [("x", user, level) for user, levels in rated.items() for level in levels] + [("y", "u1", "None"), ("y", "u1", "Major"), ("z", "u1", None)]
    ratings = spark.createDataFrame(rows, "treatment_name string, user_id string, efficacy_for_purpose_label string")
    found = {(r.treatment_name, r.level): r for r in members.treatment_rating_intervals(ratings).collect()}
    assert {k[0] for k in found} == {"x", "y"} and found["y", "None"][2:] == (1, 1, 0.5, 0.5, 0.5)
    shares = []
    for _ in range(4000):
        drawn = [level for user in rng.choices(list(rated), k=40) for level in rated[user]]
        shares.append([drawn.count(level) / len(drawn) for level in ("Major", "None", "Slight")])
    for level, (low, high) in zip(("Major", "None", "Slight"), np.quantile(shares, [0.025, 0.975], axis=0).T):
        row = found["x", level]
        assert row.users == 40 and abs(row.low - low) < 0.03 and abs(row.high - high) < 0.03 and row.low <= row.share <= row.high
    again = members.treatment_rating_intervals(ratings.orderBy("user_id").repartition(3)).collect()
    assert {(r.treatment_name, r.level): r for r in again} == found
