"""Club members: survival by hand, and sequences against going through every member."""

from __future__ import annotations

import datetime as dt
import random
from itertools import permutations

import pytest

from cadenza.plans import club
from cadenza.schema import CLUB_PURCHASES, DIM_TRACK

START = dt.date(2012, 1, 1)


def purchases(spark, rows):
    """(customer, track, day) triples as purchases."""
    return spark.createDataFrame([(i, c, t, START + dt.timedelta(days=d), None) for i, (c, t, d) in enumerate(rows)], CLUB_PURCHASES)


def test_survival_by_hand(spark):
    # Days stayed: 10 and 10 lapsed, 20 active, 30 lapsed, 0 active; bought after the end: not a member yet.
    rows = [(1, 1, 0), (1, 1, 10), (2, 1, 5), (2, None, 15), (2, 1, 15), (3, 1, 80), (3, 1, 100), (4, 1, 0), (4, 1, 30), (5, 1, 95), (6, 1, 200)]
    got = club.member_survival(purchases(spark, rows), START + dt.timedelta(days=110), lapse=50).orderBy("days").collect()
    assert [(r.days, r.at_risk, r.lapsed) for r in got] == [(10, 4, 2), (30, 1, 1)]
    assert [r.survival for r in got] == pytest.approx([0.5, 0.0])


def test_sequences_equal_going_through_all_members(spark):
    rng = random.Random(5)
    genres = ["Rock", "Jazz", "Pop", "Blues", "Soul", None]
    track = spark.createDataFrame([(i, i, "t", "a", "x", g, "m", None, 1, None) for i, g in enumerate(genres)], DIM_TRACK)
    rows = [(c, rng.choice([*range(6), 99, None]), rng.randint(0, 25)) for c in range(80) for _ in range(rng.randint(0, 14))]
    got = {tuple(r.genres): (r.members, r.support) for r in club.genre_adoption_sequences(purchases(spark, rows), track, "0.045", 3).collect()}
    taken: dict[int, dict[str, int]] = {}
    for c, t, d in rows:
        if t is not None and t < 5:
            own = taken.setdefault(c, {})
            own[genres[t]] = min(d, own.get(genres[t], d))
    want = {}
    for n in range(2, 6):
        for seq in permutations(genres[:5], n):
            members = sum(all(g in own for g in seq) and all(own[a] < own[b] for a, b in zip(seq, seq[1:])) for own in taken.values())
            if members >= 3 and members >= 0.045 * len(taken):
                want[seq] = (members, members / len(taken))
    assert got == want and max(map(len, want)) > 2
