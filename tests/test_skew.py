"""A member who receives a large share of all events (rows made up for the test)."""

import datetime as dt
import random

from vouchgraph import schema
from vouchgraph.operators import approximate, ingest


def test_hot_receiver_is_verified_at_its_third_edge_in_arrival_order(spark):
    rng = random.Random(7)
    n_users = 3000
    users = [(i, f"m{i}", None, dt.datetime(2010, 1, 1), None, dt.datetime(2010, 1, 1), False, False)
             for i in range(n_users)]
    stored = [(5, 1, dt.datetime(2011, 1, 1), None, True, 1)]  # one stored edge, deleted: it still counts
    seqs = list(range(100, 100 + n_users - 10))
    rng.shuffle(seqs)
    events = []
    for giver, seq in zip(range(10, n_users), seqs):
        when = dt.datetime(2012, 1, 1) + dt.timedelta(minutes=rng.randrange(10**6))
        events.append((seq, giver, 1, None, when.strftime("%Y-%m-%d %H:%M:%S")))
    for k in range(5):  # a few members with two events each stay below three
        events.append((10**6 + k, 2, 100 + k, None, "2012-05-05 05:05:05"))
    u = spark.createDataFrame(users, schema.USERS)
    c = spark.createDataFrame(stored, schema.CONFIRMATIONS)
    ev = spark.createDataFrame(events, schema.CONFIRMATION_EVENTS)
    judged = ingest.judge_confirmations(u, c, ev)
    accepted = ingest.accepted_confirmations(judged, ev)
    changes = {r.user_id: (r.verified_at, r.updated_at) for r in ingest.verify_users(u, c, accepted).collect()}
    to_hot = sorted((e[0], e[4]) for e in events if e[2] == 1)
    # Brute force: one stored edge, so the second added edge makes three.
    second, last = to_hot[1][1], to_hot[-1][1]
    assert changes == {1: (dt.datetime.fromisoformat(second), dt.datetime.fromisoformat(last))}
    top = approximate.top_receivers(ev, 1).collect()
    assert top[0].receiver_id == 1 and top[0].events == len(to_hot)
