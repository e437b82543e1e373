"""User histories as known at a moment, against a loop over all rows and SQL."""

import datetime as dt
import random

from sparktext.plans import training_sets
from tests.helpers import close, compare

START = dt.datetime(2026, 3, 2)


def test_history_equals_a_plain_loop(spark):
    rng = random.Random(3)

    def moment():
        return START + dt.timedelta(seconds=rng.randint(0, 60))

    users = ["hot"] * 5 + ["a", "b", "c", None, "A"]
    logs = [(i, rng.choice(users), moment(), moment(), rng.choice([200, 500, 503]), rng.choice([None, 1.5, 20.0]))
            for i in range(400)]
    calls = [(1000 + i, rng.choice(users), moment(), rng.randint(0, 9), rng.randint(0, 9), f"m{i % 7}")
             for i in range(200)]
    want = {}
    for i, user, ts, *_ in logs[::3]:
        past = [x for x in logs if user is not None and x[1] == user and x[3] < ts and x[0] != i]
        chats = sorted((c[2], c) for c in calls if user is not None and c[1] == user and c[2] < ts)
        timed = [x[5] for x in past if x[5] is not None]
        want[i] = (len(past), sum(x[4] >= 500 for x in past) / len(past) if past else None,
                   sum(timed) / len(timed) if timed else None, len(chats), sum(c[3] + c[4] for _, c in chats),
                   max(chats)[1][5] if chats else None)
    schema = ("log_id long, user_id string, ts timestamp, received_at timestamp, status_code int, latency_ms double")
    table = spark.createDataFrame(logs, schema).repartition(7)
    asked = spark.createDataFrame(logs[::3], schema)
    chat = spark.createDataFrame(calls, "call_id long, user_id string, ended_at timestamp, prompt_tokens int, "
                                        "completion_tokens int, model string")
    got = {r[0]: tuple(r)[1:] for r in training_sets.user_history(asked, table, chat).collect()}
    assert got.keys() == want.keys()
    assert all(close(got[i], want[i]) for i in want)


def test_training_set_equals_sql(spark, con, tables_dir):
    compare(training_sets.point_in_time_training_set(spark, tables_dir), con,
            training_sets.POINT_IN_TIME_TRAINING_SET_SQL)
