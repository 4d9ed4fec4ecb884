"""A small hand-made graph with known answers (all rows are made up for the tests)."""

import datetime as dt

from vouchgraph import schema

D = dt.datetime


def users_rows():
    # user_id, name, comment, joined_at, verified_at, updated_at, hidden, banned
    return [
        (1, "Ada", None, D(2008, 2, 8, 10), D(2008, 4, 1, 9), D(2008, 6, 14, 18), False, False),
        (2, "Bo", None, D(2008, 2, 20), None, D(2008, 2, 20), False, False),
        (3, "Cy", None, D(2008, 3, 15, 12), None, D(2008, 3, 15, 12), False, False),
        (4, "Dee", None, D(2008, 3, 20, 8), None, D(2008, 3, 20, 8), True, False),
        (5, "Eli", None, D(2008, 4, 2, 8), None, D(2008, 4, 2, 8), False, True),
        (6, "Fay", None, D(2008, 6, 1, 8), None, D(2008, 6, 1, 8), False, False),
        (7, "Gus", None, D(2008, 4, 10, 8), D(2008, 4, 11, 7), D(2008, 4, 11, 7), False, False),
    ]


def confirmation_rows():
    # giver, receiver, confirmed_at, comment, deleted, seq
    return [
        (2, 1, D(2008, 2, 21, 10), "[[A]]", False, 1),
        (1, 2, D(2008, 2, 21, 10), None, False, 2),
        (3, 1, D(2008, 3, 16, 9), "", True, 3),
        (4, 1, D(2008, 4, 1, 9), "x", False, 4),
        (1, 3, D(2008, 4, 5, 9), "[[A]] and [[B]]", False, 5),
        (5, 1, D(2008, 6, 14, 18), None, False, 6),
        (2, 7, D(2008, 6, 14, 0), None, False, 7),
        (4, 7, D(2008, 6, 14, 10), None, False, 8),
        (7, 7, D(2008, 4, 11, 7), None, False, 9),
    ]


AS_OF = D(2008, 6, 15, 12)
START = dt.date(2008, 2, 8)


def graph(spark):
    users = spark.createDataFrame(users_rows(), schema.USERS)
    confirmations = spark.createDataFrame(confirmation_rows(), schema.CONFIRMATIONS)
    return users, confirmations


def write_tables(spark, folder, tables):
    """Write {name: DataFrame} as <name>.parquet datasets under ``folder``."""
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return folder
