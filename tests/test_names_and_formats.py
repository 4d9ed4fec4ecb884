"""Name comparison, timestamp checks and display formats (rows made up for the tests)."""

import datetime as dt


from vouchgraph import schema
from vouchgraph.functions.display import wiki_links
from vouchgraph.functions.times import parse_strict_timestamp
from vouchgraph.operators import directory, edges


def test_project_names_ignore_case_accents_and_trailing_blanks(spark):
    users = spark.createDataFrame(
        [(1, "Müller", None, None, None, None, False, False), (2, " Bob", None, None, None, None, False, False),
         (3, "Zoë", None, None, None, None, True, True)], schema.USERS)
    queries = spark.createDataFrame([("muller",), ("MÜLLER  ",), ("Bob",), (" bob",), ("zoe",)], "query string")
    got = {r.query: r.user_id for r in edges.users_by_name(users, queries).collect()}
    assert got == {"muller": 1, "MÜLLER  ": 1, " bob": 2, "zoe": 3}
    accounts = spark.createDataFrame([(1, "Müller"), (7, "muller"), (8, "Mueller"), (9, "bob")], schema.ACCOUNTS)
    clashes = {(r.user_id, r.account_id) for r in directory.name_collisions(users, accounts).collect()}
    assert clashes == {(1, 7)}


def test_strict_timestamps(spark):
    texts = ["2024-02-29 23:59:59", "2023-02-29 00:00:00", "2026-11-31 10:00:00", "2026-13-01 10:00:00",
             "2026-11-02 24:00:00", "2026-11-02 10:60:00", "2026-11-02 10:00:60", "2026-11-02T10:00:00",
             " 2026-11-02 10:00:00", "2026-11-02 10:00:00 UTC", "2026-11-02 10:00:00\n", "", "gestern"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.p for r in df.select(parse_strict_timestamp("t").alias("p")).collect()]
    assert got[0] == dt.datetime(2024, 2, 29, 23, 59, 59)
    assert got[1:] == [None] * (len(texts) - 1)


def test_wiki_links(spark):
    df = spark.createDataFrame([("[[A]] and [[B]]",), ("x [[a}b]] y",), (None,), ("",), ("[[$1\\]]",)], "c string")
    greedy = [r.h for r in df.select(wiki_links("c", "https://w/$x/").alias("h")).collect()]
    assert greedy[0] == '<a href="https://w/$x/A]] and [[B">[[A]] and [[B]]</a>'
    assert greedy[1] == "x [[a}b]] y"
    assert greedy[2] is None and greedy[3] == ""
    assert greedy[4] == '<a href="https://w/$x/$1\\">[[$1\\]]</a>'
    lazy = [r.h for r in df.select(wiki_links("c", "u/", greedy=False).alias("h")).collect()]
    assert lazy[0] == '<a href="u/A">[[A]]</a> and <a href="u/B">[[B]]</a>'


def test_previous_names_take_the_latest_rename_after_joining(spark):
    users = spark.createDataFrame(
        [(1, "New Name", None, dt.datetime(2010, 1, 1), None, None, False, False),
         (2, "Other", None, None, None, None, False, False)], schema.USERS)
    log = spark.createDataFrame([
        (1, "Old_Name", 2, "20110101000000", "renameuser", "renameuser",
         'a:2:{s:10:"4::olduser";s:8:"Old Name";s:10:"5::newuser";s:8:"New Name";}'),
        (2, "Older_Name", 2, "20120101000000", "renameuser", "renameuser",
         'a:2:{s:10:"5::newuser";s:8:"New Name";}'),
        (3, "Before_Join", 2, "20090101000000", "renameuser", "renameuser", '"5::newuser";s:8:"New Name";'),
        (4, "Main_Space", 0, "20130101000000", "renameuser", "renameuser", '"5::newuser";s:8:"New Name";'),
        (5, "Plain", 2, "20140101000000", "renameuser", "renameuser", "Plain\nNew Name"),
        (6, "Old_Name", 2, "20110101000000", "renameuser", "renameuser", '"5::newuser";s:4:"Other";'),
    ], schema.RENAME_LOG)
    got = {r.user_id: (r.former_name, r.renamed_at) for r in directory.previous_names(users, log).collect()}
    assert got == {1: ("Older_Name", "20120101000000")}
    chains = sorted((r.user_id, r.step, r.former_name) for r in directory.rename_chains(users, log).collect())
    assert chains[0] == (1, 1, "Older_Name")
