"""Lookups in the external account directory: ids, blocks, renames and name clashes.

The directory compares names byte for byte; the project compares its own
member names ignoring case, accents and trailing blanks. Every lookup here is
a join over whole tables, never one query per name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vouchgraph.functions.names import name_key
from vouchgraph.functions.times import compact_timestamp
from vouchgraph.session import materialize, shared_dir

# A user rename in the directory's log: user-page namespace, type and action.
USER_NAMESPACE = 2
RENAME_TYPE = "renameuser"
# The new name inside a rename's serialized parameters: '5::newuser";s:<bytes>:"<name>";'.
NEW_NAME_PATTERN = r'(?s)5::newuser";s:[0-9]+:"(.*?)";'


def resolve_account_ids(accounts: DataFrame, names: DataFrame) -> DataFrame:
    """Account id for each distinct ``name``, compared exactly; null when none matches."""
    asked = names.select("name").distinct()
    return asked.join(accounts.select(F.col("account_name").alias("name"), "account_id"), "name", "left")


def blocked_accounts(blocks: DataFrame) -> DataFrame:
    """Accounts targeted by at least one block, once each (address blocks excluded)."""
    return blocks.where(F.col("account_id").isNotNull()).select("account_id").distinct()


def blocked_users(users: DataFrame, accounts: DataFrame, blocks: DataFrame) -> DataFrame:
    """Per member: whether the directory account with exactly the member's name is blocked."""
    by_name = accounts.select(F.col("account_name").alias("user_name"), "account_id")
    flagged = blocked_accounts(blocks).withColumn("is_blocked", F.lit(True))
    out = (users.select("user_id", "user_name").join(by_name, "user_name", "left")
           .join(flagged, "account_id", "left"))
    return out.select("user_id", "user_name", F.coalesce("is_blocked", F.lit(False)).alias("is_blocked"))


def renames(rename_log: DataFrame) -> DataFrame:
    """User renames with their new name: (title, logged_at, new_name).

    Only rows in the user namespace with type and action 'renameuser' and a
    serialized new name count.
    """
    new_name = F.regexp_extract("params", NEW_NAME_PATTERN, 1)
    parsed = (rename_log
              .where((F.col("namespace") == USER_NAMESPACE) & (F.col("log_type") == RENAME_TYPE)
                     & (F.col("log_action") == RENAME_TYPE))
              .where(F.col("params").rlike(NEW_NAME_PATTERN))
              .select("title", "logged_at", new_name.alias("new_name")))
    return parsed


def previous_names(users: DataFrame, rename_log: DataFrame) -> DataFrame:
    """A member's former name: the latest rename to its current name at or after it joined."""
    r = renames(rename_log)
    u = (users.where(F.col("joined_at").isNotNull())
         .select("user_id", "user_name", compact_timestamp("joined_at").alias("joined_c")))
    matched = u.join(r, (u["user_name"] == r["new_name"]) & (r["logged_at"] >= u["joined_c"]))
    best = matched.groupBy("user_id", "user_name").agg(F.max(F.struct("logged_at", "title")).alias("b"))
    return best.select("user_id", "user_name", F.col("b.title").alias("former_name"),
                       F.col("b.logged_at").alias("renamed_at"))


def rename_chains(users: DataFrame, rename_log: DataFrame) -> DataFrame:
    """Each member's former names, following renames backwards from the current name.

    Every round joins the members still being followed to the renames whose
    new name is their current name and logged at or after they joined, and
    keeps the latest (ties to the greatest title). A member stops when no
    rename matches or the next name was already seen; the number of rounds is
    the longest chain, and each round only touches members still moving.
    """
    shared_dir(users.sparkSession)
    r = renames(rename_log).cache()
    frontier = (users.where(F.col("joined_at").isNotNull())
                .select("user_id", compact_timestamp("joined_at").alias("joined_c"),
                        F.col("user_name").alias("current"),
                        F.array(F.col("user_name")).alias("seen")))
    steps = None
    step = 0
    while True:
        step += 1
        matched = frontier.join(r, (frontier["current"] == r["new_name"]) & (r["logged_at"] >= frontier["joined_c"]))
        best = matched.groupBy("user_id", "joined_c", "seen").agg(
            F.max(F.struct("logged_at", "title")).alias("b"))
        found = best.select("user_id", "joined_c", "seen", F.lit(step).alias("step"),
                            F.col("b.title").alias("former_name"), F.col("b.logged_at").alias("renamed_at"),
                            F.regexp_replace("b.title", "_", " ").alias("next_name"))
        # Written to the shared folder: cuts the lineage of the loop and
        # survives the loss of the executors that computed it.
        found = materialize(found, "rename-chains")
        emitted = found.select("user_id", "step", "former_name", "renamed_at")
        steps = emitted if steps is None else steps.unionByName(emitted)
        frontier = (found.where(~F.array_contains("seen", F.col("next_name")))
                    .select("user_id", "joined_c", F.col("next_name").alias("current"),
                            F.array_append("seen", F.col("next_name")).alias("seen")))
        if frontier.isEmpty():
            break
    r.unpersist()
    return steps


def directory_mismatch(users: DataFrame, accounts: DataFrame) -> DataFrame:
    """Members whose id is missing from the directory or whose account has another name."""
    acc = accounts.select(F.col("account_id").alias("user_id"), "account_name", F.lit(True).alias("_has"))
    joined = users.select("user_id", "user_name").join(acc, "user_id", "left")
    reason = (F.when(F.col("_has").isNull(), F.lit("missing_account"))
              .when(~F.col("account_name").eqNullSafe(F.col("user_name")), F.lit("renamed")))
    return (joined.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("user_id", "user_name", "account_name", "reason"))


def name_collisions(users: DataFrame, accounts: DataFrame) -> DataFrame:
    """Accounts other than a member's own whose name equals the member's under the project's comparison."""
    u = users.select("user_id", "user_name")
    a = accounts.select("account_id", "account_name")
    return (u.join(a, (name_key(u["user_name"]) == name_key(a["account_name"]))
                   & (a["account_id"] != u["user_id"]))
            .select("user_id", "user_name", "account_id", "account_name"))


def outdated_names(users: DataFrame, accounts: DataFrame) -> DataFrame:
    """Members whose account has another name, and whether they can take it.

    ``status`` is 'conflict' if another member has an equal name or is to take one, under the
    project's comparison, and 'renamed' otherwise.
    """
    outdated = (users.select("user_id", F.col("user_name").alias("old_name"))
                .join(accounts.select(F.col("account_id").alias("user_id"), F.col("account_name").alias("new_name")), "user_id")
                .where(F.col("old_name") != F.col("new_name")))
    claims = users.select("user_id", name_key("user_name").alias("_key")).unionByName(
        outdated.select("user_id", name_key("new_name").alias("_key")))
    shared = (claims.groupBy("_key").agg(F.min("user_id").alias("_low"), F.max("user_id").alias("_high"))
              .where(F.col("_low") < F.col("_high")).select("_key", F.lit("conflict").alias("status")))
    return (outdated.withColumn("_key", name_key("new_name")).join(shared, "_key", "left")
            .select("user_id", "old_name", "new_name", F.coalesce("status", F.lit("renamed")).alias("status")))
