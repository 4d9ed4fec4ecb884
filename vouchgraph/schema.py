"""Fixed schemas of the project's tables and of the directory it reads.

Timestamps carry no zone (``timestamp_ntz``), ids are 64-bit because the
directory's unsigned 32-bit ids overflow ``int``.
"""

from pyspark.sql import types as T

TS = T.TimestampNTZType()

USERS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("comment", T.StringType()),
    T.StructField("joined_at", TS),
    T.StructField("verified_at", TS),
    T.StructField("updated_at", TS),
    T.StructField("is_hidden", T.BooleanType()),
    T.StructField("is_banned", T.BooleanType()),
])

CONFIRMATIONS = T.StructType([
    T.StructField("giver_id", T.LongType()),
    T.StructField("receiver_id", T.LongType()),
    T.StructField("confirmed_at", TS),
    T.StructField("comment", T.StringType()),
    T.StructField("is_deleted", T.BooleanType()),
    T.StructField("seq", T.LongType()),
])

MONTHLY_STATS = T.StructType([
    T.StructField("year_month", T.StringType()),
    T.StructField("grp", T.IntegerType()),
    T.StructField("n", T.LongType()),
])

CONFIRMATION_EVENTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("giver_id", T.LongType()),
    T.StructField("receiver_id", T.LongType()),
    T.StructField("comment", T.StringType()),
    T.StructField("ts_text", T.StringType()),
])

SIGNUP_EVENTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("ts_text", T.StringType()),
    T.StructField("comment", T.StringType()),
])

USER_TOUCHES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("touched_at", TS),
])

ACCOUNTS = T.StructType([
    T.StructField("account_id", T.LongType()),
    T.StructField("account_name", T.StringType()),
])

BLOCKS = T.StructType([
    T.StructField("block_id", T.LongType()),
    T.StructField("account_id", T.LongType()),
    T.StructField("address", T.StringType()),
    T.StructField("blocked_at", TS),
    T.StructField("expiry", T.StringType()),
])

RENAME_LOG = T.StructType([
    T.StructField("log_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("namespace", T.IntegerType()),
    T.StructField("logged_at", T.StringType()),
    T.StructField("log_type", T.StringType()),
    T.StructField("log_action", T.StringType()),
    T.StructField("params", T.StringType()),
])

# Status rows written by the ingest jobs for every distinct event.
CONFIRMATION_STATUS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("giver_id", T.LongType()),
    T.StructField("receiver_id", T.LongType()),
    T.StructField("status", T.StringType()),
])

SIGNUP_STATUS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("status", T.StringType()),
])

# Past decisions on banning a member.
BAN_REVIEWS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("reviewed_at", TS),
    T.StructField("was_banned", T.BooleanType()),
])

# Members whose verification an event brought about.
EVENT_VERIFIED = T.StructType([T.StructField("user_id", T.LongType())])

# The accepted events that the daily digest lists.
DIGEST_EVENTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("day", T.DateType()),
    T.StructField("receiver_id", T.LongType()),
    T.StructField("receiver_name", T.StringType()),
    T.StructField("giver_name", T.StringType()),
])

# Digest rows of days that are over. A later event adds the row again with a higher revision; n is 0
# where no event is left.
DIGEST_DAYS = T.StructType([
    T.StructField("day", T.DateType()),
    T.StructField("receiver_id", T.LongType()),
    T.StructField("receiver_name", T.StringType()),
    T.StructField("n", T.LongType()),
    T.StructField("giver_names", T.ArrayType(T.StringType())),
    T.StructField("revision", T.LongType()),
])

# The latest day that the digest's events have reached.
DIGEST_REACHED = T.StructType([T.StructField("day", T.DateType())])

# The last-update request applied last to each member.
APPLIED_TOUCHES = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("seq", T.LongType()),
])

# Members who could not take their account's new name, kept for review.
NAME_CONFLICTS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("old_name", T.StringType()),
    T.StructField("new_name", T.StringType()),
    T.StructField("status", T.StringType()),
])

# Rows of a restored snapshot that would break the tables' keys, and why.
USERS_SET_ASIDE = T.StructType(USERS.fields + [T.StructField("reason", T.StringType())])
CONFIRMATIONS_SET_ASIDE = T.StructType(CONFIRMATIONS.fields + [T.StructField("reason", T.StringType())])

# The states that members were in: valid_to is the first day on which a state no longer held, or null.
MEMBER_HISTORY = T.StructType(
    [f for f in USERS.fields if f.name != "updated_at"]
    + [T.StructField("valid_from", T.DateType()), T.StructField("valid_to", T.DateType())])

TABLES = {
    "users": USERS,
    "confirmations": CONFIRMATIONS,
    "users_later": USERS,
    "confirmations_later": CONFIRMATIONS,
    "monthly_stats": MONTHLY_STATS,
    "confirmation_events": CONFIRMATION_EVENTS,
    "signup_events": SIGNUP_EVENTS,
    "user_touches": USER_TOUCHES,
    "accounts": ACCOUNTS,
    "blocks": BLOCKS,
    "rename_log": RENAME_LOG,
    "ban_reviews": BAN_REVIEWS,
    "confirmation_status": CONFIRMATION_STATUS,
    "signup_status": SIGNUP_STATUS,
    "event_verified": EVENT_VERIFIED,
    "digest_events": DIGEST_EVENTS,
    "digest_days": DIGEST_DAYS,
    "digest_reached": DIGEST_REACHED,
    "applied_touches": APPLIED_TOUCHES,
    "name_conflicts": NAME_CONFLICTS,
    "users_set_aside": USERS_SET_ASIDE,
    "confirmations_set_aside": CONFIRMATIONS_SET_ASIDE,
    "member_history": MEMBER_HISTORY,
}
