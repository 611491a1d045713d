"""Jobs over the message topics, the user dimension and the counter table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordertrail.functions import DECIMAL_SUM, parse_decimal
from ordertrail.operators.dimension import attach_age, one_age_per_user
from ordertrail.operators.journeys import removal_effects
from ordertrail.operators.messages import (
    click_pages,
    click_problems,
    echo_messages,
    order_amounts,
    order_problems,
)
from ordertrail.operators.metrics import clicks_per_page, counter_table_view as view_counters
from ordertrail.operators.ordering import carry_forward, previous_in_order
from ordertrail.session import shared_dir
from ordertrail.sources import distinct_records, read_counter_store, read_table, read_topic, read_user_dim

RECORD = ["topic", "partition", "offset"]
# Offsets are grouped in blocks of this size when a job walks a partition in
# offset order, so one message-log partition is spread over many tasks.
OFFSET_BLOCK = 1 << 20
# A user dimension up to this size (about 50 bytes a row) is sent to every task.
BROADCAST_USERS = 500_000


def click_records(spark: SparkSession, root: str, columns=None) -> DataFrame:
    return distinct_records(read_topic(spark, root, "click_topic", columns))


def order_records(spark: SparkSession, root: str, columns=None) -> DataFrame:
    return distinct_records(read_topic(spark, root, "order_topic", columns))


def click_pages_from_messages(spark: SparkSession, root: str) -> DataFrame:
    """The clicked page of each distinct click record."""
    records = click_records(spark, root, ["topic", "partition", "offset", "value"])
    return click_pages(records).select("partition", "offset", "pid")


def order_amounts_from_messages(spark: SparkSession, root: str) -> DataFrame:
    """Net amount of each distinct order record, credited to the record key."""
    records = order_records(spark, root, ["topic", "partition", "offset", "key", "value"])
    return order_amounts(records).select("partition", "offset", "uid", "amount")


def net_spend_per_user(spark: SparkSession, root: str) -> DataFrame:
    """Exact net spend per message key (a NULL key is one group)."""
    amounts = order_amounts_from_messages(spark, root)
    return amounts.groupBy("uid").agg(F.sum("amount").cast(DECIMAL_SUM).alias("amount"))


def user_age_lookup(spark: SparkSession, root: str) -> DataFrame:
    """One age per user of the dimension: the lowest non-NULL age, else 0."""
    return one_age_per_user(read_user_dim(spark, root))


def order_ages(spark: SparkSession, root: str) -> DataFrame:
    """Each order record's net amount with the buyer's age."""
    return attach_age(order_amounts_from_messages(spark, root), read_user_dim(spark, root),
                      spread_by="offset", broadcast_rows=BROADCAST_USERS).select("partition", "offset", "uid", "amount", "age")


def age_spend_restated(spark: SparkSession, root: str) -> DataFrame:
    """Net spend per age as the running counter credited it, and restated with today's ages.

    ``counted`` goes by the age a buyer had at the order's timestamp,
    ``restated`` by the age after all changes; a withdrawn or unknown age is 0.
    """
    change = ["uid", "age", "changed_at", "change_id"]
    changes = read_table(spark, root, "user_dim_changes", change).select(
        "uid", F.coalesce("age", F.lit(0)).cast("int").alias("new_age"), F.lit(None).cast(DECIMAL_SUM).alias("amount"),
        F.lit(False).alias("is_order"), F.col("changed_at").alias("at"), F.col("change_id").alias("number"))
    orders = order_amounts(order_records(spark, root)).select(
        "uid", F.lit(None).cast("int").alias("new_age"), "amount", F.lit(True).alias("is_order"),
        F.col("timestamp").alias("at"), F.col("offset").alias("number"))
    hour = F.floor(F.unix_micros("at") / 3_600_000_000)
    dated = carry_forward(changes.unionByName(orders).where("uid is not null"), ["uid"], ["at", "is_order", "number"],
                          hour, "new_age", "held").where("is_order").select("uid", "held", "amount")
    anonymous = orders.where("uid is null").select("uid", F.col("new_age").alias("held"), "amount")
    # One row a buyer and age is enough for the two lookups.
    summed = dated.unionByName(anonymous).groupBy("uid", "held").agg(F.sum("amount").alias("amount"))
    latest = changes.groupBy("uid").agg(F.max_by("new_age", F.struct("at", "number")).alias("latest"))
    aged = attach_age(summed, read_user_dim(spark, root)).join(latest, "uid", "left")
    none = F.lit(0).cast(DECIMAL_SUM)
    sides = F.array(
        F.struct(F.coalesce("held", "age").alias("age"), F.col("amount").cast(DECIMAL_SUM).alias("counted"), none.alias("restated")),
        F.struct(F.coalesce("latest", "age").alias("age"), none.alias("counted"), F.col("amount").cast(DECIMAL_SUM).alias("restated")))
    return aged.select(F.inline(sides)).groupBy("age").agg(
        *[F.sum(c).cast(DECIMAL_SUM).alias(c) for c in ("counted", "restated")])


# Order of a user's records; the hour bounds how many of them one task holds.
_USER_ORDER = ["timestamp", "is_order", "partition", "offset"]
_HOUR = "floor(unix_micros(timestamp) / 3600000000)"


def _user_records(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Clicks and orders of known users as one table, and the orders without a user."""
    clicks = click_pages(click_records(spark, root)).select(
        F.col("key").alias("uid"), "pid", F.lit(None).cast(DECIMAL_SUM).alias("amount"), F.lit(False).alias("is_order"),
        "timestamp", "partition", "offset")
    orders = order_amounts(order_records(spark, root)).select(
        "uid", F.lit(None).cast("string").alias("pid"), "amount", F.lit(True).alias("is_order"), "timestamp", "partition", "offset")
    return clicks.unionByName(orders).where("uid != ''"), orders.where("uid is null or uid = ''")


def page_order_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Net spend credited to the last page each buyer clicked before ordering.

    Clicks and orders form one stream per user, along which the latest page
    is carried to the orders, hour by hour.  Orders without a user have no
    page and skip that step.
    """
    known, anonymous = _user_records(spark, root)
    credited = carry_forward(known, ["uid"], _USER_ORDER, F.expr(_HOUR), "pid", "page").where("is_order").select("page", "amount")
    anonymous = anonymous.select(F.col("pid").alias("page"), "amount")
    return credited.unionByName(anonymous).groupBy(F.col("page").alias("pid")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("amount").cast(DECIMAL_SUM).alias("amount"))


def page_sales_credit(spark: SparkSession, root: str) -> DataFrame:
    """Sales shared among all pages clicked before an order, by how many sales would be lost without each page.

    A journey is all clicks of a user since their previous order.  The amounts
    of all orders that end a journey are split in proportion to the pages'
    ``effect`` (see ``removal_effects``).  Orders without clicks before them
    and orders without a user share one row with a NULL page.
    """
    shared_dir(spark)
    known, anonymous = _user_records(spark, root)
    # An order has no page, so the first click after it starts a journey.
    steps = previous_in_order(known, ["uid"], _USER_ORDER, F.expr(_HOUR), ["pid"]).groupBy("prev_pid", "pid", "is_order").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount")).checkpoint()
    unled = steps.where("is_order and prev_pid is null").select("amount").unionByName(anonymous.select("amount"))
    moves = steps.where("not is_order or prev_pid is not null").select(F.col("prev_pid").alias("src"), F.col("pid").alias("dst"), "n")
    effects = removal_effects(moves).checkpoint()
    sold = steps.where("is_order and prev_pid is not null").agg(F.sum("amount").cast("double")).first()[0] or 0.0
    shared = effects.agg(F.sum("effect")).first()[0] or 1.0  # without sales there is nothing to share
    return effects.select("pid", "effect", (F.col("effect") * F.lit(sold / shared)).alias("amount")).unionByName(
        unled.agg(F.sum("amount").cast("double").alias("amount")).where("amount is not null").select(
            F.lit(None).cast("string").alias("pid"), F.lit(None).cast("double").alias("effect"), "amount"))


def page_click_counts_messages(spark: SparkSession, root: str) -> DataFrame:
    """Clicks per page over the click topic, each record once."""
    return clicks_per_page(click_pages_from_messages(spark, root))


def page_totals_from_offsets(spark: SparkSession, root: str, from_offset: int = 1000) -> DataFrame:
    """Clicks per page counting only records at or after ``from_offset`` in every partition.

    The offset filter reaches the Parquet scan, so skipped row groups are not read.
    """
    records = read_topic(spark, root, "click_topic", ["topic", "partition", "offset", "value"])
    records = distinct_records(records.where(F.col("offset") >= from_offset))
    return clicks_per_page(click_pages(records))


def top_spenders(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The ``n`` buyers with the highest net spend over the order topic."""
    amounts = order_amounts_from_messages(spark, root).where(
        F.col("uid").isNotNull() & (F.col("uid") != ""))
    totals = amounts.groupBy("uid").agg(F.sum("amount").cast(DECIMAL_SUM).alias("amount"),
                                        F.count(F.lit(1)).alias("orders"))
    order = [F.desc("amount"), F.asc("uid")]
    top = totals.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "uid", "amount", "orders")


def message_echo(spark: SparkSession, root: str) -> DataFrame:
    """Every delivered row of both topics rendered as ``key:value``."""
    cols = ["key", "value", "topic", "partition", "offset"]
    return echo_messages(read_topic(spark, root, "click_topic", cols)).unionByName(
        echo_messages(read_topic(spark, root, "order_topic", cols)))


def malformed_messages(spark: SparkSession, root: str) -> DataFrame:
    """Distinct click and order records that the counters must skip, with the reason."""
    cols = ["key", "value", "topic", "partition", "offset"]
    out = ["topic", "partition", "offset", "key", "value", "reason"]
    clicks = click_problems(click_records(spark, root, cols)).select(*out)
    orders = order_problems(order_records(spark, root, cols)).select(*out)
    return clicks.unionByName(orders)


def redelivered_messages(spark: SparkSession, root: str) -> DataFrame:
    """Records held by more than one delivered row, with the number of copies."""
    parts = []
    for name in ("click_topic", "order_topic"):
        rows = read_topic(spark, root, name, RECORD)
        parts.append(rows.groupBy(*RECORD).agg(F.count(F.lit(1)).alias("copies"))
                     .where(F.col("copies") > 1))
    return parts[0].unionByName(parts[1])


def late_records(spark: SparkSession, root: str) -> DataFrame:
    """Records timestamped earlier than the record at the nearest lower offset of their partition."""
    parts = []
    for name in ("click_topic", "order_topic"):
        records = distinct_records(read_topic(spark, root, name, [*RECORD, "timestamp"]))
        with_prev = previous_in_order(records, ["topic", "partition"], ["offset"],
                                      F.floor(F.col("offset") / OFFSET_BLOCK), ["timestamp"])
        behind = F.unix_micros("prev_timestamp") - F.unix_micros("timestamp")
        parts.append(with_prev.where(F.col("timestamp") < F.col("prev_timestamp")).select(
            *RECORD, "timestamp", behind.alias("behind_us")))
    return parts[0].unionByName(parts[1])


def offset_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Per topic partition: offset range, distinct offsets present and missing offsets."""
    parts = []
    for name in ("click_topic", "order_topic"):
        records = distinct_records(read_topic(spark, root, name, RECORD))
        stats = records.groupBy("topic", "partition").agg(
            F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
            F.count(F.lit(1)).alias("records"))
        parts.append(stats.withColumn(
            "missing", F.col("last_offset") - F.col("first_offset") + 1 - F.col("records")))
    return parts[0].unionByName(parts[1])


def key_value_uid_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Order records whose key is NULL or differs from the uid inside the value."""
    records = order_records(spark, root, ["topic", "partition", "offset", "key", "value"])
    value_uid = F.substring_index("value", ",", 1)
    return records.select("partition", "offset", "key", value_uid.alias("value_uid")).where(
        F.col("key").isNull() | ~F.col("key").eqNullSafe(F.col("value_uid")))


def distinct_clickers_per_page_approx(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-empty keys clicking each page (HyperLogLog++).

    Copies of a record carry the same key, so no de-duplication shuffle is
    needed for a distinct count.
    """
    records = read_topic(spark, root, "click_topic", ["key", "value"])
    pages = click_pages(records).where(F.col("key").isNotNull() & (F.col("key") != ""))
    return pages.groupBy("pid").agg(F.approx_count_distinct("key", rsd).alias("users"))


def spend_quantiles_per_age_approx(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Exact order count and approximate median and 90th percentile of net amount per age."""
    rows = order_ages(spark, root)
    q = F.percentile_approx("amount", [0.5, 0.9], accuracy)
    return rows.groupBy("age").agg(F.count(F.lit(1)).alias("orders"), q.alias("_q")).select(
        "age", "orders", F.col("_q")[0].cast(DECIMAL_SUM).alias("p50"),
        F.col("_q")[1].cast(DECIMAL_SUM).alias("p90"))


def counter_table_view(spark: SparkSession, root: str) -> DataFrame:
    """The counter table as typed ``metric, name, value`` rows."""
    return view_counters(read_counter_store(spark, root))


def counter_table_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Keys stored more than once in the counter table, with their lowest and highest values."""
    store = read_counter_store(spark, root)
    value = parse_decimal("result_value").cast(DECIMAL_SUM)
    return store.groupBy("result_key").agg(
        F.count(F.lit(1)).alias("rows"), F.min(value).alias("low"), F.max(value).alias("high"),
    ).where(F.col("rows") > 1)


def user_dim_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """User ids held more than once in the dimension, with their distinct and extreme ages."""
    dim = read_table(spark, root, "user_dim", ["uid", "age"])
    return dim.groupBy("uid").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("age").alias("ages"),
        F.min("age").cast("int").alias("low_age"), F.max("age").cast("int").alias("high_age"),
    ).where(F.col("rows") > 1)
