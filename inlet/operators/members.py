"""Member table maintenance: upserts and tombstone deletes keyed by id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.messages import parse_members

CELL_WIDTH = 20


def cut_cell(text: Column, width: int = CELL_WIDTH) -> Column:
    """Cell text for display: longer than ``width`` code points becomes its first ``width - 3`` and '...'."""
    return F.when(F.char_length(text) > width, F.concat(F.substring(text, 1, width - 3), F.lit("..."))).otherwise(text)


def member_changes(messages: DataFrame) -> DataFrame:
    """Updates and deletes from member messages, one row per change.

    An update is a good parsed profile with an id; a delete is a null payload
    whose key holds the member id as ASCII digits. Other messages are ignored.
    """
    parsed = parse_members(messages)
    updates = parsed.where(~F.col("is_bad") & F.col("id").isNotNull()).select(
        "id", "name", "address", "msg_ts", "msg_offset", "part_no", F.lit(False).alias("deleted")
    )
    key_text = F.col("msg_key").cast("string")
    deletes = messages.where(F.col("msg_value").isNull()).select(
        F.when(F.regexp_like(key_text, F.lit(r"\A[0-9]{1,38}\z")), key_text.cast("decimal(38,0)")).alias("id"),
        F.lit(None).cast("string").alias("name"),
        F.lit(None).cast("string").alias("address"),
        "msg_ts",
        "msg_offset",
        "part_no",
        F.lit(True).alias("deleted"),
    ).where(F.col("id").isNotNull())
    return updates.unionByName(deletes)


def fold_changes(changes: DataFrame) -> DataFrame:
    """Per id, the change with the largest offset, and the number of changes.

    A partial aggregate (max of a struct led by the offset), so an id with
    many changes is combined map-side.
    """
    last = F.max(F.struct("msg_offset", "deleted", "name", "address", "msg_ts"))
    return changes.groupBy("id").agg(last.alias("_w"), F.count(F.lit(1)).alias("n_updates")).select(
        "id",
        F.col("_w.name").alias("name"),
        F.col("_w.address").alias("address"),
        F.col("_w.msg_ts").alias("updated_at"),
        F.col("_w.msg_offset").alias("last_offset"),
        F.col("_w.deleted").alias("deleted"),
        "n_updates",
    )


STATE_COLUMNS = ["id", "name", "address", "updated_at", "last_offset", "deleted", "n_updates"]


def merge_member_state(state: DataFrame | None, batch_changes: DataFrame) -> DataFrame:
    """Fold a batch of changes into the member state (ids with their last change).

    The state keeps deleted ids too, as tombstones, so a later batch with an
    older offset cannot resurrect them and counts keep adding up. The merge
    is a full outer join on id: when the state is stored bucketed by id, only
    the batch's changes are shuffled to meet it.
    """
    folded = fold_changes(batch_changes)
    if state is None:
        return folded.select(*STATE_COLUMNS)
    s, c = state.alias("s"), folded.alias("c")
    joined = s.join(c, F.col("s.id") == F.col("c.id"), "full_outer")
    newer = F.col("c.id").isNotNull() & (F.col("s.id").isNull() | (F.col("c.last_offset") > F.col("s.last_offset")))

    def pick(col: str) -> Column:
        return F.when(newer, F.col(f"c.{col}")).otherwise(F.col(f"s.{col}")).alias(col)

    n = (F.coalesce(F.col("s.n_updates"), F.lit(0)) + F.coalesce(F.col("c.n_updates"), F.lit(0))).cast("bigint")
    return joined.select(
        F.coalesce(F.col("s.id"), F.col("c.id")).alias("id"),
        pick("name"), pick("address"), pick("updated_at"), pick("last_offset"), pick("deleted"),
        n.alias("n_updates"),
    )


def live_members(state: DataFrame) -> DataFrame:
    """Members whose last change is an update."""
    return state.where(~F.col("deleted")).select("id", "name", "address", "updated_at", "n_updates")


def latest_members(messages: DataFrame) -> DataFrame:
    """The member table after applying every change in ``messages``."""
    return live_members(merge_member_state(None, member_changes(messages)))


def member_versions(changes: DataFrame) -> DataFrame:
    """Every version of each member's profile and the time it held.

    Changes apply in order of offset, then partition. An update with the name
    and address of the open version opens no new one, and a delete without an
    open version does nothing. ``valid_to`` is null while a version is open.
    """
    order = Window.partitionBy("id").orderBy("msg_offset", "part_no")
    state = F.struct("deleted", "name", "address")
    absent = F.struct(F.lit(True).alias("deleted"), *(F.lit(None).cast("string").alias(c) for c in ("name", "address")))
    turns = changes.withColumn("_before", F.coalesce(F.lag(state).over(order), absent)).where(~state.eqNullSafe(F.col("_before")))
    spans = turns.select(
        "id",
        F.sum(F.when(F.col("deleted"), 0).otherwise(1)).over(order).alias("version"),
        "name",
        "address",
        F.col("msg_ts").alias("valid_from"),
        F.lead("msg_ts").over(order).alias("valid_to"),
        "deleted",
    )
    return spans.where(~F.col("deleted")).drop("deleted")
