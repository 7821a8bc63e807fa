"""Offset bookkeeping: consumer positions, lag, gaps, late and retried messages.

A topic partition can be very large (one may hold a third of all rows), so
nothing here orders a whole partition inside one task. Per-partition figures
are partial aggregates; running maxima are computed in bounded offset blocks
and stitched with a small per-block table; neighbour tests are equi-joins on
the full message key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.topics import MESSAGE_KEY

PART_KEY = ["topic", "part_no"]
GROUP_KEY = ["group_id", "topic", "part_no"]


def latest_group_offsets(commits: DataFrame) -> DataFrame:
    """Each group's current position per topic partition.

    The latest ``committed_at`` wins, then the largest offset; a later commit
    wins even when it rewinds. ``n_commits`` counts distinct commit rows.
    """
    latest = F.max(F.struct("committed_at", "committed_offset"))
    return (
        commits.distinct()
        .groupBy(*GROUP_KEY)
        .agg(latest.alias("_l"), F.count(F.lit(1)).alias("n_commits"))
        .select(
            *GROUP_KEY,
            F.col("_l.committed_offset").alias("committed_offset"),
            F.col("_l.committed_at").alias("committed_at"),
            "n_commits",
        )
    )


def offset_rewinds(commits: DataFrame) -> DataFrame:
    """Commits that move a group's position backwards in a partition.

    Commits of one (group, topic, partition) are ordered by time (then
    offset); a rewind is a commit below the previous one. The window holds
    one partition's commits, which grow with commit frequency, not with data.
    """
    w = Window.partitionBy(*GROUP_KEY).orderBy("committed_at", "committed_offset")
    ordered = commits.select(*GROUP_KEY, "committed_at", "committed_offset").distinct()
    ordered = ordered.withColumn("previous_offset", F.lag("committed_offset").over(w)).withColumn(
        "previous_at", F.lag("committed_at").over(w)
    )
    return ordered.where(F.col("committed_offset") < F.col("previous_offset")).select(
        *GROUP_KEY, "committed_at", "committed_offset", "previous_at", "previous_offset",
        (F.col("previous_offset") - F.col("committed_offset")).alias("rewound_by"),
    )


def stalled_groups(commits: DataFrame, log: DataFrame, max_silence_hours: float = 24.0) -> DataFrame:
    """Consumer groups whose last commit on a topic lies far behind the topic's newest message."""
    last_commit = commits.groupBy("group_id", "topic").agg(F.max("committed_at").alias("last_commit_at"))
    newest = log.groupBy("topic").agg(F.max("msg_ts").alias("newest_msg_ts"))
    hours = (F.unix_micros("newest_msg_ts") - F.unix_micros("last_commit_at")) / F.lit(3_600_000_000.0)
    return last_commit.join(newest, "topic", "left").select(
        "group_id", "topic", "last_commit_at", "newest_msg_ts", hours.alias("hours_behind"),
        F.coalesce(hours > F.lit(max_silence_hours), F.lit(False)).alias("stalled"),
    )


def partition_bounds(log: DataFrame) -> DataFrame:
    """Smallest offset and one past the largest, per topic partition."""
    return log.groupBy(*PART_KEY).agg(
        F.min("msg_offset").alias("log_start"), (F.max("msg_offset") + 1).alias("log_end")
    )


def consumer_lag(commits: DataFrame, log: DataFrame) -> DataFrame:
    """Messages each group has yet to read per partition it commits to.

    -1 means nothing committed yet, so the whole log is lag. An offset outside
    ``[log_start, log_end]`` is flagged and has no lag.
    """
    pos = latest_group_offsets(commits)
    bounds = partition_bounds(log)
    off = F.col("committed_offset")
    in_range = (off >= F.col("log_start")) & (off <= F.col("log_end"))
    lag = (
        F.when(off == -1, F.col("log_end") - F.col("log_start"))
        .when(in_range, F.col("log_end") - off)
    )
    out_of_range = F.when(off == -1, F.lit(False)).otherwise(~F.coalesce(in_range, F.lit(False)))
    return pos.join(bounds, PART_KEY, "left").select(
        *GROUP_KEY, "committed_offset", "log_end", lag.alias("lag"), out_of_range.alias("out_of_range")
    )


def offset_gap_audit(log: DataFrame) -> DataFrame:
    """Missing offsets and re-read rows per topic partition.

    A gap is a maximal run of missing offsets; each ends just after a present
    offset whose successor is absent, except the partition's last offset.
    """
    offsets = log.select(*MESSAGE_KEY).distinct()
    successors = offsets.select(*PART_KEY, (F.col("msg_offset") - 1).alias("msg_offset"))
    gap_starts = offsets.join(successors, MESSAGE_KEY, "left_anti").groupBy(*PART_KEY).agg(
        (F.count(F.lit(1)) - 1).alias("n_gaps")
    )
    per_part = offsets.groupBy(*PART_KEY).agg(
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        F.count(F.lit(1)).alias("n_messages"),
    )
    rows = log.groupBy(*PART_KEY).agg(F.count(F.lit(1)).alias("n_rows"))
    return (
        per_part.join(rows, PART_KEY)
        .join(gap_starts, PART_KEY)
        .select(
            *PART_KEY,
            "first_offset",
            "last_offset",
            "n_rows",
            "n_messages",
            (F.col("n_rows") - F.col("n_messages")).alias("n_repeated_rows"),
            (F.col("last_offset") - F.col("first_offset") + 1 - F.col("n_messages")).alias("missing"),
            "n_gaps",
        )
    )


def max_prior_timestamp(messages: DataFrame, block_size: int = 1 << 20) -> DataFrame:
    """Add ``max_prior_ts``: the largest ``msg_ts`` among smaller offsets of the partition.

    Offsets are cut into blocks of ``block_size``. Inside a block a running max
    is a window over at most ``block_size`` rows; across blocks, a prefix max of
    per-block maxima (a table of one row per block) is joined back.
    """
    block = F.floor(F.col("msg_offset") / F.lit(block_size)).cast("bigint")
    df = messages.withColumn("_block", block)
    in_block = Window.partitionBy(*PART_KEY, "_block").orderBy("msg_offset").rowsBetween(
        Window.unboundedPreceding, -1
    )
    df = df.withColumn("_in_block_prior", F.max("msg_ts").over(in_block))
    blocks = df.groupBy(*PART_KEY, "_block").agg(F.max("msg_ts").alias("_block_max"))
    earlier = Window.partitionBy(*PART_KEY).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(*PART_KEY, "_block", F.max("_block_max").over(earlier).alias("_earlier_blocks_max"))
    return (
        df.join(blocks, [*PART_KEY, "_block"])
        .withColumn("max_prior_ts", F.greatest("_in_block_prior", "_earlier_blocks_max"))
        .drop("_block", "_in_block_prior", "_earlier_blocks_max")
    )


def late_messages(log: DataFrame, threshold_seconds: float = 60.0, block_size: int = 1 << 20) -> DataFrame:
    """Messages stamped more than ``threshold_seconds`` before an earlier offset's stamp."""
    distinct = log.select(*MESSAGE_KEY, "msg_ts").dropDuplicates(MESSAGE_KEY)
    with_prior = max_prior_timestamp(distinct, block_size)
    lateness = (F.unix_micros("max_prior_ts") - F.unix_micros("msg_ts")) / F.lit(1_000_000.0)
    return (
        with_prior.withColumn("lateness_seconds", lateness)
        .where(F.col("lateness_seconds") > F.lit(threshold_seconds))
        .select(*MESSAGE_KEY, "msg_ts", "max_prior_ts", "lateness_seconds")
    )


def producer_retries(log: DataFrame, window_seconds: int = 1) -> DataFrame:
    """Messages re-sent by a producer: same key and payload at a later offset nearby in time.

    The original is the largest smaller offset of the same partition with a
    byte-equal payload, an equal key (null equals null) and a create time at
    most ``window_seconds`` away. Candidates are matched on content and on
    time buckets of ``window_seconds`` (own bucket and both neighbours), so
    only messages close in time are ever paired.
    """
    micros = F.unix_micros("msg_ts")
    width = window_seconds * 1_000_000
    msgs = (
        log.where(F.col("msg_value").isNotNull() & (F.length("msg_value") > 0))
        .select(*MESSAGE_KEY, "msg_key", "msg_value", "msg_ts")
        .dropDuplicates(MESSAGE_KEY)
        .withColumn("_us", micros)
        .withColumn("_bucket", F.floor(F.col("_us") / F.lit(width)).cast("bigint"))
    )
    cand = msgs.select(
        F.col("topic").alias("c_topic"),
        F.col("part_no").alias("c_part_no"),
        F.col("msg_offset").alias("c_offset"),
        F.col("msg_key").alias("c_key"),
        F.col("msg_value").alias("c_value"),
        F.col("_us").alias("c_us"),
        F.explode(F.array(F.col("_bucket") - 1, F.col("_bucket"), F.col("_bucket") + 1)).alias("c_bucket"),
    )
    cond = (
        (F.col("topic") == F.col("c_topic"))
        & (F.col("part_no") == F.col("c_part_no"))
        & (F.col("_bucket") == F.col("c_bucket"))
        & (F.col("msg_value") == F.col("c_value"))
        & F.col("msg_key").eqNullSafe(F.col("c_key"))
        & (F.col("c_offset") < F.col("msg_offset"))
        & (F.abs(F.col("_us") - F.col("c_us")) <= F.lit(width))
    )
    pairs = msgs.join(cand, cond)
    best = F.max(F.struct(F.col("c_offset"), F.col("c_us")))
    return (
        pairs.groupBy(*MESSAGE_KEY, "_us")
        .agg(best.alias("_o"))
        .select(
            *MESSAGE_KEY,
            F.col("_o.c_offset").alias("original_offset"),
            F.floor((F.col("_us") - F.col("_o.c_us")) / F.lit(1000)).cast("bigint").alias("delay_ms"),
        )
    )


def relanded_files(landed: DataFrame) -> DataFrame:
    """Groups of landings of one folder with identical content (same lines, same numbers).

    Landings are first grouped by a fingerprint: line count, total length and
    two independent order-free 64-bit hash sums over ``(line_no, line)``. Each
    landing of a candidate group is then verified line by line against the
    group's first landing (a join on line number and text), so a reported
    group holds only truly equal landings. A file's lines are never gathered
    into one row, and no two landings are compared pairwise.
    """
    lines = landed.dropDuplicates(["folder", "file_name", "file_ts", "line_no"])
    h1 = F.xxhash64("line_no", "line").cast("decimal(38,0)")
    h2 = F.conv(F.substring(F.sha2(F.concat_ws("\u0000", F.col("line_no").cast("string"), F.col("line")), 256), 1, 15), 16, 10).cast("decimal(38,0)")
    fp = ["n_lines", "_h1", "_h2", "_chars"]
    landings = lines.groupBy("folder", "file_name", "file_ts").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(h1).alias("_h1"),
        F.sum(h2).alias("_h2"),
        F.sum(F.length("line")).alias("_chars"),
    )
    reps = landings.groupBy("folder", *fp).agg(
        F.count(F.lit(1)).alias("_n"), F.min(F.struct("file_ts", "file_name")).alias("_rep")
    ).where(F.col("_n") > 1)
    candidates = landings.join(reps.drop("_n"), ["folder", *fp])
    cand_lines = lines.join(
        candidates.select("folder", "file_name", "file_ts", F.col("_rep.file_ts").alias("rep_ts"), F.col("_rep.file_name").alias("rep_name")),
        ["folder", "file_name", "file_ts"],
    )
    rep_lines = lines.select(
        "folder", F.col("file_name").alias("rep_name"), F.col("file_ts").alias("rep_ts"), "line_no", "line"
    )
    matched = cand_lines.join(rep_lines, ["folder", "rep_name", "rep_ts", "line_no", "line"]).groupBy(
        "folder", "file_name", "file_ts"
    ).agg(F.count(F.lit(1)).alias("_matched"))
    verified = candidates.join(matched, ["folder", "file_name", "file_ts"]).where(F.col("_matched") == F.col("n_lines"))
    groups = verified.groupBy("folder", *fp).agg(
        F.array_sort(F.collect_set("file_name")).alias("file_names"),
        F.count(F.lit(1)).alias("n_landings"),
        F.min("file_ts").alias("first_ts"),
        F.max("file_ts").alias("last_ts"),
    )
    return groups.where(F.col("n_landings") > 1).select(
        "folder", "file_names", "n_landings", "n_lines", "first_ts", "last_ts"
    )
