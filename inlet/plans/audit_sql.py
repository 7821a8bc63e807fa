"""Expected-result SQL (DuckDB dialect) stating what some audit jobs return.

Each constant runs over the input tables registered as views under their
names. The tests compare the Spark jobs with these statements.
"""

DISTINCT_MESSAGES_SQL = """
SELECT DISTINCT topic, part_no, msg_offset, msg_key, msg_value, msg_ts, ts_type FROM topic_messages
"""

LATEST_GROUP_OFFSETS_SQL = """
WITH d AS (SELECT DISTINCT * FROM consumer_offsets),
r AS (
  SELECT *,
         row_number() OVER (PARTITION BY group_id, topic, part_no
                            ORDER BY committed_at DESC, committed_offset DESC) AS rn,
         count(*) OVER (PARTITION BY group_id, topic, part_no) AS n_commits
  FROM d)
SELECT group_id, topic, part_no, committed_offset, committed_at, n_commits FROM r WHERE rn = 1
"""

CONSUMER_LAG_SQL = """
WITH d AS (SELECT DISTINCT * FROM consumer_offsets),
r AS (
  SELECT *, row_number() OVER (PARTITION BY group_id, topic, part_no
                               ORDER BY committed_at DESC, committed_offset DESC) AS rn
  FROM d),
b AS (SELECT topic, part_no, min(msg_offset) AS log_start, max(msg_offset) + 1 AS log_end
      FROM topic_messages GROUP BY topic, part_no)
SELECT r.group_id, r.topic, r.part_no, r.committed_offset, b.log_end,
       CASE WHEN r.committed_offset = -1 THEN b.log_end - b.log_start
            WHEN r.committed_offset BETWEEN b.log_start AND b.log_end THEN b.log_end - r.committed_offset
       END AS lag,
       CASE WHEN r.committed_offset = -1 THEN false
            ELSE NOT coalesce(r.committed_offset BETWEEN b.log_start AND b.log_end, false)
       END AS out_of_range
FROM r LEFT JOIN b ON r.topic = b.topic AND r.part_no = b.part_no
WHERE r.rn = 1
"""

OFFSET_GAP_AUDIT_SQL = """
WITH o AS (SELECT DISTINCT topic, part_no, msg_offset FROM topic_messages),
g AS (SELECT *, lead(msg_offset) OVER (PARTITION BY topic, part_no ORDER BY msg_offset) AS nxt FROM o),
r AS (SELECT topic, part_no, count(*) AS n_rows FROM topic_messages GROUP BY topic, part_no)
SELECT g.topic, g.part_no, min(g.msg_offset) AS first_offset, max(g.msg_offset) AS last_offset,
       r.n_rows, count(*) AS n_messages, r.n_rows - count(*) AS n_repeated_rows,
       max(g.msg_offset) - min(g.msg_offset) + 1 - count(*) AS missing,
       count(*) FILTER (WHERE g.nxt > g.msg_offset + 1) AS n_gaps
FROM g JOIN r ON g.topic = r.topic AND g.part_no = r.part_no
GROUP BY g.topic, g.part_no, r.n_rows
"""

LATE_MESSAGES_SQL = """
WITH d AS (SELECT DISTINCT topic, part_no, msg_offset, msg_ts FROM topic_messages),
w AS (
  SELECT *, max(msg_ts) OVER (PARTITION BY topic, part_no ORDER BY msg_offset
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_prior_ts
  FROM d)
SELECT topic, part_no, msg_offset, msg_ts, max_prior_ts,
       (epoch_us(max_prior_ts) - epoch_us(msg_ts)) / 1e6 AS lateness_seconds
FROM w WHERE (epoch_us(max_prior_ts) - epoch_us(msg_ts)) / 1e6 > 60
"""

PRODUCER_RETRIES_SQL = """
WITH m AS (
  SELECT DISTINCT topic, part_no, msg_offset, msg_key, msg_value, msg_ts FROM topic_messages
  WHERE msg_value IS NOT NULL AND octet_length(msg_value) > 0),
p AS (
  SELECT a.topic, a.part_no, a.msg_offset, max(b.msg_offset) AS original_offset
  FROM m a JOIN m b
    ON a.topic = b.topic AND a.part_no = b.part_no AND a.msg_value = b.msg_value
   AND a.msg_key IS NOT DISTINCT FROM b.msg_key AND b.msg_offset < a.msg_offset
   AND abs(epoch_us(a.msg_ts) - epoch_us(b.msg_ts)) <= 1000000
  GROUP BY a.topic, a.part_no, a.msg_offset)
SELECT p.topic, p.part_no, p.msg_offset, p.original_offset,
       CAST(floor((epoch_us(a.msg_ts) - epoch_us(b.msg_ts)) / 1000) AS BIGINT) AS delay_ms
FROM p
JOIN m a ON a.topic = p.topic AND a.part_no = p.part_no AND a.msg_offset = p.msg_offset
JOIN m b ON b.topic = p.topic AND b.part_no = p.part_no AND b.msg_offset = p.original_offset
"""

RELANDED_FILES_SQL = """
WITH l AS (SELECT DISTINCT folder, file_name, file_ts, line_no, line FROM landed_lines),
c AS (
  SELECT folder, file_name, file_ts, count(*) AS n_lines,
         list(struct_pack(n := line_no, t := line) ORDER BY line_no) AS content
  FROM l GROUP BY folder, file_name, file_ts)
SELECT folder, list_sort(list_distinct(list(file_name))) AS file_names, count(*) AS n_landings,
       any_value(n_lines) AS n_lines, min(file_ts) AS first_ts, max(file_ts) AS last_ts
FROM c GROUP BY folder, content HAVING count(*) > 1
"""

OFFSET_REWINDS_SQL = """
WITH d AS (SELECT DISTINCT group_id, topic, part_no, committed_at, committed_offset FROM consumer_offsets),
w AS (
  SELECT *,
         lag(committed_offset) OVER (PARTITION BY group_id, topic, part_no ORDER BY committed_at, committed_offset) AS previous_offset,
         lag(committed_at) OVER (PARTITION BY group_id, topic, part_no ORDER BY committed_at, committed_offset) AS previous_at
  FROM d)
SELECT group_id, topic, part_no, committed_at, committed_offset, previous_at, previous_offset,
       previous_offset - committed_offset AS rewound_by
FROM w WHERE committed_offset < previous_offset
"""

STALLED_GROUPS_SQL = """
WITH c AS (SELECT group_id, topic, max(committed_at) AS last_commit_at FROM consumer_offsets GROUP BY group_id, topic),
n AS (SELECT topic, max(msg_ts) AS newest_msg_ts FROM topic_messages GROUP BY topic)
SELECT c.group_id, c.topic, c.last_commit_at, n.newest_msg_ts,
       (epoch_us(n.newest_msg_ts) - epoch_us(c.last_commit_at)) / 3600000000.0 AS hours_behind,
       coalesce((epoch_us(n.newest_msg_ts) - epoch_us(c.last_commit_at)) / 3600000000.0 > 24, false) AS stalled
FROM c LEFT JOIN n ON c.topic = n.topic
"""
