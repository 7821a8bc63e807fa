"""Expected-result SQL (DuckDB dialect) for the generated stand-in events."""

SYNTHETIC_EVENTS_SQL = """
WITH n AS (
  SELECT count(*) AS n FROM (SELECT DISTINCT part_no, msg_offset FROM topic_messages WHERE topic = 'device_events')),
ids AS (SELECT range AS id FROM range((SELECT n FROM n))),
h AS (
  SELECT id,
    CAST('0x' || substr(md5('42:ip:' || id), 1, 8) AS BIGINT) AS h_ip,
    CAST('0x' || substr(md5('42:hostname:' || id), 1, 8) AS BIGINT) AS h_host,
    CAST('0x' || substr(md5('42:user:' || id), 1, 8) AS BIGINT) AS h_user,
    CAST('0x' || substr(md5('42:city:' || id), 1, 8) AS BIGINT) AS h_city,
    CAST('0x' || substr(md5('42:money:' || id), 1, 8) AS BIGINT) AS h_money,
    CAST('0x' || substr(md5('42:phone:' || id), 1, 8) AS BIGINT) AS h_phone
  FROM ids)
SELECT id, h_ip % 1000 AS ip, 'host' || (h_host % 100) AS hostname, 'user' || (h_user % 100) AS user,
       ['beijing', 'berlin', 'tokyo', 'newyork', 'hangzhou'][h_city % 5 + 1] AS city,
       (h_money % 100000) / 100000.0 AS money,
       ['huawei', 'apple', 'xiaomi', 'oppo', 'vivio', 'other'][h_phone % 6 + 1] AS phone
FROM h
"""
