-- uses: readable_payloads
WITH RECURSIVE held AS (
    SELECT ticker, payload_id, arg_max_null(if(member.type = 'VARCHAR', member.value ->> '$', NULL), member.id) AS uuid
    FROM readable_payloads, json_each(body) member
    WHERE member.key = 'uuid'
    GROUP BY ticker, payload_id
), links AS (
    SELECT DISTINCT a.ticker, b.ticker AS other
    FROM (SELECT DISTINCT ticker, uuid FROM held) a JOIN (SELECT DISTINCT ticker, uuid FROM held) b USING (uuid)
    WHERE uuid <> ''
), reached AS (
    SELECT ticker, ticker AS other FROM readable_payloads
    UNION
    SELECT reached.ticker, links.other FROM reached JOIN links ON reached.other = links.ticker
), members AS (
    SELECT ticker, min(other) AS group_ticker, count(*) AS group_size FROM reached GROUP BY ticker
)
SELECT DISTINCT ticker, group_ticker,
    first_value(ticker) OVER (PARTITION BY group_ticker ORDER BY fetched_at DESC, payload_id DESC) AS current_ticker,
    group_size
FROM members JOIN readable_payloads USING (ticker)
