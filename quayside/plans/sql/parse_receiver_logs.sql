WITH lines AS (
    SELECT DISTINCT * FROM receiver_logs
), pieces AS (
    SELECT log_id, line_no,
           unnest(regexp_extract(line, '(?s)^(.{23}) (DEBUG|INFO|WARN|ERROR) (.*)$',
                                 ['clock', 'level', 'message']))
    FROM lines
), entries AS (
    SELECT log_id, line_no, try_cast(clock AS TIMESTAMP) AS logged, level, message,
           CASE WHEN message LIKE 'consuming from _%' THEN 'start'
                WHEN message LIKE 'block stored for _%' THEN 'stored'
                WHEN message LIKE 'nothing waiting in _%' THEN 'idle'
                WHEN regexp_full_match(message, 'unknown first byte -?[0-9]+') THEN 'refused'
                WHEN message IN ('store failed', 'connection lost') THEN 'failure'
                WHEN message = 'channel closed' THEN 'stop'
                ELSE 'other' END AS kind
    FROM pieces
    WHERE strftime(logged, '%Y-%m-%d %H:%M:%S.%g') = clock AND year(logged) >= 1
), placed AS (
    SELECT *,
           last_value(if(kind = 'start', substr(message, 16), NULL) IGNORE NULLS) OVER log AS queue,
           lead(line_no) OVER log AS next_no
    FROM entries
    WINDOW log AS (PARTITION BY log_id ORDER BY line_no)
)
SELECT log_id, line_no, timezone('UTC', logged) AS logged_at, level, message, kind, queue,
       (SELECT count(*) FROM lines l
        WHERE l.log_id = e.log_id AND starts_with(l.line, chr(9)) AND l.line_no > e.line_no
          AND (e.next_no IS NULL OR l.line_no < e.next_no))::INT AS n_stack_lines
FROM placed e
