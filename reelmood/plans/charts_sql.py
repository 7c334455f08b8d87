"""DuckDB SQL equivalents of the ``charts`` queries. Lowercase names are reusable SQL fragments."""

from reelmood.plans.messages_sql import is_integer, parsed

# Defines the CTEs ``snapshots`` (numbered within each topic) and ``entries``.
snapshot_entries_ctes = rf"""
    objects AS (
        SELECT message_id, topic, sent_at, json_keys(doc) AS names, json_extract(doc, '$.*') AS members
        FROM (SELECT *, {parsed("msg_value")} AS doc FROM result_messages) WHERE json_type(doc) = 'OBJECT'
    ),
    snapshots AS (
        SELECT *, CAST(make_timestamp(epoch_us(sent_at)) AS DATE) AS day,
               row_number() OVER (PARTITION BY topic ORDER BY sent_at, message_id) AS number
        FROM objects WHERE list_bool_and([coalesce({is_integer("m", "INTEGER")}, false) FOR m IN members])
    ),
    entries AS (
        SELECT *, TRY_CAST(regexp_extract(name, '^[\s\pZ]*([+-]?[0-9]+)[\s\pZ]*$', 1) AS INTEGER) AS year
        FROM (SELECT message_id, topic, sent_at, day, number, unnest(names) AS name,
                     CAST(unnest(members) AS INTEGER) AS value FROM snapshots)
    )"""

FROM_SNAPSHOT = f"WITH {snapshot_entries_ctes} SELECT message_id, name, topic, sent_at, value FROM entries"

STREAM_DASHBOARD_FEED = f"""
    WITH {snapshot_entries_ctes}
    SELECT topic, name, value, CASE WHEN topic = 'years' THEN year END AS year, sent_at
    FROM (SELECT * FROM entries QUALIFY number = max(number) OVER (PARTITION BY topic))
    WHERE topic <> 'years' OR year IS NOT NULL"""

YEAR_SERIES = f"""
    WITH {snapshot_entries_ctes}
    SELECT day, year, max(value) AS value
    FROM (SELECT * FROM entries WHERE topic = 'years' QUALIFY number = max(number) OVER (PARTITION BY day))
    WHERE year IS NOT NULL GROUP BY day, year"""

LEADERBOARD_CHANGES = f"""
    WITH {snapshot_entries_ctes}
    SELECT message_id, name, topic, sent_at, old_value, new_value
    FROM (SELECT topic, number + 1 AS number, name, value AS old_value FROM entries)
    FULL JOIN (SELECT topic, number, name, value AS new_value FROM entries) USING (topic, number, name)
    JOIN snapshots USING (topic, number)
    WHERE old_value IS DISTINCT FROM new_value"""
