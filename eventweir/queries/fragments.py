"""DuckDB SQL fragments shared by the reference queries."""


def with_event_time(table: str) -> str:
    """Build a subquery over ``table`` with ``ts`` as a naive UTC timestamp and ``ms`` as its epoch milliseconds."""
    return f"(SELECT * REPLACE (epoch_ms(epoch_ms(ts)) AS ts), epoch_ms(ts) AS ms FROM {table})"


def floor_to_multiple(value: str, width: int) -> str:
    """Build an expression that rounds ``value`` down to a multiple of ``width``."""
    return f"({value} - ({value} % {width} + {width}) % {width})"


def with_windows(relation: str, size: int, slide: int | None = None) -> str:
    """Expand each row with a non-null ``ms`` into one row per window, adding ``window_start`` and ``window_end``."""
    slide = slide or size
    return f"""(
        SELECT *, epoch_ms(start_ms) AS window_start, epoch_ms(start_ms + {size}) AS window_end
        FROM (SELECT *, {floor_to_multiple("ms", slide)} - unnest(range(0, {size}, {slide})) AS start_ms
              FROM {relation} WHERE ms IS NOT NULL))"""


def with_cumulative_windows(relation: str, step: int, size: int) -> str:
    """Expand each row into one row per cumulative window that contains it."""
    return f"""(
        SELECT * REPLACE (epoch_ms(end_ms) AS window_end)
        FROM (SELECT *, start_ms + unnest(generate_series({step}, {size}, {step})) AS end_ms
              FROM {with_windows(relation, size)})
        WHERE ms < end_ms)"""


def split_text(text: str, separator: str) -> str:
    """Build an expression that splits ``text`` on ``separator``, dropping trailing empty tokens."""
    trimmed = f"rtrim({text}, '{separator}')"
    return f"CASE WHEN {text} = '' THEN [''] WHEN {trimmed} = '' THEN [] ELSE string_split({trimmed}, '{separator}') END"


CLICKS = with_event_time("page_views")
ORDERS = with_event_time("order_events")
LOGINS = with_event_time("login_events")

# Each line of the click log parsed into three trimmed fields; ``ms`` is null for a malformed line.
PARSED_LINES = r"""(
    SELECT seq, len(fields) AS field_count, fields[1] AS user_id, fields[2] AS url,
           CASE WHEN regexp_full_match(fields[3], '[+-]?[0-9]{1,13}') THEN fields[3]::BIGINT END AS ms
    FROM (SELECT seq, [regexp_replace(field, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
                       FOR field IN string_split(line, ',')] AS fields
          FROM click_lines))"""
