"""Fragments shared by the DuckDB statements that state what the music jobs return."""

# A text yyyyMMdd day parsed as a DATE, NULL unless eight digits and a real date.
def compact_date(col: str) -> str:
    return (f"(CASE WHEN regexp_full_match({col}, '[0-9]{{8}}') "
            f"THEN try_strptime({col}, '%Y%m%d')::DATE END)")


# Valid actions with the parsed day as d.
VALID_ACTIONS = f"""
  SELECT user_id, song_id, gmt_create, action_type, {compact_date('ds')} AS d
  FROM song_actions
  WHERE song_id IS NOT NULL AND action_type IN (1, 2, 3) AND {compact_date('ds')} IS NOT NULL
"""

# Valid actions on catalog songs, with their artist.
ARTIST_ACTIONS = f"""
  SELECT s.artist_id, v.d AS ds, v.action_type
  FROM ({VALID_ACTIONS}) v JOIN (SELECT DISTINCT * FROM songs) s USING (song_id)
"""

# The artist daily play table.
ARTIST_DAILY_PLAYS = f"""
  SELECT artist_id, ds, count(*)::BIGINT AS plays
  FROM ({ARTIST_ACTIONS}) WHERE action_type = 1 GROUP BY artist_id, ds
"""

CALENDAR = f"""
  SELECT {compact_date('ds')} AS ds, weekday, is_holiday FROM calendar_days
"""
