"""Row keys of the keyed serving tables: entity id, ``#``, then time.

Keys are built with ``concat`` rather than ``concat_ws`` so a null part makes
a null key instead of silently disappearing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopwise.functions.dates import iso_key_time

SEP = "#"


def session_row_key(user_id: Column, start_time: Column) -> Column:
    return F.concat(user_id, F.lit(SEP), iso_key_time(start_time))


def daily_row_key(entity_id: Column, day: Column) -> Column:
    return F.concat(entity_id, F.lit(SEP), F.date_format(day, "yyyy-MM-dd"))


def key_entity(row_key: Column) -> Column:
    """Text before the last ``#``."""
    return F.regexp_extract(row_key, r"^(.*)#[^#]*$", 1)


def key_time_text(row_key: Column) -> Column:
    """Text after the last ``#``."""
    return F.regexp_extract(row_key, r"#([^#]*)$", 1)
