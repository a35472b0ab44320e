"""Wall-clock time parsing that never consults the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# YYYY-MM-DD HH:MM:SS, the whole text.
WALL_TIME = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def parse_wall_time(text) -> Column:
    """``YYYY-MM-DD HH:MM:SS`` text to a timestamp without time zone; any other form or an impossible time gives null.

    The form is checked first, since a cast takes others too. The cast to a type without time zone reads the fields as
    they stand, so no zone (and no daylight-saving gap) can move the clock time.
    """
    t = F.col(text) if isinstance(text, str) else text
    # Only the 19 characters of the form are cast: the pattern also lets a final line break pass.
    return F.when(t.rlike(WALL_TIME), F.substring(t, 1, 19).try_cast("timestamp_ntz"))
