"""The sender's console plan lines.

For each id it draws, the sender prints one line for the first message and, unless the
loss state is 2, one for the second:

    Will send 1st message of Id=<uuid> / State=<s> after <d1> milliseconds.
    Will send 2nd message of Id=<uuid> / State=<s> after <d2> milliseconds.

``<d>`` is a Java double printed in decimal or scientific notation.  The first message
is sent at the whole-millisecond part of d1 after the run starts, the second at the
whole-millisecond parts of d1 plus d2.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A complete plan line: ordinal, id (no spaces), one-digit state, decimal delay.
PLAN_LINE_PATTERN = (
    r"^Will send (1st|2nd) message of Id=([^ ]+) / State=([0-9]) "
    r"after ([0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?) milliseconds\.\z"
)
PLAN_PREFIX = "Will send"
# Delays are drawn uniformly from [0, 120000) milliseconds.
MAX_DELAY_MS = 120_000.0
# The state that means the second message is deliberately withheld.
LOST_STATE = 2


def strip_trailing_cr(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def is_plan_line(line: Column) -> Column:
    return line.rlike(PLAN_LINE_PATTERN)


def plan_ordinal(line: Column) -> Column:
    return F.when(F.regexp_extract(line, PLAN_LINE_PATTERN, 1) == "1st", F.lit(1)).otherwise(F.lit(2))


def plan_id(line: Column) -> Column:
    return F.regexp_extract(line, PLAN_LINE_PATTERN, 2)


def plan_state(line: Column) -> Column:
    return F.regexp_extract(line, PLAN_LINE_PATTERN, 3).cast("int")


def plan_delay_ms(line: Column) -> Column:
    return F.regexp_extract(line, PLAN_LINE_PATTERN, 4).cast("double")
