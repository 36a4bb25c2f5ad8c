"""Label cleaning: trimming, blank-to-NULL and canonical spellings.

Feeds arrive with dirty labels ("  blocked", "CIVIL", "y "). Every job matches
labels the same way: trim surrounding white space, treat an empty result as
NULL, and map a value that equals a known label ignoring case onto that
label's spelling. Unknown values keep their trimmed form and case.

All helpers return Column expressions, so the work stays inside whole-stage
codegen on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed from both ends of text values: space, tab, LF, CR, FF, VT.
WHITESPACE = " \t\n\r\f\u000b"

# Known label sets, in the spelling the model uses.
PROJECT_TYPES = ["Residential", "Commercial", "Metro", "Highway", "Bridge"]
CLIENT_TYPES = ["Private", "Government", "PSU"]
PROJECT_STATUSES = ["On Track", "Delayed", "Critical"]
TASK_CATEGORIES = ["Civil", "Structural", "Electrical", "Plumbing", "Finishing"]
TASK_STATUSES = ["In Progress", "Blocked", "Completed"]
DELAY_REASONS = ["Material Delay", "Labour Shortage", "Weather Impact", "Approval Pending"]
NO_REASON = "None"
REPORT_REASONS = DELAY_REASONS + [NO_REASON]
ISSUE_TYPES = ["NCR", "RFI", "Safety"]
SEVERITIES = ["Low", "Medium", "High"]
ISSUE_STATUSES = ["Open", "Closed"]
WEATHER_SEVERITIES = ["Normal", "Moderate", "Severe"]
FLAGS = ["Y", "N"]
DEPENDENCY_TYPES = ["FS", "SS", "FF", "SF"]

# Category of each known delay reason; any other reason code is "Other".
REASON_CATEGORIES = {
    "Material Delay": "Supply Chain",
    "Labour Shortage": "Resource",
    "Weather Impact": "External",
    "Approval Pending": "Administrative",
}
OTHER_REASON_CATEGORY = "Other"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: Column | str) -> Column:
    """Text with surrounding white space removed."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def blank_to_null(c: Column | str) -> Column:
    """Trimmed text, NULL when nothing is left."""
    t = trimmed(c)
    return F.when(t == "", F.lit(None).cast("string")).otherwise(t)


def canonical(c: Column | str, known: list[str]) -> Column:
    """Trimmed text in the known spelling when it matches one ignoring case.

    Empty text becomes NULL; unknown values stay trimmed with their case.
    """
    t = blank_to_null(c)
    low = F.lower(t)
    out = None
    for label in known:
        cond = low == label.lower()
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(t)


def is_label(c: Column | str, label: str) -> Column:
    """True when the value, trimmed and ignoring case, is ``label``; never NULL."""
    return F.coalesce(F.lower(trimmed(c)) == label.lower(), F.lit(False))


def flag_upper(c: Column | str) -> Column:
    """A Y/N flag trimmed and upper-cased; empty becomes NULL."""
    return F.upper(blank_to_null(c))


def reason_code(c: Column | str) -> Column:
    """Delay-reason code as the reason dimension keys it: NULL for no reason.

    Known reasons take their spelling; NULL, blank and the word None (any
    case) give NULL; other codes keep their trimmed text.
    """
    t = canonical(c, REPORT_REASONS)
    return F.when(t == NO_REASON, F.lit(None).cast("string")).otherwise(t)


def reason_category(code: Column | str) -> Column:
    """Category of a cleaned reason code."""
    code = _col(code)
    out = None
    for reason, category in REASON_CATEGORIES.items():
        cond = code == reason
        out = F.when(cond, F.lit(category)) if out is None else out.when(cond, F.lit(category))
    return out.otherwise(F.lit(OTHER_REASON_CATEGORY))
