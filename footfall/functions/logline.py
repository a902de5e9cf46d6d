"""Column expressions over combined-format access-log lines.

A line is ``addr ident user [dd/MMM/yyyy:HH:mm:ss zone] "request" status bytes "referrer"
"agent"``.  Fields are what a split on single spaces gives, with trailing empty fields
ignored, so quoted values keep their quotes and a request such as ``"GET /a HTTP/1.1"``
spans fields 5 to 7.  Everything here is a built-in expression, so parsing stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Agent substrings that mark crawler traffic; matched case-sensitively.
CRAWLER_MARKERS = (
    "spider", "Spider", "bot", "Bot", "crawler", "Crawler",
    "Yahoo! Slurp", "Mediapartners", "ia_archiver",
)

# Browser families in precedence order: the first test on the lower-cased agent that
# matches names the family, so an agent naming AppleWebKit counts as Safari.
BROWSER_TESTS = (
    ("Safari", ("apple",)),
    ("Opera", ("presto",)),
    ("Chrome", ("chrome",)),
    ("FireFox", ("firefox",)),
    ("IE10", ("msie 10.0",)),
    ("IE9", ("msie 9.0",)),
    ("IE8", ("msie 8.0",)),
    ("IE7", ("msie 7.0",)),
    ("IE6", ("msie 6.0", "msie 6.1")),
)

MIN_FIELDS = 12
INT32_MIN, INT32_MAX = -(2**31), 2**31 - 1

_INTEGER_TEXT = r"^[+-]?[0-9]+\z"


def fields(line: Column) -> Column:
    """Split on single spaces, dropping trailing empty fields."""
    return F.split(F.rtrim(line), " ")


def field(arr: Column, index: int) -> Column:
    """Field ``index`` (0-based) or NULL when the line is shorter."""
    return F.get(arr, index)


def parse_int32(text: Column) -> Column:
    """Decimal text as a 32-bit integer; NULL for anything else, overflow included."""
    return F.when(text.rlike(_INTEGER_TEXT), text.try_cast("int"))


def parse_int64(text: Column) -> Column:
    """Decimal text as a 64-bit integer; NULL for anything else."""
    return F.when(text.rlike(_INTEGER_TEXT), text.try_cast("bigint"))


def user_agent(arr: Column) -> Column:
    """Field 11 when the line has exactly 12 fields; otherwise fields 11 onward, each
    followed by one space (so a multi-word agent ends with a space)."""
    n = F.size(arr)
    tail = F.concat(F.array_join(F.slice(arr, MIN_FIELDS, n), " "), F.lit(" "))
    return F.when(n == MIN_FIELDS, F.get(arr, 11)).when(n > MIN_FIELDS, tail)


def _escape(marker: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() and ch != " " else ch for ch in marker)


def is_crawler(agent: Column, markers=CRAWLER_MARKERS) -> Column:
    """True when the agent contains any marker, case-sensitively."""
    return agent.rlike("|".join(_escape(m) for m in markers))


def status_ok(status: Column) -> Column:
    """A status that parsed, is not -1 and is below 400 (redirects stay)."""
    return status.isNotNull() & (status != -1) & (status < 400)


def page(request: Column) -> Column:
    """The request path before its first '?', unless '?' is its first character."""
    return F.when(F.instr(request, "?") > 1, F.substring_index(request, "?", 1)).otherwise(request)


def referer_domain(referer: Column) -> Column:
    """Referring domain as the log reports compute it.

    A value under 8 characters is returned unchanged (so ``"-"`` keeps its quotes).
    Otherwise every ``"``, ``http://`` and ``https://`` is removed and the text is cut
    before its first '/', unless that '/' leads.  Case and port stay.
    """
    stripped = F.replace(F.replace(F.replace(referer, F.lit('"'), F.lit("")), F.lit("http://"), F.lit("")),
                         F.lit("https://"), F.lit(""))
    cut = F.when(F.instr(stripped, "/") > 1, F.substring_index(stripped, "/", 1)).otherwise(stripped)
    return F.when(F.length(referer) < 8, referer).otherwise(cut)


MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")
_LOCAL_TIME = r"^[0-9]{2}/[A-Z][a-z]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def local_time(time_local: Column) -> Column:
    """``dd/MMM/yyyy:HH:mm:ss`` (English months) as a zone-less timestamp; NULL if invalid.

    The text is put in ISO order and cast, so the session's zone and its clock changes play no part.
    """
    months = F.create_map(*(F.lit(x) for i, name in enumerate(MONTHS, 1) for x in (name, f"{i:02d}")))
    part = lambda start, length: F.substring(time_local, start, length)
    iso = F.concat(part(8, 4), F.lit("-"), months[part(4, 3)], F.lit("-"), part(1, 2), F.lit(" "), part(13, 8))
    return F.when(time_local.rlike(_LOCAL_TIME), iso.try_cast("timestamp_ntz"))


def browser(agent: Column) -> Column:
    """Browser family by the precedence of :data:`BROWSER_TESTS`; ``Other`` otherwise."""
    ua = F.lower(agent)
    expr = None
    for name, needles in BROWSER_TESTS:
        cond = None
        for needle in needles:
            c = ua.contains(needle)
            cond = c if cond is None else (cond | c)
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr.otherwise("Other")
