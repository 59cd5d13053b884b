"""Extract the service request id from a posting's URL.

Nearly all URLs have no percent-encoding and take the ``try_parse_url`` fast path. The regex
fallback is several times more expensive and only runs on the rest.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCHEME = r"[A-Za-z][A-Za-z0-9+.-]*+:"
_BEFORE_PATH = rf"^(?:{_SCHEME})?+(?://[^/?#]*+)?+"

_INVALID_CHARACTER = r'["<>\\^`{|}\p{Cc}\p{IsWhite_Space}]|#[^#]*+#|%(?![0-9A-Fa-f]{2})'
_INVALID_STRUCTURE = "|".join(
    [
        rf"^{_SCHEME}(?!/)",  # opaque URI, such as mailto:
        rf"{_BEFORE_PATH}[^?#\[\]]*+[\[\]]",  # a square bracket in the path
        rf"{_BEFORE_PATH}(?:/|%2[Ff])++(?:[?#]|\z)",  # a path containing only slashes
    ]
)

# Java decodes an escaped surrogate to one U+FFFD, whereas Unicode recommends one per byte.
_ESCAPED_SURROGATE = r"(?i)%ED(?=%[AB])"


def has_request_id(url: Column) -> Column:
    """Check whether the URL is well formed and has a usable path. Never returns null."""
    return F.coalesce(
        ~_parse_unescaped_path(url).rlike(r"^/++\z"),
        ~url.rlike(f"^(?:{_INVALID_STRUCTURE})") & ~url.rlike(_INVALID_CHARACTER),
        F.lit(False),
    )


def last_path_segment(url: Column) -> Column:
    """Return the last non-empty decoded path segment of a valid URL, or "" if it has no path."""
    path = F.coalesce(_parse_unescaped_path(url), _decode_path(url))
    return F.substring_index(F.rtrim(path, F.lit("/")), "/", -1)


def request_id(url: Column) -> Column:
    """Return the URL's last path segment, or null if the URL is invalid."""
    return F.when(has_request_id(url), last_path_segment(url))


def _parse_unescaped_path(url: Column) -> Column:
    return F.when(~url.contains("%"), F.try_parse_url(url, F.lit("PATH")))


def _decode_path(url: Column) -> Column:
    path = F.regexp_extract(url, rf"{_BEFORE_PATH}([^?#]*+)", 1)
    plus_escaped = F.replace(path, F.lit("+"), F.lit("%2B"))
    return F.try_url_decode(F.regexp_replace(plus_escaped, _ESCAPED_SURROGATE, "%FF"))
