"""Row-by-row reference implementation in plain Python, used to verify the Spark jobs."""

import json
import re
import unicodedata
from decimal import Decimal
from typing import NamedTuple
from urllib.parse import unquote

FIELDS = ("company", "location", "seniority", "scraped_on", "title", "url", "uuid")
INTEGER_BITS = {"seniority": 32, "scraped_on": 64}


class JsonNumber(str):
    """A JSON number stored as its original source text."""


class EnrichmentResult(NamedTuple):
    """The result of enriching a single posting."""

    posting: dict
    key: str
    level: int
    outcome: str
    matched: bool

    def fields(self, keep_scrape_details=False):
        result = {**self.posting, "seniority": self.level}
        if self.matched and not keep_scrape_details:
            result |= {"scraped_on": None, "uuid": None}
        return get_field_values(result)


def get_field_values(posting):
    return tuple(posting[name] for name in FIELDS)


def key_of(posting):
    parts = (posting["company"], posting["title"])
    return "_".join("null" if part is None else part for part in parts)


def stand_in(key):
    return 1 + len(key) % 7 if len(key) % 13 else 0


def request_id(url):
    if url is None or url.count("#") > 1 or re.search("%(?![0-9A-Fa-f]{2})", url):
        return None
    if any(
        c in '"<>\\^`{|}' or c.isspace() or unicodedata.category(c) == "Cc" for c in url
    ):
        return None
    path = url.partition("#")[0].partition("?")[0]
    if scheme := re.match("[A-Za-z][A-Za-z0-9+.-]*:", path):
        path = path[scheme.end() :]
        if not path.startswith("/"):
            return None
    if path.startswith("//"):
        path = "".join(path[2:].partition("/")[1:])
    if not path:
        return ""
    segments = [segment for segment in unquote(path).split("/") if segment]
    return segments[-1] if segments and not set(path) & set("[]") else None


def is_askable(posting):
    return None not in (
        posting["company"],
        posting["title"],
        request_id(posting["url"]),
    )


def parse(payload):
    """Parse the payload as a single strict JSON value. Raise ValueError if it is invalid."""

    def reject_constant(constant):
        raise ValueError(constant)

    return json.loads(
        payload.decode(),
        parse_int=JsonNumber,
        parse_float=JsonNumber,
        parse_constant=reject_constant,
    )


def decode(payload):
    """Return (posting, None) for a valid payload, or (None, rejection reason) otherwise."""
    if payload is None:
        return None, "null_record"
    if not payload.strip(b" \t\r\n"):
        return None, "empty"
    try:
        value = parse(payload)
    except ValueError:
        return None, "malformed"
    if not isinstance(value, dict):
        return None, "null_record" if value is None else "not_object"
    if value.keys() - set(FIELDS):
        return None, "unknown_field"
    try:
        posting = {name: _convert(name, value.get(name)) for name in FIELDS}
    except ValueError:
        return None, "bad_value"
    return posting | {"seniority": posting["seniority"] or 0}, None


def encode(posting):
    fields = {name: posting[name] for name in FIELDS} | {
        "seniority": posting["seniority"] or 0
    }
    text = json.dumps(fields, ensure_ascii=False, separators=(",", ":"))
    return re.sub(
        r"\\\\|\\u(00..)", lambda m: rf"\u{m[1].upper()}" if m[1] else m[0], text
    )


def decode_feed_postings(feed):
    decoded = ((record, decode(record["payload"])[0]) for record in feed)
    return [record | posting for record, posting in decoded if posting]


def file_lines(bucket_files):
    """Return (path, line number, bytes) for each line of each distinct file, in arrival order."""
    files = {
        (file["landed_at"], file["file_path"], file["body"]) for file in bucket_files
    }
    return [
        (path, line_no, line.encode())
        for _, path, body in sorted(files)
        for line_no, line in enumerate(
            body.removesuffix("\n").split("\n") if body else [], 1
        )
    ]


def decode_file_postings(bucket_files):
    lines = file_lines(bucket_files)
    return decode_feed_postings(
        dict(zip(("file_path", "line_no", "payload"), line)) for line in lines
    )


def current_entries(log):
    """Replay the cache log in order and return the latest posting for each non-deleted key."""
    latest = {
        row["cache_key"]: row["posting"] for row in log if row["cache_key"] is not None
    }
    return {key: value for key, value in latest.items() if value is not None}


def current_levels(log):
    return {key: value["seniority"] or 0 for key, value in current_entries(log).items()}


def prewarm(cache, feed):
    """Apply raw cache records in order as upserts and deletes to a key -> (level, seq) dict."""
    for record in feed:
        key, (posting, reason) = record["record_key"], decode(record["payload"])
        if key is not None and posting:
            cache[key] = posting["seniority"], record["seq"]
        elif reason == "null_record":
            cache.pop(key, None)
    return cache


def enrich(postings, cache, service=stand_in):
    """Enrich postings in order, updating the key -> level cache in place."""
    results = []
    for posting in postings:
        key = key_of(posting)
        matched = key in cache
        level = cache[key] if matched else posting["seniority"] or 0
        outcome = "hit" if matched else "passthrough"
        if level == 0 and is_askable(posting):
            level = cache[key] = service(key)
            outcome = "lookup" if level else "unresolved"
        elif level == 0:
            outcome = "bad_request"
        results.append(EnrichmentResult(posting, key, level, outcome, matched))
    return results


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


def shortest_path_lengths(start, get_neighbours):
    """Return the minimum hop count from `start` to each reachable node, using BFS."""
    distances, queue = {start: 0}, [start]
    for node in queue:
        for neighbour in get_neighbours(node):
            if neighbour not in distances:
                distances[neighbour] = distances[node] + 1
                queue.append(neighbour)
    return distances


def _convert(name, value):
    if value is None:
        return None
    if isinstance(value, dict | list):
        raise ValueError(name)
    text = json.dumps(value) if isinstance(value, bool) else str(value)
    if name not in INTEGER_BITS:
        return text
    if not isinstance(value, JsonNumber) and not re.fullmatch("-?[0-9]+", text):
        raise ValueError(name)
    bound = 2 ** (INTEGER_BITS[name] - 1)
    if not -bound - 1 < Decimal(text) < bound:
        raise ValueError(name)
    return int(Decimal(text))
