"""Plain-Python statements of the response jobs, computed row by row with the
standard json module, to check the Spark plans against."""

import json

from marquee.functions.records import DETAIL_COLUMNS


def decode(body):
    """The body's top-level keys mapped to text, or None when it is not one JSON object."""
    if body is None:
        return None
    try:
        obj = json.loads(body)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    return {key: text(value) for key, value in obj.items()}


def text(value):
    if value is None or isinstance(value, str):
        return value
    return json.dumps(value, ensure_ascii=False, separators=(",", ":"))


def detail_row(fields):
    row = {}
    for column in DETAIL_COLUMNS:
        row[column] = next((v for k, v in fields.items() if k.upper() == column), None)
    return row


def fits(fields):
    uppers = [k.upper() for k in fields]
    return len(set(uppers)) == len(uppers) and all(u in DETAIL_COLUMNS for u in uppers)


def outcome(status, fields):
    if status is None:
        return "transport_error"
    if status in (401, 429):
        return "rate_limited"
    if status != 200:
        return "http_error"
    if fields is None:
        return "malformed"
    if fields.get("Response") == "False":
        return "api_error"
    if fields.get("Type") == "movie":
        return "movie"
    return "other_type"


def details_to_land(responses, landed_keys):
    best = {}
    for r in responses:
        fields = decode(r["body"])
        if r["status_code"] != 200 or fields is None or fields.get("Type") != "movie" or not fits(fields):
            continue
        order = (r["requested_at"], r["request_id"])
        if r["title_id"] not in best or order < best[r["title_id"]][0]:
            best[r["title_id"]] = (order, fields)
    return [detail_row(f) for k, (_, f) in best.items() if k not in landed_keys]
