"""Reference implementations of the jobs that analyze the HTTP exchange log."""

import json
import re
from collections import Counter
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import groupby

from tests.brute_force import basics as b

_JSON_TYPES = {
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    type(None): "null",
    list: "array",
    dict: "object",
}


def _group_by_origin(rows):
    return b.group((r for r in rows if b.valid(r.url)), lambda r: b.origin(r.url))


def _group_by_visitor(rows):
    valid_rows = (r for r in rows if b.valid(r.url) and r.caller is not None)
    return b.group(valid_rows, lambda r: (r.caller, b.origin(r.url)))


def _get_downloads(t):
    return [r for r in t.log() if r.method == "GET" and r.status == 200]


def _wire_bytes(rows):
    return sum(len(r.body or b"") for r in rows)


def shape_responses(t):
    for r in t.log():
        if r.status is not None:
            payload = b.payload(r.body)
            metadata = (
                b.content_type(r),
                b.get_content_length(r),
                b.count_headers(r),
                len(b.cookies(r)),
            )
            yield r.response_id, r.fetched_at.date(), r.status, *metadata, len(
                payload
            ), b.md5(payload)


def record_replies(t):
    def get_priority(r):
        return (
            0
            if r.status is None
            else 1 if r.method == "HEAD" or r.status in (206, 304) else 2
        )

    for url, rows in b.group(t.log(), lambda r: r.url.split("#")[0]):
        r = sorted(rows, key=get_priority)[-1]
        if b.valid(url):
            size = None if r.body is None else len(r.body)
            yield url, r.status, r.elapsed_ms, size, b.md5(r.body)


def fold_response_headers(t):
    for r in t.log():
        for name, lines in b.group(
            b.to_pairs(r.raw_headers), lambda line: b.normalize_header_name(line[0])
        ):
            if name != "Set-Cookie":
                yield r.response_id, name, lines[-1][1], len(lines)


def header_name_census(t):
    lines = [(name, r) for r in t.log() for name, _ in b.to_pairs(r.raw_headers)]
    for name, rows in b.group(lines, lambda line: b.normalize_header_name(line[0])):
        spellings = Counter(spelling for spelling, _ in rows)
        most_common = min(
            spellings, key=lambda spelling: (-spellings[spelling], spelling)
        )
        origins = {b.origin(r.url) for _, r in rows} - {None}
        n_responses = len({r.response_id for _, r in rows})
        yield name, len(rows), n_responses, len(origins), len(spellings), most_common


def lookup_headers(t):
    for r in t.log():
        exposed = b.header(r, "Access-Control-Expose-Headers")
        exposed = exposed and exposed.split(",")[0].strip(b.WHITESPACE)
        skip_lookup = exposed is None or b.lower(exposed) == "set-cookie"
        value = None if skip_lookup else b.header(r, exposed)
        standard_values = (
            b.header(r, name) for name in ("content-type", "date", "etag")
        )
        yield r.response_id, *standard_values, None, exposed, value


def check_content_lengths(t):
    for r in t.log():
        declared = b.get_content_length(r)
        actual = len(r.body or b"")
        if (
            r.method != "HEAD"
            and r.status not in (None, 204, 304)
            and declared not in (None, actual)
        ):
            yield r.response_id, r.url, declared, actual, (
                "short" if actual < declared else "long"
            )


def security_header_coverage(t):
    names = ["Strict-Transport-Security", "Content-Security-Policy"]
    names += ["X-Content-Type-Options", "X-Frame-Options"]
    pages = (r for r in t.stored_copies().values() if b.media_type(r) == "text/html")
    for origin, rows in _group_by_origin(pages):
        for name in names:
            uncovered = [
                r.url for r in rows if not (b.header(r, name) or "").strip(b.WHITESPACE)
            ]
            n_covered = len(rows) - len(uncovered)
            yield origin, name, len(rows), n_covered, n_covered / len(rows), min(
                uncovered, default=None
            )


def decompress_bodies(t):
    for r in t.log():
        if r.body is not None:
            payload = b.payload(r.body)
            decompressed = b.decompress(r.body) is not None
            yield r.response_id, b.detect_codec(r.body), decompressed, len(r.body), len(
                payload
            ), b.md5(payload)


def compression_savings(t):
    def get_declared_codec(r):
        encoding = b.lower((b.header(r, "Content-Encoding") or "").strip(b.WHITESPACE))
        return encoding if encoding in ("gzip", "zstd") else "none"

    with_body = (r for r in t.log() if r.body)
    for (media_type, codec), rows in b.group(
        with_body, lambda r: (b.media_type(r), b.detect_codec(r.body))
    ):
        n_failed = sum(codec != "none" and b.decompress(r.body) is None for r in rows)
        n_mislabeled = sum(get_declared_codec(r) != codec for r in rows)
        wire_size = _wire_bytes(rows)
        size = sum(len(b.payload(r.body)) for r in rows)
        yield media_type, codec, len(
            rows
        ), n_failed, n_mislabeled, wire_size, size, size / wire_size


def export_usable_payloads(t):
    for r in t.log():
        if (
            r.method == "GET"
            and r.status in (200, 206)
            and b.media_type(r)
            and b.payload(r.body)
        ):
            yield r.response_id, r.url, r.status, b.media_type(r), len(
                b.payload(r.body)
            )


def extract_json_fields(t):
    for r in t.log():
        payload = b.payload(r.body)
        if b.media_type(r) != "application/json" or not payload:
            continue
        doc = b.parse_json(payload)
        state = "ok" if isinstance(doc, dict) else "not_object"
        state = (
            "bad_utf8"
            if b.text(payload) is None
            else "bad_json" if doc is b.INVALID_JSON else state
        )
        string_fields = (
            b.field(doc, str, *path)
            for path in (["sku"], ["seller", "name"], ["tags", 0])
        )
        yield r.response_id, state, *string_fields, b.field(doc, int, "error", "code")


def json_field_profile(t):
    for origin, rows in _group_by_origin(r for r in t.log() if b.is_success(r.status)):
        docs = [(r.fetched_at, b.parse_json(b.payload(r.body))) for r in rows]
        docs = [(ts, doc) for ts, doc in docs if isinstance(doc, dict)]
        fields = [
            (key, _JSON_TYPES[type(v)], ts)
            for ts, doc in docs
            for key, v in doc.items()
        ]
        for key, group in b.group(fields, lambda item: item[:2]):
            yield origin, *key, len(group), group[0][2], group[-1][2], len(group) / len(
                docs
            )


def polled_price_series(t):
    polls = [
        (r, b.field(b.parse_json(b.payload(r.body)), float, "price"))
        for r in _get_downloads(t)
    ]
    for url, rows in b.group(
        (p for p in polls if p[1] is not None), lambda p: p[0].url
    ):
        previous_close = None
        for day, daily_polls in b.group(rows, lambda p: p[0].fetched_at.date()):
            prices = [price for _, price in daily_polls]
            yield url, day, len(prices), prices[0], prices[-1], min(prices), max(
                prices
            ), previous_close
            previous_close = prices[-1]


def parse_cookies(t):
    for r in t.log():
        for position, cookie in enumerate(b.cookies(r), 1):
            yield r.response_id, position, *vars(cookie).values()


def _get_cookie_expiry(set_at, cookie):
    if cookie.max_age is not None:
        return set_at + timedelta(seconds=cookie.max_age)
    date_pattern = r"(?ai)[a-z]{3}, (\d\d [a-z]{3} \d{4} \d\d:\d\d:[0-5]\d) GMT"
    try:
        return datetime.strptime(
            re.fullmatch(date_pattern, cookie.expires)[1], "%d %b %Y %H:%M:%S"
        )
    except (TypeError, ValueError):
        return None


def cookie_jar(t):
    jar = {}
    for visitor, rows in _group_by_visitor(t.log()):
        for r, c in ((r, c) for r in rows for c in b.cookies(r) if c.name):
            jar[*visitor, c.name, c.path or "/"] = (
                c.value,
                r.fetched_at,
                _get_cookie_expiry(r.fetched_at, c),
            )
    as_of = datetime(2025, 3, 17)
    return [
        key + value
        for key, value in jar.items()
        if value[2] is None or value[2] > as_of
    ]


def attach_cookies(t):
    jar = dict(b.group(cookie_jar(t), lambda cookie: cookie[:2]))
    for r in t.requests(only_valid=True):
        origin = b.origin(r.full_url)
        relative_url = r.full_url[len(origin) :] or "/"
        matches = sorted(
            (-len(path), name, value)
            for _, _, name, path, value, _, expires in jar.get((r.caller, origin), ())
            if relative_url.startswith(path)
            and (expires is None or expires > r.queued_at)
        )
        yield r.request_id, len(matches), "; ".join(
            f"{n}={v}" for _, n, v in matches
        ) or None


def cookie_flag_audit(t):
    for origin, rows in _group_by_origin(t.log()):
        if cookies := [cookie for r in rows for cookie in b.cookies(r)]:
            yield (
                origin,
                len(cookies),
                len({c.name for c in cookies}),
                sum(not c.secure for c in cookies),
                sum(not c.httponly for c in cookies),
                sum(c.samesite is None for c in cookies),
                sum(
                    b.lower(c.samesite or "") == "none" and not c.secure
                    for c in cookies
                ),
                max(
                    (c.max_age for c in cookies if c.max_age is not None), default=None
                ),
            )


def origin_health_rollup(t):
    def compute_metrics(rows):
        latencies = [r.elapsed_ms for r in rows if r.elapsed_ms is not None]
        status_classes = Counter(
            None if r.status is None else r.status // 100 for r in rows
        )
        counts = (status_classes[key] for key in (None, 2, 3, 4, 5))
        mean_latency = sum(latencies) / len(latencies) if latencies else None
        return (
            len(rows),
            len({r.url for r in rows}),
            *counts,
            _wire_bytes(rows),
            mean_latency,
        )

    yield "total", None, None, *compute_metrics(t.log())
    for origin, rows in b.group(t.log(), lambda r: b.origin(r.url)):
        yield "origin", origin, None, *compute_metrics(rows)
        for day, daily_rows in b.group(rows, lambda r: r.fetched_at.date()):
            yield "day", origin, day, *compute_metrics(daily_rows)


def outage_windows(t):
    for origin, rows in _group_by_origin(t.log()):
        runs = [list(run) for _, run in groupby(rows, lambda r: b.is_failure(r.status))]
        for run, next_run in zip(runs, [*runs[1:], None]):
            if b.is_failure(run[0].status) and len(run) >= 3:
                period = run[0].fetched_at, run[-1].fetched_at
                counts = len(run), len({r.url for r in run})
                yield origin, run[
                    0
                ].response_id, *period, *counts, next_run and next_run[0].fetched_at


def retry_after_breaches(t):
    for visitor, rows in _group_by_visitor(t.log()):
        for r in rows:
            retry_after = (b.header(r, "Retry-After") or "").strip(b.WHITESPACE)
            if r.status in (429, 503) and re.fullmatch("[0-9]{1,9}", retry_after):
                retry_at = r.fetched_at + timedelta(seconds=int(retry_after))
                breaches = [
                    o.fetched_at for o in rows if r.fetched_at < o.fetched_at < retry_at
                ]
                yield r.response_id, *visitor, int(retry_after), len(breaches), min(
                    breaches, default=None
                )


def peak_concurrency(t):
    for origin, rows in _group_by_origin(r for r in t.log() if (r.elapsed_ms or 0) > 0):
        intervals = [(r.fetched_at, r.fetched_at + r.elapsed_ms * b.MS) for r in rows]
        in_flight = [
            sum(start <= r.fetched_at < end for start, end in intervals) for r in rows
        ]
        peak_at = rows[in_flight.index(max(in_flight))].fetched_at
        yield origin, len(rows), max(in_flight), peak_at, sum(
            count > 32 for count in in_flight
        )


def refresh_snapshot(t):
    snapshot = t.stored_copies()
    for url in filter(
        b.valid, {*snapshot, *(start.url for start in t.rows("start_urls"))}
    ):
        resp = t.send(url)
        old_md5 = b.md5(b.payload(snapshot[url].body)) if url in snapshot else None
        if resp.status == 200:
            action = (
                "inserted"
                if old_md5 is None
                else "unchanged" if old_md5 == resp.md5 else "updated"
            )
            yield url, 200, action, old_md5, resp.md5
        elif old_md5 is not None and resp.status in (404, 410):
            yield url, resp.status, "deleted", old_md5, None
        else:
            yield url, resp.status, (
                "skipped" if old_md5 is None else "kept"
            ), old_md5, old_md5


def due_for_refetch(t):
    as_of = max((r.fetched_at for r in t.log()), default=None)
    for url, r in t.stored_copies().items():
        directives = [
            b.lower(d.strip(b.WHITESPACE))
            for d in (b.header(r, "Cache-Control") or "").split(",")
        ]
        max_ages = [
            int(d[8:]) for d in directives if re.fullmatch("max-age=[0-9]{1,9}", d)
        ]
        ttl = (
            0
            if "no-store" in directives or "no-cache" in directives or not max_ages
            else max_ages[0]
        )
        stale_since = r.fetched_at + timedelta(seconds=ttl)
        if stale_since <= as_of:
            validators = b.header(r, "ETag"), b.header(r, "Last-Modified")
            yield url, r.response_id, ttl, stale_since, *validators


def content_versions(t):
    for url, rows in b.group(_get_downloads(t), lambda r: r.url):
        runs = [
            (md5, list(run))
            for md5, run in groupby(rows, lambda r: b.md5(b.payload(r.body)))
        ]
        for version, (md5, run) in enumerate(runs, 1):
            valid_to = runs[version][1][0].fetched_at if version < len(runs) else None
            yield url, version, md5, len(run), run[0].fetched_at, run[
                -1
            ].fetched_at, valid_to


def stream_latest_responses(t):
    snapshot = t.stored_copies()
    for url, rows in b.group(t.log(), lambda r: r.url):
        r, stored = rows[-1], snapshot.get(url)
        last_success = (
            (stored.fetched_at, b.md5(b.payload(stored.body)))
            if stored
            else (None, None)
        )
        yield url, r.response_id, r.fetched_at, r.status, *last_success, len(rows)


def stream_failure_alerts(t):
    slide = timedelta(minutes=15)
    for origin, rows in _group_by_origin(t.log()):
        windowed_rows = [
            (r.fetched_at - (r.fetched_at - datetime.min) % slide - offset * slide, r)
            for r in rows
            for offset in range(4)
        ]
        for start, window in b.group(windowed_rows, lambda pair: pair[0]):
            n_failed = sum(b.is_failure(r.status) for _, r in window)
            if n_failed >= 3 and 2 * n_failed >= len(window):
                yield origin, start, start + 4 * slide, len(
                    window
                ), n_failed, n_failed / len(window)


def stream_caller_sessions(t):
    for visitor, rows in _group_by_visitor(t.log()):
        sessions = [[rows[0]]]
        for previous, r in zip(rows, rows[1:]):
            if r.fetched_at - previous.fetched_at > timedelta(minutes=30):
                sessions.append([])
            sessions[-1].append(r)
        for session in sessions:
            counts = (
                len(session),
                sum(b.is_failure(r.status) for r in session),
                _wire_bytes(session),
            )
            yield *visitor, session[0].fetched_at, session[-1].fetched_at, *counts


def revalidate_pages(t):
    snapshot = t.stored_copies()
    as_of = max((r.fetched_at for r in t.log()), default=None)
    for url, response_id, _, _, etag, last_modified in due_for_refetch(t):
        resp = t.send(url)
        old_md5 = b.md5(b.payload(snapshot[url].body))
        name, validator = (
            ("Last-Modified", last_modified) if etag is None else ("ETag", etag)
        )
        is_conditional = validator is not None
        not_modified = (
            is_conditional and resp.status == 200 and b.header(resp, name) == validator
        )
        status = 304 if not_modified else resp.status
        size = None if status is None else 0 if status == 304 else t.wire_bytes(url)
        updates_by_status = {
            304: ("not_modified", old_md5, as_of),
            200: ("replaced", resp.md5, as_of),
        }
        updates_by_status |= dict.fromkeys((404, 410), ("deleted", None, None))
        update = updates_by_status.get(
            status, ("kept", old_md5, snapshot[url].fetched_at)
        )
        yield url, response_id, is_conditional, status, size, *update


def parse_json_exact(text):
    """Parse JSON with numbers as tagged decimals, since Python treats ``1`` and ``True`` as equal."""

    def parse_number(literal):
        return ("number", Decimal(literal))

    return json.loads(text, parse_int=parse_number, parse_float=parse_number)


def get_changed_fields(t):
    """Map (URL, field name) to (old, new) for each changed field; ``...`` marks a missing value."""
    changes = {}
    for url, r in t.stored_copies().items():
        resp = t.send(url)
        payloads = b.payload(r.body), resp.payload
        if resp.status == 200 and all(
            isinstance(b.parse_json(payload), dict) for payload in payloads
        ):
            old, new = (parse_json_exact(payload.decode()) for payload in payloads)
            for name in old | new:
                if old.get(name, ...) != new.get(name, ...):
                    changes[url, b.field(name, str)] = old.get(name, ...), new.get(
                        name, ...
                    )
    return changes


def notify_field_changes(t):
    status = t.send("https://hooks.tavrilo.example/v1/bulk", "POST").status
    for key, (old, new) in get_changed_fields(t).items():
        yield *key, (
            "added" if old is ... else "removed" if new is ... else "changed"
        ), status


def fetch_in_sessions(t):
    def get_session_key(r):
        return (
            r.caller,
            b.origin(r.full_url),
            r.request_id if r.caller is None else None,
        )

    for (caller, origin, _), rows in b.group(
        t.requests(only_valid=True), get_session_key
    ):
        jar = {}
        for position, r in enumerate(
            sorted(rows, key=lambda r: (r.queued_at, r.request_id)), 1
        ):
            relative_url = r.full_url[len(origin) :] or "/"
            matches = sorted(
                (-len(path), name, value)
                for (name, path), (value, expires) in jar.items()
                if relative_url.startswith(path)
                and (expires is None or expires > r.queued_at)
            )
            resp, cookie_header = (
                t.send(r.full_url),
                "; ".join(f"{n}={v}" for _, n, v in matches) or None,
            )
            yield r.request_id, caller, origin, position, len(
                matches
            ), cookie_header, resp.status
            for c in (c for c in b.cookies(resp) if c.name):
                jar[c.name, c.path or "/"] = c.value, _get_cookie_expiry(r.queued_at, c)


def stream_retain_responses(t, days=7):
    latest_date = t.log()[-1].fetched_at.date()
    snapshot = t.stored_copies()
    is_recent = {
        r.response_id: (latest_date - r.fetched_at.date()).days < days for r in t.log()
    }
    retained = [
        r for r in t.log() if is_recent[r.response_id] or snapshot.get(r.url) is r
    ]
    for payload, rows in b.group(retained, lambda r: b.payload(r.body)):
        for r in rows:
            reason = "recent" if is_recent[r.response_id] else "stored_copy"
            payload_stats = len(payload), b.md5(payload), len(rows)
            yield r.response_id, r.url, r.fetched_at, r.status, reason, *payload_stats
