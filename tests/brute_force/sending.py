"""Reference implementations of the jobs that build, send and deliver requests."""

import math
import re
from datetime import datetime, timedelta

from tests.brute_force import basics as b


def _summarize_response(resp):
    if not resp.answered:
        return (None,) * 7
    counts = b.count_headers(resp), len(b.cookies(resp))
    metadata = resp.status, b.content_type(resp), b.get_content_length(resp)
    return (*metadata, *counts, resp.size, resp.md5)


def _send_with_retries(t, url, verb):
    for attempt in range(1, 2 if verb in ("POST", "PATCH") else 5):
        resp = t.send(url, verb, attempt)
        if resp.outcome != "failed":
            break
    return resp, attempt if b.valid(url) else 0


def identity(verb, url, headers):
    return verb, url, frozenset(b.to_pairs(headers))


def _get_request_body(r):
    return b"" if r.verb == "DELETE" else r.body or b""


def _get_request_content_type(r):
    header_values = [
        value
        for name, value in b.to_pairs(r.headers)
        if b.lower(name) == "content-type"
    ]
    return r.content_type or (header_values + ["application/octet-stream"])[0]


def parts(upload):
    files = [f for f in upload.files or () if f and f["name"] and f["content"]]
    return [
        (
            "file",
            f["name"],
            f["filename"] or None,
            f["content_type"] or None,
            f["content"],
        )
        for f in files
    ] + [
        ("field", name, None, None, value.encode())
        for name, value in b.to_pairs(upload.fields)
    ]


def _iter_calls(t):
    yield from (("requests", r.request_id, r.verb, r.full_url) for r in t.requests())
    yield from (("form_posts", f.post_id, "FORM", f.url) for f in t.rows("form_posts"))
    yield from (("uploads", u.upload_id, "MULTIPART", u.url) for u in t.rows("uploads"))


def fetch_requests(t):
    for r in t.requests():
        resp = t.send(r.full_url, r.verb, follow=True)
        yield r.request_id, r.caller, r.verb, r.full_url, resp.outcome, *_summarize_response(
            resp
        )


def get_text(t):
    for r in t.requests(["GET"]):
        resp = t.send(r.full_url, follow=True)
        text = b.text(resp.payload)
        n_chars = None if text is None else len(text)
        yield r.request_id, resp.status, b.content_type(resp), text, n_chars


def head_probe(t):
    for url, rows in b.group(t.requests(b.READ_METHODS, True), lambda r: r.full_url):
        resp = t.send(url, "HEAD")
        metadata = b.content_type(resp), b.get_content_length(resp)
        header_values = (
            b.header(resp, name) for name in ("ETag", "Last-Modified", "Location")
        )
        yield url, len(
            rows
        ), resp.outcome, resp.status, *metadata, *header_values, resp.size


def get_json_records(t):
    for r in t.requests(["GET"]):
        resp = t.send(r.full_url, follow=True)
        doc = b.parse_json(resp.payload)
        if resp.status == 200 and b.field(doc, str, "sku") is not None:
            tags = b.field(doc, list, "tags")
            yield (
                r.request_id,
                doc["sku"],
                b.field(doc, str, "name"),
                b.field(doc, float, "price"),
                b.field(doc, int, "stock"),
                b.field(doc, bool, "active"),
                b.field(doc, str, "seller", "zone"),
                None if tags is None else len(tags),
            )


def fetch_with_retries(t):
    for r in t.requests():
        resp, attempts = _send_with_retries(t, r.full_url, r.verb)
        reply = t.by_key("replies").get(r.full_url.split("#")[0]) if attempts else None
        timed_out = reply is not None and (reply.delay_ms or 0) > 30_000
        yield r.request_id, r.verb, attempts, resp.outcome, resp.status, timed_out


def fetch_fail_fast(t):
    for batch_id, rows in b.group(t.requests(), lambda r: r.batch_id):
        responses = {r.request_id: t.send(r.full_url, r.verb) for r in rows}
        failures = sorted(
            (key, resp.outcome) for key, resp in responses.items() if not resp.answered
        )
        if failures:
            yield batch_id, len(rows), False, *failures[0], 0, 0
        else:
            n_errors = sum(resp.status >= 400 for resp in responses.values())
            yield batch_id, len(rows), True, None, None, len(rows), n_errors


def fetch_incremental(t):
    for r in t.requests(b.READ_METHODS):
        run = 1 if r.queued_at < datetime(2025, 3, 17, 3) else 2
        attempts = int(b.valid(r.url))
        resp = t.send(r.full_url, r.verb)
        if run == 1 and resp.outcome == "failed":
            run = 2
            attempts = 2
            resp = t.send(r.full_url, r.verb, 2)
        yield r.request_id, run, attempts, resp.outcome, resp.status, resp.md5


def fetch_distinct(t):
    reads = t.requests(b.READ_METHODS, True)
    for _, rows in b.group(reads, lambda r: identity(r.verb, r.full_url, r.headers)):
        canonical_id = min(r.request_id for r in rows)
        for r in rows:
            resp = t.send(r.full_url, r.verb)
            yield r.request_id, canonical_id, len(
                rows
            ), resp.outcome, resp.status, resp.md5


def fetch_cached(t):
    cache = dict(
        b.group(
            t.rows("response_cache"), lambda e: identity(e.method, e.url, e.headers)
        )
    )
    for r in t.requests(b.READ_METHODS, True):
        matches = cache.get(identity(r.verb, r.full_url, r.headers), ())
        fresh = [
            e for e in matches if 0 <= (r.queued_at - e.fetched_at) // b.MS <= 1000
        ]
        if fresh:
            e = max(fresh, key=lambda e: (e.fetched_at, e.entry_id))
            yield r.request_id, True, e.entry_id, "answered", e.status, b.md5(
                b.payload(e.body)
            )
        else:
            resp = t.send(r.full_url, r.verb)
            yield r.request_id, False, None, resp.outcome, resp.status, resp.md5


def compact_cache(t):
    entries = t.rows("response_cache")
    as_of = max((e.fetched_at for e in entries), default=None)
    for _, rows in b.group(entries, lambda e: identity(e.method, e.url, e.headers)):
        e = max(rows, key=lambda e: (e.fetched_at, e.entry_id))
        if (age_ms := (as_of - e.fetched_at) // b.MS) <= 1000:
            yield e.entry_id, e.method, e.url, e.fetched_at, e.status, age_ms, len(
                rows
            ) - 1


def pages_per_origin(t):
    for origin, urls in b.group(
        {r.full_url for r in t.requests(["GET"], True)}, b.origin
    ):
        responses = [t.send(url, follow=True) for url in urls]
        pages = [resp for resp in responses if resp.status == 200]
        counts = (
            len(urls),
            sum(resp.outcome == "failed" for resp in responses),
            len(pages),
        )
        yield origin, *counts, sum(p.size for p in pages), min(
            (p.md5 for p in pages), default=None
        )


def enrich_customers(t):
    for c in t.rows("customer"):
        params = b.to_pairs({"segment": c.c_mktsegment})
        url = b.full_url("https://rates.nirvemo.example/v1/discount", params)
        resp = t.send(url, follow=True)
        doc = b.parse_json(resp.payload) if resp.status == 200 else None
        yield c.c_custkey, url, resp.status, b.field(doc, int, "percent"), b.field(
            doc, str, "tier"
        )


def deliver_writes(t):
    for r in t.requests(b.WRITE_METHODS):
        resp = t.send(r.full_url)
        body = _get_request_body(r)
        metadata = (
            None if r.verb == "DELETE" else _get_request_content_type(r),
            len(body),
            b.md5(body),
        )
        yield r.request_id, r.verb, r.full_url, *metadata, resp.outcome, resp.status, b.is_success(
            resp.status
        )


def resume_delivery(t):
    log = dict(b.group(t.raw("send_log"), lambda row: row.request_id))
    for r in t.requests(b.WRITE_METHODS):
        history = log.get(r.request_id, ())
        last_attempt = max([0] + [row.attempt for row in history])
        if any(b.is_success(row.status) for row in history):
            yield r.request_id, last_attempt, "done", None, None
        elif any(
            400 <= (row.status or 0) <= 499 and row.status != 429 for row in history
        ):
            yield r.request_id, last_attempt, "rejected", None, None
        elif last_attempt >= 4:
            yield r.request_id, last_attempt, "exhausted", None, None
        else:
            resp = t.send(r.full_url, attempt=last_attempt + 1)
            yield r.request_id, last_attempt, "open", resp.outcome, resp.status


def order_as_json(order):
    price, day = order.o_totalprice, order.o_orderdate
    finite_price = price if price is not None and math.isfinite(price) else None
    return vars(order) | {
        "o_totalprice": finite_price,
        "o_orderdate": day and str(day.date()),
    }


def post_rows_as_json(t):
    resp = t.send("https://hooks.tavrilo.example/v1/orders")
    ticket = b.field(b.parse_json(resp.payload), str, "ticket")
    for order in t.rows("orders"):
        yield order.o_orderkey, resp.outcome, resp.status, ticket


def post_rows_in_batches(t):
    resp = t.send("https://hooks.tavrilo.example/v1/bulk")
    documents = sorted(t.rows("documents"), key=lambda d: d.doc_id)
    for start in range(0, len(documents), 100):
        batch = documents[start : start + 100]
        size = sum(len((d.text or "").encode()) for d in batch)
        id_range = batch[0].doc_id, batch[-1].doc_id
        yield start // 100 + 1, len(batch), *id_range, size, resp.outcome, resp.status


def put_latest_state(t):
    for url, rows in b.group(t.requests(["PUT"], True), lambda r: r.full_url):
        r, status = (
            max(rows, key=lambda r: (r.queued_at, r.request_id)),
            t.send(url).status,
        )
        result = "replaced" if b.is_success(status) else "refused"
        result = {None: "failed", 201: "created"}.get(status, result)
        yield url, r.request_id, len(rows) - 1, b.md5(
            _get_request_body(r)
        ), status, result


def bulk_delete(t):
    for url, rows in b.group(t.requests(["DELETE"], True), lambda r: r.full_url):
        resp, attempts = _send_with_retries(t, url, "DELETE")
        result = "deleted" if b.is_success(resp.status) else "refused"
        result = {None: "failed", 404: "absent", 410: "absent"}.get(resp.status, result)
        yield url, min(r.request_id for r in rows), len(
            rows
        ), attempts, resp.status, result


def submit_forms(t):
    for f in t.rows("form_posts"):
        resp = t.send(f.url)
        body = b.full_url("", b.to_pairs(f.params))[1:]
        request_fields = (
            body,
            "application/x-www-form-urlencoded",
            len(b.to_pairs(f.headers)),
        )
        yield f.post_id, *request_fields, resp.outcome, resp.status, b.header(
            resp, "Location"
        )


def upload_files(t):
    for u in t.rows("uploads"):
        resp = t.send(u.url)
        kinds = [part[0] for part in parts(u)]
        size = sum(len(part[4]) for part in parts(u))
        yield u.upload_id, kinds.count("file"), kinds.count(
            "field"
        ), size, resp.outcome, resp.status


def create_then_read(t):
    for r in t.requests(["POST"]):
        post_resp = t.send(r.full_url)
        url = b.get_redirect_target(r.full_url, post_resp, (201, 202, 303))
        resp = t.send(url)
        outcome = None if url is None else resp.outcome
        yield r.request_id, post_resp.status, url, outcome, resp.status, b.content_type(
            resp
        ), resp.md5


def sql_scalar_calls(t):
    for source, key, kind, url in _iter_calls(t):
        resp = t.send(url, kind, follow=True)
        metadata = b.get_content_length(resp), b.header(resp, "Date")
        n_cookies = len(b.cookies(resp)) if resp.answered else None
        yield source, key, kind, resp.status, *metadata, n_cookies, resp.md5


def column_calls(t):
    for _, key, kind, url in _iter_calls(t):
        yield kind, key, *_summarize_response(t.send(url, kind, follow=True))


def sql_table_calls(t):
    responses = [(kind, t.send(url, kind)) for _, _, kind, url in _iter_calls(t)]
    for key, rows in b.group(responses, lambda pair: (pair[0], pair[1].status)):
        if key[1] is not None:
            yield (
                *key,
                len(rows),
                sum(b.content_type(resp) is not None for _, resp in rows),
                sum(b.get_content_length(resp) is not None for _, resp in rows),
                sum(b.header(resp, "Location") is not None for _, resp in rows),
                sum(len(b.cookies(resp)) for _, resp in rows),
                sum(resp.size for _, resp in rows),
            )


def urls_with_params(t):
    return [(r.request_id, r.full_url, len(b.to_pairs(r.params))) for r in t.requests()]


def split_urls(t):
    for r in t.requests():
        origin = b.origin(r.url)
        yield r.request_id, b.valid(r.url), origin, origin and (
            r.url[len(origin) :] or "/"
        )


def outgoing_headers(t):
    def build_headers(headers, content_type):
        pairs = b.to_pairs(headers)
        if not any(b.lower(name) == "user-agent" for name, _ in pairs):
            pairs.append(("User-Agent", "bulk-fetch/1"))
        if content_type is None:
            return pairs
        other_headers = [line for line in pairs if b.lower(line[0]) != "content-type"]
        return [*other_headers, ("Content-Type", content_type)]

    for r in t.requests():
        body_type = (
            _get_request_content_type(r) if r.verb in ("POST", "PUT", "PATCH") else None
        )
        yield from (
            ("requests", r.request_id, *line)
            for line in build_headers(r.headers, body_type)
        )
    for f in t.rows("form_posts"):
        form_headers = build_headers(f.headers, "application/x-www-form-urlencoded")
        yield from (("form_posts", f.post_id, *line) for line in form_headers)


def multipart_parts(t):
    for u in t.rows("uploads"):
        for position, (*metadata, content) in enumerate(parts(u), 1):
            yield u.upload_id, position, *metadata, len(content), b.md5(content)


def resolve_proxy_route(t, url):
    rules = sorted(
        t.rows("proxy_rules"), key=lambda rule: (-len(rule.url_prefix), rule.rule_name)
    )
    rule = next((rule for rule in rules if url.startswith(rule.url_prefix)), None)
    proxy = (rule and rule.proxy) or "egress.relay.test:8888"
    host, colon, raw_port = proxy.removeprefix("http://").partition(":")
    port = (
        80
        if not colon
        else int(raw_port) if re.fullmatch("[0-9]{1,5}", raw_port) else None
    )
    return rule and rule.rule_name, host, port, (rule and rule.credential_name) or None


def proxy_routes(t):
    return [
        (r.request_id, *resolve_proxy_route(t, r.full_url))
        for r in t.requests(only_valid=True)
    ]


def dispatch_waves(t):
    for origin, rows in b.group(
        t.requests(only_valid=True), lambda r: b.origin(r.full_url)
    ):
        for index, r in enumerate(
            sorted(rows, key=lambda r: (r.queued_at, r.request_id))
        ):
            yield r.request_id, origin, index // 32 + 1, index % 32 + 1


def validate_requests(t):
    for r in t.requests():
        if not r.url:
            yield r.request_id, "missing_url", True
        elif "://" not in r.url:
            yield r.request_id, "no_scheme", True
        elif b.lower(r.url.split("://")[0]) not in ("http", "https"):
            yield r.request_id, "unsupported_scheme", True
        if any(
            char in name + value
            for name, value in b.to_pairs(r.headers)
            for char in "\r\n"
        ):
            yield r.request_id, "header_break", True
        if r.method is not None and b.upper(r.method) != r.verb:
            yield r.request_id, "unknown_method", False
        if r.verb in ("GET", "HEAD", "DELETE") and r.body:
            yield r.request_id, "ignored_body", False


def masked_request_log(t):
    sensitive_headers = ("authorization", "proxy-authorization", "cookie", "x-api-key")
    for r in t.requests():
        url = r.full_url and re.sub(
            "(?ai)([?&](api_key|token)=)[^&#]*", r"\1***", r.full_url
        )
        lines = sorted(b.to_pairs(r.headers))
        masked_headers = "\n".join(
            f"{n}: {'***' if b.lower(n) in sensitive_headers else v}" for n, v in lines
        )
        n_masked = sum(b.lower(name) in sensitive_headers for name, _ in lines)
        yield r.request_id, r.verb, url, masked_headers, n_masked, len(r.body or b"")


def stream_fetch(t):
    for r in t.requests(b.READ_METHODS):
        resp = t.send(r.full_url, r.verb)
        summary = resp.outcome, resp.status, b.content_type(resp), resp.size, resp.md5
        yield r.request_id, r.queued_at, r.verb, *summary


def stream_deliver(t):
    for r in t.requests(b.WRITE_METHODS):
        resp = t.send(r.full_url)
        yield r.request_id, r.verb, b.md5(
            _get_request_body(r)
        ), resp.outcome, resp.status, b.is_success(resp.status)


def stream_adaptive_throttle(t):
    for r in t.requests(b.READ_METHODS):
        resp = t.send(r.full_url, r.verb)
        yield r.request_id, b.origin(r.full_url), resp.outcome, resp.status


def stream_suppress_repeats(t):
    return [
        (r.request_id, r.verb, r.full_url, r.queued_at)
        for r in t.requests(b.READ_METHODS, True)
    ]


def stream_confirm_writes(t):
    log = dict(b.group(t.raw("send_log"), lambda row: row.request_id))
    for r in t.requests(b.WRITE_METHODS):
        deadline = r.queued_at + timedelta(seconds=30)
        confirmations = [
            (row.sent_at, row.attempt)
            for row in log.get(r.request_id, ())
            if b.is_success(row.status) and r.queued_at <= row.sent_at <= deadline
        ]
        yield r.request_id, r.queued_at, bool(confirmations), *min(
            confirmations, default=(None, None)
        )


def deliver_in_order(t):
    writes = sorted(
        t.requests(b.WRITE_METHODS, True), key=lambda r: (r.queued_at, r.request_id)
    )
    for resource, rows in b.group(writes, lambda r: re.split("[?#]", r.full_url)[0]):
        blocked_by = None
        for position, r in enumerate(rows, 1):
            request_fields = r.request_id, r.verb, resource, position
            if blocked_by is not None:
                yield *request_fields, "held", 0, None, blocked_by
                continue
            resp, attempts = _send_with_retries(t, r.full_url, r.verb)
            state = "delivered" if b.is_success(resp.status) else "refused"
            if b.is_failure(resp.status):
                state, blocked_by = "stuck", r.request_id
            yield *request_fields, state, attempts, resp.status, None


def meter_proxy_traffic(t):
    routes = {row[0]: row[2:] for row in proxy_routes(t)}
    for route, rows in b.group(
        t.requests(only_valid=True), lambda r: routes[r.request_id]
    ):
        seen = set()
        n_answered = 0
        bytes_sent = 0
        bytes_received = 0
        bytes_saved = 0
        for r in rows if route[1] is not None else ():
            answered = t.send(r.full_url, r.verb).answered
            size = t.wire_bytes(r.full_url) if answered and r.verb != "HEAD" else 0
            dedup_key = (
                identity(r.verb, r.full_url, r.headers)
                if r.verb in b.READ_METHODS
                else r.request_id
            )
            n_answered += answered
            if dedup_key in seen:
                bytes_saved += size
            else:
                bytes_received += size
                bytes_sent += (
                    len(_get_request_body(r)) if r.verb in b.WRITE_METHODS else 0
                )
            seen.add(dedup_key)
        yield *route, len(rows), n_answered, len(
            seen
        ), bytes_sent, bytes_received, bytes_saved


def sql_store_responses(t):
    ports = {row[0]: row[3] for row in proxy_routes(t)}
    for r in t.requests(b.READ_METHODS, True):
        resp = t.send(r.full_url, r.verb, follow=True)
        if not resp.answered or ports[r.request_id] is None:
            continue
        headers = {
            b.normalize_header_name(name): value
            for name, value in b.to_pairs(resp.raw_headers)
        }
        headers.pop("Set-Cookie", None)
        lines = "\n".join(f"{name}: {value}" for name, value in sorted(headers.items()))
        cookies = "; ".join(
            f"{cookie.name}={cookie.value}" for cookie in b.cookies(resp)
        )
        exposed = headers.get("Access-Control-Expose-Headers")
        exposed = exposed and exposed.split(",")[0].strip(b.WHITESPACE)
        value = (
            None if exposed is None else headers.get(b.normalize_header_name(exposed))
        )
        metadata = (
            resp.status,
            b.content_type(resp),
            b.get_content_length(resp),
            resp.md5,
        )
        yield r.request_id, *metadata, lines, cookies, exposed, value


fetch_from_bucketed_cache = fetch_cached
