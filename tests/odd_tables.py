"""Generate small input tables of edge-case rows.

All data is synthetic, including the tokens, cookies and corrupt bodies.
"""

import gzip
import hashlib
import json
import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import zstandard
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fetchframe.schemas import INPUT_SCHEMAS

TABLE_SCHEMAS = INPUT_SCHEMAS | {
    "customer": (
        "c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, c_mktsegment string"
    ),
    "orders": (
        "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double, "
        "o_orderdate timestamp_ntz, o_orderpriority string"
    ),
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
}

HOT_ORIGIN = "https://hot.example"
ORIGINS = [
    HOT_ORIGIN,
    HOT_ORIGIN,
    HOT_ORIGIN,
    "http://b.example:8080",
    "HTTPS://C.example",
    "https://ü.example",
]
INVALID_URLS = [
    None,
    "",
    "hot.example/p1",
    "/p1",
    "://",
    "ftp://f/x",
    f"x#{HOT_ORIGIN}/p1",
    " http://s",
]
EDGE_CASE_URLS = [
    HOT_ORIGIN,
    HOT_ORIGIN + "?q=1",
    HOT_ORIGIN + "#top",
    HOT_ORIGIN + "/p1#a?b",
    HOT_ORIGIN + "/p2?TOKEN=abc&api_key=#f",
]
METHODS = ["GET"] * 6 + [
    "HEAD",
    "head",
    "POST",
    "Post",
    "PUT",
    "put",
    "PATCH",
    "DELETE",
    "delete",
]
METHODS += [None, "", "FETCH", "poſt", "GET\n"]
TEXTS = ["", " ", "a b*~/+é", "100%", "x&y=z#", "🛰\n", '"q"\\', "\u0130\u212a", "~%7E+"]

LOCATIONS = [
    "/p1",
    "p2",
    "../../p3",
    "./a/../p4/.",
    "//b.example:8080/p1",
    "?x=1",
    "#f",
    "",
    " ",
]
LOCATIONS += [HOT_ORIGIN + "/login"] * 2 + [
    "mailto:a@b",
    "x:../y/..",
    "http:p1",
    "/a/..#z",
    "/a\nb",
]
COOKIES = [
    "sid=abc; Path=/; Secure; HttpOnly; SameSite=Lax",
    "sid=new; path=/p; SAMESITE=nOnE",
    "t=a=b==; Max-Age=12abc",
    "t=1; max-age=99999999; Max-Age=x; Max-Age=99999999999",
    "t=gone; Max-Age=-1",
    "t=2; Max-Age=+0000000000002147483647; Path=/p1",
    "a=1; Path=/x; Path=",
    "a=2; Path=/x; path ; Domain=.Example.com",
    'q="v"; Secure=false; \thttponly\t',
    "e=1; Expires=Mon, 17 Mar 2025 03:00:00 GMT",
    "e=2; expires=wed, 14 JAN 2026 12:00:00 gmt; Path=/p2",
    "e=3; Expires=Sun, 30 Feb 2025 00:00:00 GMT; Path=/é",
    "e=4; Expires=Tue, 04 Mar 2025 09:30:00 GMT",
    "f=5; Expires=Tue, 04 Mar 2025 24:00:60 GMT",
    "g=6; Expires=Tue, 04-Mar-2025 09:30:00 GMT",
    "; k = v ;;\x0b",
    "secure",
    "path=/no; max-age",
    "=only",
    "",
    "n=a\nb; ſecure; Path=/\n",
]
HEADER_VALUES = {
    "Content-Type": [
        "text/html",
        "Text/HTML ;charset=x",
        "application/json",
        "",
        " ;x",
        "é/ü",
    ],
    "Content-Length": [
        "5",
        " +7",
        "12abc",
        "abc",
        "-5",
        "",
        "99999999999999999999",
        "٣",
        "-0",
    ],
    "Content-Encoding": ["gzip", " ZSTD ", "br", ""],
    "Set-Cookie": COOKIES,
    "Location": LOCATIONS,
    "ETag": ['"a"', ""],
    "Last-Modified": ["Sun, 16 Mar 2025 22:00:00 GMT"],
    "Date": ["Mon, 17 Mar 2025 00:00:00 GMT", ""],
    "Retry-After": [
        "0",
        "1",
        " 1800 ",
        "86400",
        "999999999",
        "1234567890",
        "soon",
        "-1",
    ],
    "Cache-Control": [
        "max-age=60",
        "MAX-AGE=999999999 , x",
        "max-age=5,No-Store",
        "s-maxage=9",
    ],
    "Access-Control-Expose-Headers": [" etag , Date", "", "Set-Cookie", "x-\u212a"],
    "X-Frame-Options": ["DENY", " \t"],
    "x-edge_POP-id": ["1"],
    "x-\u212a": ["kelvin"],
    "X-K": ["plain"],
    "-é--x ": ["odd"],
    "": ["nameless"],
}
JSON_TEXTS = [
    '{"sku":"a","name":" \\u00e9\\n","price":1.5,"stock":3,"active":true,"tags":["x",1]}',
    '{"sku":"b","price":"12.50","stock":2.0,"active":1,"tags":"x","seller":{"zone":7,"name":"n"}}',
    ' {\n"sku" : "" , "price" : 1e2, "stock": 9223372036854775808, "tags": [] } \n',
    '{"sku":"c","price":-0,"stock":-9223372036854775808,"seller":[{"zone":"z"}],"tags":[null]}',
    '{"SKU":"d","a.b":null,"":{},"price":123456789012345678901234567890,"error":{"code":1e1}}',
    '{"price":0.1234567890123456789,"error":{"code":404},"seller":{"zone":"north"},"sku":"e"}',
    '{"sku":"f","x":1,"x":1}',
    "{}",
    '[{"sku":"g"}]',
    "null",
    '"text"',
    '{"sku":"h"} trailing',
    '{"sku":"h"},{"sku":"h"}',
    '{"sku":"h"}]',
    "{'sku':'i'}",
    '{"sku":"j","price":NaN}',
    '{"sku":"k",}',
    '\ufeff{"sku":"l"}',
    '{"sku":"m',
    " ",
]
CSV = (
    "day,station,reading\r\n2025-03-01,a,1.5\r\n\r\n2025-03-01,a,1.5\n2025-02-30,b,1\n"
    "2025-3-1,c,1\n2025-03-02,,\n2025-03-02, d ,-007\r\r\n2025-03-02,e,1e3\n2025-03-02,f,1,2\n"
    "0000-01-01,g,1\n1000-01-01,h,-0.25\n2025-03-02,i,.5\n2025-03-02,j,٣\n2024-02-29,é,2"
)


def zstd(data: bytes, sized: bool = True) -> bytes:
    return zstandard.ZstdCompressor(
        write_content_size=sized, write_checksum=True
    ).compress(data)


def write_table(
    output_dir, table_name: str, rows: list[tuple], file_name: str | None = None
) -> None:
    """Write an input table to Parquet. Row values must follow the schema's column order."""
    schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table_name]))
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    pq.write_table(table, f"{output_dir}/{file_name or table_name}.parquet")


def write_edge_case_tables(output_dir, seed: int = 7) -> None:
    """Write all input tables. The seed determines how edge-case values are combined."""
    generator = _TableGenerator(seed)
    for table_name in TABLE_SCHEMAS:
        write_table(output_dir, table_name, getattr(generator, table_name)())


class _TableGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.pages = sorted({f"{origin}/p{n}" for origin in ORIGINS for n in range(15)})
        self.recorded = self._recorded()
        self.files, self.spans = self._files()

    def some(self, choices, max_count):
        return [self.pick(choices) for _ in range(self.random.randint(0, max_count))]

    def redelivered(self, rows):
        rows = rows + self.random.choices(rows, k=len(rows) // 5) + rows[:1] * 20
        self.random.shuffle(rows)
        return rows

    def url(self):
        pools = (
            [[HOT_ORIGIN + "/p1"]] * 3
            + [self.pages, list(self.recorded)] * 2
            + [INVALID_URLS, EDGE_CASE_URLS]
        )
        return self.pick(self.pick(pools))

    def time(self, start, offsets):
        return start + sum((self.pick(offsets) for _ in range(3)), timedelta())

    def queue_time(self):
        micros = (
            0,
            0,
            1,
            400_000,
            1_000_000,
            1_000_999,
            1_001_000,
            30_000_000,
            3_600_000_000,
        )
        return self.time(
            datetime(2025, 3, 17, 2), [timedelta(microseconds=n) for n in micros]
        )

    def packed(self, data):
        gzipped = gzip.compress(data, mtime=0)
        valid_bodies = [data, data, gzipped, zstd(data), zstd(data, sized=False)]
        edge_case_bodies = [
            gzip.compress(data[:3], mtime=0) + gzip.compress(data[3:], mtime=0),
            zstd(data[:3], sized=False) + zstd(data[3:]),
            zstd(data[:3]) + zstd(data[3:]),
            zstd(data * 500, sized=False),
            zstd(gzipped),
            gzipped[:-3],
            gzipped + b"\0",
            gzipped[:-8] + bytes(8),
            zstd(data)[:-2],
            zstd(data) + b"x",
            gzip.compress(b"", mtime=0),
            data + b"\xff",
            b"",
            None,
        ]
        return self.pick(self.pick([valid_bodies] * 4 + [edge_case_bodies]))

    def lines(self, *required_headers):
        names = self.some(
            [*HEADER_VALUES, "Set-Cookie", "Set-Cookie", "Retry-After"], 8
        )
        apply_case = self.pick(
            [str, str, lambda name: name.encode().swapcase().decode()]
        )
        headers = [
            (apply_case(name), self.pick(HEADER_VALUES[name])) for name in names
        ] + list(required_headers)
        incomplete_headers = [
            None,
            (None, "x"),
            ("Content-Type", None),
            ("Set-Cookie", None),
        ]
        return headers + self.some(incomplete_headers, 2)

    def html(self):
        hrefs = self.some(LOCATIONS + self.pages * 2, 6) + self.some(
            [HOT_ORIGIN + "/hop3"], 1
        )
        return (
            "".join(f'<a href="{href}">é</a><A HREF="/no">' for href in hrefs)
            + '<a href="/'
        )

    def answer(self):
        """Return a random response as a (status, headers, raw body) tuple."""
        kind = self.pick(
            ["html"] * 4 + ["json"] * 4 + ["moved"] * 2 + ["other"] * 3 + ["bare"]
        )
        if kind == "html":
            return (
                200,
                self.lines(("content-type", "text/html")),
                self.packed(self.html().encode()),
            )
        if kind == "json":
            headers = self.lines(("Content-Type", "Application/JSON; x"))
            return (
                self.pick([200] * 5 + [206]),
                headers,
                self.packed(self.pick(JSON_TEXTS).encode()),
            )
        if kind == "moved":
            status = self.pick([201, 202, 301, 301, 302, 303, 307, 308])
            return status, self.lines(("location", self.pick(LOCATIONS))), b""
        if kind == "bare":
            return self.pick([200, None]), None, None
        return (
            self.pick([204, 304, 404, 410, 429, 429, 500, 503, 503]),
            self.lines(),
            b"hello",
        )

    def _recorded(self):
        responses = {}
        for url in [
            *self.pages,
            HOT_ORIGIN,
            HOT_ORIGIN + "?q=1",
            HOT_ORIGIN + "/login",
            "mailto:a@b",
        ]:
            delay = self.pick([5] * 9 + [None, 30_000, 30_001])
            responses[url] = (
                *self.answer(),
                delay,
                self.pick([0] * 12 + [None, -1, 1, 2, 3, 4]),
            )

        def add_response(url, status, headers, body, failed_attempts=0):
            responses[url] = (status, headers, body, 1, failed_attempts)

        add_response(
            HOT_ORIGIN + "/p1",
            200,
            [("Content-Type", "text/html")],
            zstd(self.html().encode()),
        )
        add_response(HOT_ORIGIN + "/hop0", 200, [], JSON_TEXTS[0].encode())
        for n in range(1, 23):
            add_response(
                f"{HOT_ORIGIN}/hop{n}", 302, [("Location", f"hop{n - 1}")], b""
            )
        for n in range(3):
            add_response(
                f"{HOT_ORIGIN}/ring{n}",
                301,
                [("Location", f"/ring{(n + 1) % 3}#x")],
                b"",
            )
            add_response(
                f"{HOT_ORIGIN}/flaky{n}",
                307,
                [("Location", f"/flaky{n + 1}")],
                b"",
                failed_attempts=n,
            )
        for name, n_pages, last_link in (
            ("long", 70, None),
            ("far", 40, "?page=2"),
            ("edge", 32, "?page=31"),
            ("self", 1, "#again"),
            ("dead", 3, "/nowhere"),
            ("odd", 2, 7),
            ("torn", 1, "/\ud83d"),
            ("joins", 2, "long?page=60"),
        ):
            for n in range(n_pages):
                next_link = f"?page={n + 1}" if n + 1 < n_pages else last_link
                page = {"items": self.items(), "next": next_link}
                body = self.pick([bytes, zstd])(json.dumps(page).encode())
                add_response(f"{HOT_ORIGIN}/feed/{name}?page={n}", 200, [], body)
        add_response(HOT_ORIGIN + "/a.csv", 200, [], gzip.compress(CSV.encode()))
        add_response(HOT_ORIGIN + "/b.csv", 308, [("Location", "a.csv")], b"")
        add_response(HOT_ORIGIN + "/c.csv", 200, [], CSV.encode() + b"\xff")
        add_response(
            "https://hooks.tavrilo.example/v1/orders",
            202,
            [],
            zstd(b'{"ticket":"t-1"}'),
        )
        add_response("https://hooks.tavrilo.example/v1/bulk", 200, [], b"{}")
        rates_url = "https://rates.nirvemo.example/v1/discount"
        add_response(rates_url, 302, [("Location", "?segment=")], b"")
        add_response(rates_url + "?segment=", 200, [], b'{"percent":5,"tier":"base"}')
        add_response(
            rates_url + "?segment=100%25", 200, [], b'{"percent":5.0,"tier":null}'
        )
        add_response(
            rates_url + "?segment=%20", 404, [], b'{"percent":1,"tier":"none"}'
        )
        return responses

    def items(self):
        def make_item():
            return {
                "sku": self.pick(["a", "a", "b", "c", "d", "A", "", 1]),
                "rev": self.pick([1, 2, 3, 3, 2.0, "3", None]),
                "name": self.pick(["n", "é", None, 5]),
                "price": self.pick([1, 2.5, "3", None]),
                "deleted": self.pick([False, False, None, True, "true"]),
            }

        return [
            self.pick([make_item(), make_item(), make_item(), None, "x", [make_item()]])
            for _ in self.some([0], 4)
        ]

    def _files(self):
        warc_header = b"WARC/1.0\r\nWARC-Type: response\r\n\r\n"
        records = [
            warc_header
            + b"HTTP/1.1 200 OK\r\ncontent-TYPE:  a/b:c \r\nbare\r\nX:\r\n\r\n\xff\0\r\n\r\n",
            warc_header
            + "HTTP/1.1 4041\r\nContent-Type: é\r\n\r\na\r\n\r\nb\r\n\r\n\r\n\r\n".encode(),
            warc_header
            + b"HTTP/1.1 301 a:b\r\nContent-Type: x\r\nContent-Type: \r\n\r\n",
            warc_header + b"HTTP/1.1 200 \xff\r\n\r\nbody",
            warc_header + b"HTTP/1.0 200 OK\r\n\r\nbody",
            warc_header + b"HTTP/1.1 200 OK",
            b"WARC/1.0\r\nWARC-Type: responses\r\n\r\nHTTP/1.1 200 OK\r\n\r\nbody",
            warc_header + b"HTTP/1.1 200 OK\r\n\r\n" + self.random.randbytes(70_000),
        ]
        files, byte_ranges = {}, []
        for name, n_records in (("big", 30), ("small", 2), ("whole", 9), ("empty", 0)):
            url = f"https://vault.example/{name}.warc"
            content = b""
            for record in (records * 4)[:n_records]:
                member = self.pick([gzip.compress, zstd, bytes])(record)
                byte_ranges.append(
                    (url, len(content), len(member), hashlib.sha1(record).hexdigest())
                )
                content += member
            files[url] = content
        files["https://vault.example/even.warc"] = bytes(2048)
        return files, byte_ranges

    def request_headers(self):
        choices = [
            [("Accept", "a"), ("X-B", "b")],
            [("X-B", "b"), ("Accept", "a"), ("Gone", None)],
            [("accept", "a"), ("X-B", "b")],
            [
                ("content-type", None),
                ("CONTENT-TYPE", ""),
                ("Content-Type", "text/plain"),
            ],
            [
                ("user-agent", ""),
                ("AUTHORIZATION", "Bearer made-up"),
                ("é", "1"),
                ("Cookie", ""),
            ],
            [("X-Bad\r", "x"), ("Coo\u212aie", "k"), ("X", "a\nb"), ("X-", "y")],
        ]
        return self.pick([None, [], [("Gone", None)]] * 2 + choices)

    def requests(self):
        params = [
            (name, value)
            for name in ("q", "Token", "a b", None)
            for value in [*TEXTS, None]
        ]
        rows = [
            (
                1000 + n,
                n // self.pick([2, 2, 40]),
                self.queue_time(),
                self.pick(["ann", "ann", "bo", "", None]),
                self.pick(METHODS),
                self.url(),
                self.request_headers(),
                self.pick([None] * 4 + [[("q", "1")], self.some([*params, None], 3)]),
                self.pick([None, b"", b"\xff\0", b"text"]),
                self.pick([None, "", "application/json"]),
            )
            for n in range(600)
        ]
        redirect_urls = [
            f"{HOT_ORIGIN}/{path}"
            for path in "hop20 hop21 hop22 ring0 flaky0 flaky1".split()
        ]
        rows += [
            (n, -1, self.queue_time(), "ann", "GET", url)
            for n, url in enumerate(redirect_urls)
        ]
        return self.redelivered(rows)

    def send_log(self):
        def make_row():
            status = self.pick([None, None, 200, 299, 302, 404, 429, 500])
            attempt = self.pick([-1, 0, 1, 1, 2, 3, 4, 2**31 - 1])
            return (
                self.random.randint(990, 1400),
                attempt,
                self.queue_time(),
                status,
                None,
            )

        return self.redelivered([make_row() for _ in range(700)])

    def form_posts(self):
        def make_row(row_id):
            texts = [self.pick([*TEXTS, None]) for _ in range(3)]
            params = (*texts, self.pick([None, -1, 0]), self.pick([None, True, False]))
            headers = self.pick([None, (None, None, None), ("", "r", 1)])
            return (
                row_id,
                self.url(),
                self.pick([params, params, None, (None,) * 5]),
                headers,
            )

        return [make_row(n) for n in range(60)]

    def uploads(self):
        def make_file():
            content = self.pick([None, b"", b"\r\n--x--\r\n", b"\xff\0\xc3", b"text"])
            filename = self.pick([None, "", 'a"b\r\n.txt', "é"])
            metadata = filename, self.pick([None, "", 'a/b; c="d"\n'])
            return self.pick([None, "", "f", "f", 'n"\n']), content, *metadata

        def make_row(row_id):
            files = self.pick(
                [None, [], [make_file() for _ in range(6)] + [None], [make_file()]]
            )
            fields = self.pick(
                [None, (None, None, None), ("", "é\r\n", -3), ("en", None, 0)]
            )
            return row_id, self.url(), files, fields, self.request_headers()

        return [make_row(n) for n in range(60)]

    def start_urls(self):
        feed_urls = [url for url in self.recorded if url.endswith("?page=0")]
        csv_urls = [f"{HOT_ORIGIN}/{name}.csv" for name in "aabcd"]
        rows = [
            ("feed", url)
            for url in [
                *feed_urls,
                feed_urls[0] + "#f",
                HOT_ORIGIN + "/p1",
                *INVALID_URLS,
            ]
        ]
        rows += [
            ("csv", url) for url in [*csv_urls, HOT_ORIGIN + "/a.csv#f", *INVALID_URLS]
        ]
        site_urls = [
            *self.pages[::6],
            *EDGE_CASE_URLS,
            *INVALID_URLS,
            HOT_ORIGIN + "/hop9",
        ]
        rows += [("site", url) for url in site_urls]
        return [(n, *row) for n, row in enumerate(rows)]

    def range_index(self):
        boundary_values = [
            None,
            -1,
            0,
            1,
            7,
            65_536,
            2**31,
            2**63 - 2,
            2**63 - 1,
            -(2**63),
        ]
        urls = [
            *self.files,
            "https://vault.example/missing",
            "https://vault.example/big.warc#f",
        ]
        byte_ranges = self.spans + self.random.choices(self.spans, k=10)
        byte_ranges += [
            (url, offset + 1, length - 1, sha)
            for url, offset, length, sha in self.spans[::7]
        ]
        for _ in range(90):
            byte_ranges.append(
                (
                    self.pick(urls + INVALID_URLS),
                    self.pick(boundary_values),
                    self.pick(boundary_values),
                    "",
                )
            )
        byte_ranges += [(url, 0, 10, None) for url in urls]
        byte_ranges += [
            ("https://gaps.example", self.random.randrange(150), 3, "")
            for _ in range(40)
        ]
        timestamps = [None, datetime(2025, 3, 1), datetime(2025, 3, 2)]
        rows = [
            (
                n,
                *byte_range,
                self.pick([None, *self.pages[:25]]),
                self.pick(timestamps),
                digest,
            )
            for n, (*byte_range, sha) in enumerate(byte_ranges)
            for digest in [
                self.pick([sha, sha, sha and sha.upper(), sha and sha + " ", None])
            ]
        ]
        return self.redelivered(rows)

    def archives(self):
        return [
            (url, "whole" not in url, content) for url, content in self.files.items()
        ]

    def replies(self):
        return [(url, *response) for url, response in self.recorded.items()]

    def raw_responses(self):
        seconds = (0, 0, 0, 0.001, 0.5, 1, 900, 1800, 1800.000001, 86_400, 4 * 86_400)
        offsets = [timedelta(seconds=n) for n in seconds]

        def make_row():
            # This hour does not exist in time zones where daylight saving time began on this date.
            timestamp = self.time(datetime(2025, 3, 9, 2), offsets)
            caller = self.pick(["ann", "ann", "bo", "", None])
            method = self.pick(["GET"] * 5 + ["HEAD", "POST"])
            elapsed = self.pick([None, -1, 0, 1, 500, 1000, 1001, 2**31 - 1])
            return (
                timestamp,
                caller,
                method,
                self.url() or "",
                *self.answer(),
                elapsed,
                None,
            )

        def make_redirect(url, location):
            return (
                datetime(2025, 3, 10),
                None,
                "GET",
                url,
                301,
                [("Location", location)],
                None,
            )

        rows = [make_row() for _ in range(800)]
        rows += [
            make_redirect(f"http://m.example/tail{n:02}", f"tail{n + 1:02}")
            for n in range(37)
        ]
        rows += [
            make_redirect(f"http://m.example/ring{n}", f"ring{(n + 1) % 6}")
            for n in range(6)
        ]
        rows += [
            make_redirect(f"http://m.example/in{n}", f"in{n + 1}") for n in range(9)
        ]
        rows += [make_redirect("http://m.example/in9", "ring3")]
        rows += [
            make_redirect("http://m.example/self", "#top"),
            make_redirect("http://m.example/a", "self"),
        ]
        rows += [
            (*make_row()[:3], f"http://down.example/{n % 3}", None) for n in range(12)
        ]
        return self.redelivered([(n, *row) for n, row in enumerate(rows)])

    def response_cache(self):
        def make_row(entry_id):
            status, headers, body = self.answer()
            request = (
                self.pick(["GET", "GET", "HEAD"]),
                self.url() or "",
                self.request_headers(),
            )
            timestamp = min(self.queue_time(), datetime(2025, 3, 17, 2, 0, 2, 1000))
            return entry_id, *request, timestamp, status or 500, headers, body

        return [make_row(n) for n in range(200)]

    def proxy_rules(self):
        return [
            ("b", HOT_ORIGIN, "gate.test:3128", "login"),
            ("a", HOT_ORIGIN, "http://first.test", ""),
            ("c", HOT_ORIGIN + "/p1", None, "other"),
            ("d", HOT_ORIGIN + "/p_", "wild.test", None),
            ("e", "HTTPS://C", "http://http://x:123456", None),
            ("f", "https://ü", "h:1:2", None),
            ("g", "http://b.example:8080/p1", ":00080", None),
            ("h", "http://b.example:8080/p2", "", None),
        ]

    def customer(self):
        return [(n, "c", 1, 0.0, self.pick([*TEXTS, None])) for n in range(50)]

    def orders(self):
        prices = [
            None,
            0.1,
            -0.0,
            1e7,
            1e-320,
            float("nan"),
            float("inf"),
            float("-inf"),
        ]
        order_dates = [
            None,
            datetime(1999, 12, 31, 23, 59),
            datetime(2025, 3, 9, 2, 30),
        ]
        choices = ([None, 2**62], [*TEXTS, None], prices, order_dates)
        return [(n, *map(self.pick, choices)) for n in range(60)]

    def documents(self):
        ids = self.random.sample(range(-500, 500), 301)
        return [(n, self.pick(["en", None]), self.pick([*TEXTS, None])) for n in ids]
