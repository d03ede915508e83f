"""Network fakes, so that no test opens a real socket."""

import io
import json
import re
import sys
import time
from types import SimpleNamespace

from pyspark import cloudpickle

from fetchframe import LiveWeb, protocol
from fetchframe.client.messages import Reply, TransportError, get_values_by_name

ECHO_URL = "https://echo.example/"


class FakeServers:
    """Fake connection that serves responses from in-memory tables and logs requests to a file.

    URLs under ``ECHO_URL`` echo the request back as JSON.
    """

    def __init__(self, log_path, tables=None, delay=0.0):
        self.notes, self.delay = str(log_path), delay
        self.replies = tables.by_key("replies") if tables else {}
        self.archives = tables.by_key("archives") if tables else {}
        self._n_read = 0

    def web(self, **settings):
        return LiveWeb(
            self.connect, **({"partitions": 2, "retry_backoff": 0} | settings)
        )

    def connect(self, options):
        return self

    def close(self):
        pass

    def send(self, request):
        start_time = time.time()
        time.sleep(self.delay)
        entry = request._asdict() | {"body": request.body.decode("latin-1")}
        with open(self.notes, "ab", buffering=0) as log_file:
            log_file.write(
                json.dumps(entry | {"span": [start_time, time.time()]}).encode() + b"\n"
            )
        if request.url.startswith(ECHO_URL):
            headers = ("content-type", "application/json"), (
                "Set-Cookie",
                "seen=1; Secure",
            )
            return Reply(
                200,
                headers,
                b"" if request.verb == "HEAD" else json.dumps(entry).encode(),
            )
        if request.partial_only or "vault.example" in request.url:
            return self._file(request)
        return self._page(request)

    def asked(self):
        """Return the requests logged since the previous call."""
        with open(self.notes, "a+") as log_file:
            log_file.seek(0)
            lines = log_file.readlines()
        new_lines, self._n_read = lines[self._n_read :], len(lines)
        return [SimpleNamespace(**json.loads(line)) for line in new_lines]

    def _page(self, request):
        row = self.replies.get(request.url) if "://" in request.url else None
        if row and (row.delay_ms or 0) > 30_000:
            raise TransportError(protocol.TIMED_OUT)
        if not row or row.status is None or request.attempt <= (row.failed_tries or 0):
            raise TransportError(protocol.NO_CONNECTION)
        headers = [tuple(header.values()) for header in row.raw_headers or () if header]
        body = b"" if request.verb == "HEAD" else row.body or b""
        return Reply(
            row.status, tuple(header for header in headers if None not in header), body
        )

    def _file(self, request):
        row = self.archives.get(request.url)
        ranges = get_values_by_name(request.headers, "Range")
        if row is None:
            return Reply(404)
        if request.verb == "HEAD":
            return Reply(200, (("Content-Length", str(len(row.content))),))
        if not row.honors_ranges:
            return Reply(200, (), b"" if request.partial_only else row.content)
        start, end = map(int, re.fullmatch(r"bytes=(\d+)-(\d+)", ranges[0]).groups())
        return Reply(
            206 if start < len(row.content) else 416, (), row.content[start : end + 1]
        )


class FakeSocket:
    """Fake socket that returns one canned response per request and records how it is used.

    A response of None simulates a read timeout.
    """

    def __init__(self, address, connect_timeout, responses):
        self.address, self.answers = address, responses
        self.timeout = connect_timeout
        self.timeouts = {"connect": connect_timeout}
        self.written, self.closed = b"", False

    def settimeout(self, seconds):
        self.timeout = seconds

    def sendall(self, data):
        self.timeouts["write"] = self.timeout
        self.written += data

    def makefile(self, mode):
        self.timeouts["read"] = self.timeout
        response = self.answers.pop(0)
        return (
            _TimeoutReader()
            if response is None
            else io.BufferedReader(io.BytesIO(response))
        )

    def close(self):
        self.closed = True


class _TimeoutReader(io.BytesIO):
    def readline(self, size=-1):
        raise TimeoutError


cloudpickle.register_pickle_by_value(sys.modules[__name__])
