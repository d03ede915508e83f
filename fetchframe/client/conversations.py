"""Handlers that carry state across a sequence of requests."""

from __future__ import annotations

import re
from datetime import datetime, timedelta
from typing import Protocol

from fetchframe.client.calls import parse_cookie
from fetchframe.client.messages import Reply, Request, header_name_matches, get_origin

_MONTHS = "jan feb mar apr may jun jul aug sep oct nov dec".split()
_HTTP_DATE = r"(?ai)[a-z]{3}, (\d\d) ([a-z]{3}) (\d{4}) (\d\d):(\d\d):(\d\d) GMT"


class SequenceHandler(Protocol):
    """Hooks called with the input row before and after each request in a sequence."""

    def before(self, request: Request, row: dict) -> tuple[Request | None, dict]:
        """Return the request to send (or None to skip it) and extra columns for its row."""

    def after(self, reply: Reply | None, row: dict) -> None:
        """Update state from the reply, which is None if no response was received."""


class StopOnFailure:
    """Skips all remaining requests once one gets no response, a 429, or a status of 500 or above."""

    def __init__(self) -> None:
        self._is_stuck = False

    def before(self, request: Request, row: dict) -> tuple[Request | None, dict]:
        return None if self._is_stuck else request, {}

    def after(self, reply: Reply | None, row: dict) -> None:
        self._is_stuck = not reply or reply.status == 429 or reply.status >= 500


class CookieSession:
    """Sends cookies set by earlier replies, plus any supplied in a row's ``jar`` column.

    Each row's ``queued_at`` is used as the current time.
    """

    def __init__(self) -> None:
        self._jar: dict[tuple[str, str], tuple[str, datetime | None]] = {}

    def before(self, request: Request, row: dict) -> tuple[Request | None, dict]:
        for cookie in row["jar"] or ():
            self._jar[cookie["path"], cookie["name"]] = (
                cookie["value"],
                cookie["expires_at"],
            )
        request_path = request.url[len(get_origin(request.url)) :] or "/"
        now = row["queued_at"]
        matching_cookies = sorted(
            (-len(path), name, value)
            for (path, name), (value, expires_at) in self._jar.items()
            if request_path.startswith(path)
            and (expires_at is None or expires_at > now)
        )
        cookie_header = (
            "; ".join(f"{name}={value}" for _, name, value in matching_cookies) or None
        )
        if cookie_header:
            other_headers = (
                pair
                for pair in request.headers
                if not header_name_matches(pair[0], "Cookie")
            )
            request = request._replace(
                headers=(*other_headers, ("Cookie", cookie_header))
            )
        return request, {
            "n_cookies": len(matching_cookies),
            "cookie_header": cookie_header,
        }

    def after(self, reply: Reply | None, row: dict) -> None:
        now = row["queued_at"]
        for set_cookie in reply.values("Set-Cookie") if reply else ():
            name, value, expires, max_age, path, *_ = parse_cookie(set_cookie)
            expires_at = (
                _parse_http_date(expires)
                if max_age is None
                else now + timedelta(seconds=max_age)
            )
            if name:
                self._jar[path or "/", name] = value, expires_at


def _parse_http_date(text: str | None) -> datetime | None:
    if not (match := re.fullmatch(_HTTP_DATE, text or "")):
        return None
    day, month, year, *time_parts = match.groups()
    try:
        return datetime(
            int(year), _MONTHS.index(month.lower()) + 1, int(day), *map(int, time_parts)
        )
    except ValueError:
        return None
