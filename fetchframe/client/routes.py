"""Task-side proxy selection by URL prefix, for calls that cannot join against the rules table."""

from __future__ import annotations

import re
from collections.abc import Mapping

from fetchframe.client.messages import Proxy
from fetchframe.options import FetchOptions
from fetchframe.protocol import DEFAULT_PROXY_PORT

# Maps a URL prefix to (proxy address, credential name).
ProxyRules = Mapping[str, tuple[str | None, str | None]]


class Routes:
    """Selects a proxy by longest prefix match, falling back to the ``proxy`` setting."""

    def __init__(self, rules: ProxyRules | None, options: FetchOptions):
        rules = {"": (options.proxy, options.proxy_credential), **(rules or {})}
        self._proxies = {
            prefix: _parse_proxy(address or options.proxy, credential_name)
            for prefix, (address, credential_name) in rules.items()
        }
        self._lengths = sorted(set(map(len, rules)), reverse=True)

    def proxy_for(self, url: str) -> Proxy | None:
        """Return the proxy for a URL, or None for a direct connection."""
        prefixes = (url[:length] for length in self._lengths)
        return next(
            self._proxies[prefix] for prefix in prefixes if prefix in self._proxies
        )


def _parse_proxy(address: str, credential_name: str | None) -> Proxy | None:
    if not address:
        return None
    host, separator, port_text = address.removeprefix("http://").partition(":")
    port = int(port_text) if re.fullmatch("[0-9]{1,5}", port_text) else None
    return Proxy(
        host, port if separator else DEFAULT_PROXY_PORT, credential_name or None
    )
