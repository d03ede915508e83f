"""HTTP constants, request outcomes and error messages."""

READ_VERBS = ("GET", "HEAD")
WRITE_VERBS = ("POST", "PUT", "PATCH", "DELETE")
VERBS = READ_VERBS + WRITE_VERBS
BODY_VERBS = ("POST", "PUT", "PATCH")
IDEMPOTENT_VERBS = ("GET", "HEAD", "PUT", "DELETE")

REDIRECT_STATUSES = (301, 302, 303, 307, 308)
PERMANENT_REDIRECT_STATUSES = (301, 308)
GONE_STATUSES = (404, 410)

# Request headers whose values are credentials.
SECRET_HEADERS = ("Authorization", "Proxy-Authorization", "Cookie", "X-Api-Key")

# Maps each conditional request header to the response header that supplies its value.
VALIDATOR_HEADERS = {"If-None-Match": "ETag", "If-Modified-Since": "Last-Modified"}

BINARY_TYPE = "application/octet-stream"
FORM_TYPE = "application/x-www-form-urlencoded"
MULTIPART_TYPE = "multipart/form-data; boundary="

# Magic bytes at the start of a gzip member and a zstd frame.
GZIP_MAGIC = bytes.fromhex("1f8b08")
ZSTD_MAGIC = bytes.fromhex("28b52ffd")

# RFC 3986 appendix B: scheme, authority, path and query, each with its delimiter.
URL_PARTS = r"\A([^:/?#]+:)?(//[^/?#]*)?([^?#]*)(\?[^#]*)?"
URL_ORIGIN = r"(?s)\A.*?://[^/]*"

DEFAULT_PROXY_PORT = 80

# A Spark row must stay under 2 GiB and may contain both a body and its payload.
MAX_BODY_BYTES = 1 << 30
SEGMENT_BYTES = 1 << 20

# Values of the ``outcome`` column.
ANSWERED = "answered"
FAILED = "failed"
INVALID_URL = "invalid_url"
HELD = "held"

# Common values of the ``error`` column.
MISSING_SCHEME = "URL has no scheme"
TIMED_OUT = "timed out"
TOO_MANY_REDIRECTS = "too many redirects"
NO_CONNECTION = "could not connect"
CONNECTION_LOST = "connection lost"
BODY_TOO_LARGE = "body is too large"
NOT_RECORDED = "the recorded exchange is that of another request"
UNREADABLE_PROXY_PORT = "proxy port is unreadable"

# Parse errors for a payload or part of one.
INVALID_UTF8 = "not UTF-8"
INVALID_JSON = "not JSON"
VALUE_TOO_LARGE = "a value is too large"
