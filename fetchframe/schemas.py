"""Schema definitions for input tables and responses."""

NAME_VALUE_PAIRS_TYPE = "array<struct<name:string,value:string>>"

COOKIE_TYPE = (
    "struct<name:string,value:string,expires:string,max_age:int,path:string,domain:string,"
    "secure:boolean,httponly:boolean,samesite:string>"
)

# The collation makes lookups such as ``headers['content-type']`` case-insensitive.
HEADER_MAP_TYPE = "map<string collate UTF8_LCASE,string>"

RESPONSE_SCHEMA = (
    f"status int, content_type string, content_length bigint, headers {HEADER_MAP_TYPE}, "
    f"cookies array<{COOKIE_TYPE}>, body binary"
)
STORED_RESPONSE_SCHEMA = RESPONSE_SCHEMA.replace(HEADER_MAP_TYPE, "map<string,string>")

# Columns added to a request row when it is sent.
EXCHANGE_SCHEMA = (
    "outcome string, error string, attempts int, n_redirects int, final_url string, "
    f"elapsed_ms int, status int, raw_headers {NAME_VALUE_PAIRS_TYPE}, body binary"
)

# Additional columns for responses of unbounded size; see ``Web.send_any_size``.
SPILL = (
    "_spilled struct<n_bytes:bigint,md5:string,payload_id:string>, "
    "_segment struct<payload_id:string,segment_no:bigint,content:binary>"
)

INPUT_SCHEMAS = {
    "requests": (
        "request_id bigint, batch_id bigint, queued_at timestamp_ntz, caller string, "
        f"method string, url string, headers map<string,string>, params {NAME_VALUE_PAIRS_TYPE}, body binary, "
        "content_type string"
    ),
    "send_log": "request_id bigint, attempt int, sent_at timestamp_ntz, status int, error string",
    "form_posts": (
        "post_id bigint, url string, "
        "params struct<account:string,email:string,message:string,quantity:int,subscribe:boolean>, "
        "headers struct<accept:string,referer:string,dnt:int>"
    ),
    "uploads": (
        "upload_id bigint, url string, "
        "files array<struct<name:string,content:binary,filename:string,content_type:string>>, "
        "fields struct<lang:string,note:string,revision:int>, headers map<string,string>"
    ),
    "start_urls": "start_id bigint, kind string, url string",
    "range_index": (
        "record_id bigint, url string, byte_offset bigint, byte_length bigint, page_url string, "
        "captured_at timestamp_ntz, digest string"
    ),
    "archives": "url string, honors_ranges boolean, content binary",
    "replies": (
        f"url string, status int, raw_headers {NAME_VALUE_PAIRS_TYPE}, body binary, delay_ms int, failed_tries int"
    ),
    "raw_responses": (
        "response_id bigint, fetched_at timestamp_ntz, caller string, method string, url string, "
        f"status int, raw_headers {NAME_VALUE_PAIRS_TYPE}, body binary, elapsed_ms int, error string"
    ),
    "response_cache": (
        "entry_id bigint, method string, url string, headers map<string,string>, "
        f"fetched_at timestamp_ntz, status int, raw_headers {NAME_VALUE_PAIRS_TYPE}, body binary"
    ),
    "proxy_rules": "rule_name string, url_prefix string, proxy string, credential_name string",
}
