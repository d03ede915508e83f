"""Building multipart/form-data bodies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fetchframe.functions.columns import ColumnOrName
from fetchframe.functions.pairs import column_as_pairs
from fetchframe.functions.text import join_bytes, null_if_empty

FILE_STRUCT_FIELDS = ("name", "content", "filename", "content_type")
_PARTS_SCHEMA = "array<struct<kind:string,name:string,filename:string,content_type:string,content:binary>>"


def upload_parts(
    uploads_df: DataFrame, files_col: str = "files", fields_col: str = "fields"
) -> Column:
    """Return an upload's ``(kind, name, filename, content_type, content)`` parts in wire order.

    Files come first; those with no name or content are dropped. File struct field names are
    case-insensitive, ``content`` may be a string, and ``filename`` and ``content_type`` are optional.
    """
    file_field_names = uploads_df.schema[files_col].dataType.elementType.names
    return build_parts(
        files_col, file_field_names, column_as_pairs(uploads_df, fields_col)
    )


def build_parts(
    files: ColumnOrName, file_field_names: Sequence[str], form_fields: Column
) -> Column:
    """Like ``upload_parts``, given an array of file structs, their field names and form field pairs."""
    field_name_map = {name.lower(): name for name in file_field_names}
    if not {"name", "content"} <= field_name_map.keys():
        raise TypeError("the elements of files need a name and a content")
    null_string = F.lit(None).cast("string")

    def build_file_part(file: Column) -> Column:
        filename, content_type = (
            (
                null_if_empty(file[field_name_map[key]])
                if key in field_name_map
                else null_string
            )
            for key in ("filename", "content_type")
        )
        return _build_part(
            "file",
            file[field_name_map["name"]],
            filename,
            content_type,
            file[field_name_map["content"]],
        )

    file_parts = F.filter(
        F.transform(files, build_file_part),
        lambda part: (part["name"] != "") & (F.octet_length(part["content"]) > 0),
    )
    field_parts = F.transform(
        form_fields,
        lambda field: _build_part(
            "field", field["name"], null_string, null_string, field["value"]
        ),
    )
    return F.concat(
        F.coalesce(file_parts, F.array()).cast(_PARTS_SCHEMA),
        field_parts.cast(_PARTS_SCHEMA),
    )


def multipart_boundary(parts: ColumnOrName) -> Column:
    """Hash the contents into a deterministic boundary that no content can be crafted to contain."""
    digests = F.transform(parts, lambda part: F.sha2(part["content"], 256))
    return F.sha2(F.array_join(digests, ""), 256)


def multipart_body(parts: ColumnOrName, boundary: ColumnOrName) -> Column:
    """Encode the parts as a binary multipart/form-data body."""

    def encode_part(part: Column) -> Column:
        disposition = F.concat_ws(
            "; ",
            F.lit("Content-Disposition: form-data"),
            F.concat(F.lit("name="), _quote_label(part["name"])),
            F.concat(F.lit("filename="), _quote_label(part["filename"])),
        )
        headers = F.concat_ws(
            "\r\n",
            disposition,
            F.concat(F.lit("Content-Type: "), _escape_newlines(part["content_type"])),
            F.lit("\r\n"),
        )
        return F.concat(headers.cast("binary"), part["content"], F.lit(b"\r\n"))

    close_delimiter = F.concat(F.lit("--"), boundary, F.lit("--\r\n")).cast("binary")
    delimiter = F.concat(F.lit("--"), boundary, F.lit("\r\n"))
    return F.concat(
        join_bytes(F.array_prepend(F.transform(parts, encode_part), b""), delimiter),
        close_delimiter,
    )


def _build_part(
    kind: str, name: Column, filename: Column, content_type: Column, content: Column
) -> Column:
    return F.struct(
        F.lit(kind).alias("kind"),
        name.alias("name"),
        filename.alias("filename"),
        content_type.alias("content_type"),
        content.cast("binary").alias("content"),
    )


def _escape_newlines(value: Column) -> Column:
    return F.replace(
        F.replace(value, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")
    )


def _quote_label(value: Column) -> Column:
    quote = F.lit('"')
    return F.concat(
        quote, F.replace(_escape_newlines(value), quote, F.lit("%22")), quote
    )
