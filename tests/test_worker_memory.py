"""Tests that archive processing uses one Python worker per task and never copies a full batch."""

import gzip
import hashlib
import random
import re
import tracemalloc

import pyarrow as pa

from fetchframe import RecordedArchives
from fetchframe.operators import repacking
from fetchframe.operators.archives import read_ranges
from fetchframe.sources.inputs import read_input
from tests.conftest import settings
from tests.odd_tables import write_table


def test_records_are_assembled_decompressed_and_hashed_in_one_python_operator(
    spark, tmp_path
):
    # These records are synthetic, and the last one is deliberately truncated.
    small = b"small"
    large = random.Random(0).randbytes(5000)
    members = [
        gzip.compress(small),
        gzip.compress(large),
        large,
        gzip.compress(large)[:-1],
    ]
    write_table(tmp_path, "archives", [("http://h/a", True, b"".join(members))])
    byte_ranges = [
        (sum(map(len, members[:n])), len(member)) for n, member in enumerate(members)
    ]
    write_table(
        tmp_path,
        "range_index",
        [(n, "http://h/a", *byte_range) for n, byte_range in enumerate(byte_ranges)],
    )

    archives = RecordedArchives(
        read_input(spark, str(tmp_path), "archives"), block_bytes=64
    )
    with settings(spark, {"spark.fetchframe.max_value_bytes": "1000"}):
        records = read_ranges(read_input(spark, str(tmp_path), "range_index"), archives)
        plan = records._jdf.queryExecution().executedPlan().toString()
        rows = sorted(records.collect())
    expected = [
        ("read", small),
        ("too_large", None),
        ("read", large),
        ("read", members[3]),
    ]
    assert [(row.result, row.record) for row in rows] == expected
    digests = [
        hashlib.sha1(record).hexdigest() for record in (small, large, large, members[3])
    ]
    assert [row.record_sha1 for row in rows] == digests
    assert len(re.findall("EvalPython|InArrow|InPandas", plan)) == 1


def test_read_ranges_handles_small_large_and_missing_ranges(spark, tmp_path):
    content = random.Random(0).randbytes(5_000_000)
    write_table(tmp_path, "archives", [("http://h/a", True, content)])
    byte_ranges = [
        (7, 100),
        (65_000, 200_000),
        (7, 4 << 20),
        (7, (4 << 20) + 1),
        (0, 10**9),
        (9, 10**9),
    ]
    index = [
        (n, "http://h/a", *byte_range)
        for n, byte_range in enumerate([*byte_ranges, (10**9, 10**9)])
    ]
    write_table(tmp_path, "range_index", [*index, (len(index), "http://h/b", 0, 10**9)])

    archives = RecordedArchives(read_input(spark, str(tmp_path), "archives"))
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        records = read_ranges(read_input(spark, str(tmp_path), "range_index"), archives)
        rows = sorted(records.select("record_id", "result", "record_sha1").collect())
    expected_reads = [
        ("read", hashlib.sha1(content[offset : offset + n]).hexdigest())
        for offset, n in byte_ranges
    ]
    assert [row[1:] for row in rows] == [
        *expected_reads,
        ("out_of_range", None),
        ("missing", None),
    ]


def test_large_record_batch_is_compressed_in_small_chunks():
    records = [random.Random(n).randbytes(100_000) for n in range(100)]
    chunks = list(repacking._gzip_batches(iter([pa.array(records)])))
    assert [
        gzip.decompress(member) for chunk in chunks for member in chunk.to_pylist()
    ] == records
    assert max(chunk.nbytes for chunk in chunks) < 2_000_000
