import random

from hypothesis import given, settings
from hypothesis import strategies as st

from keyflow.sources.wire import decode_utf8


def _decode_all(spark, blobs):
    df = spark.createDataFrame([(i, b) for i, b in enumerate(blobs)], "i int, b binary")
    rows = df.select("i", decode_utf8("b").alias("s")).orderBy("i").collect()
    return [r.s for r in rows]


def test_replacement_per_maximal_subpart(spark):
    # Ill-formed byte sequences made up for the test: stray, truncated,
    # overlong, surrogate and out-of-range encodings.
    blobs = [
        bytes([0x61, 0xFF]),
        bytes([0xE2, 0x82]),
        bytes([0xED, 0xA0, 0x80]),
        bytes([0xC0, 0xAF]),
        bytes([0xF4, 0x90, 0x80, 0x80]),
        bytes([0x80, 0x80, 0x61]),
        "ß€😀".encode(),
        b"",
        None,
    ]
    expected = [None if b is None else b.decode("utf-8", errors="replace") for b in blobs]
    assert _decode_all(spark, blobs) == expected


@settings(max_examples=5, deadline=None)
@given(st.lists(st.binary(min_size=0, max_size=12), min_size=20, max_size=40))
def test_decoding_matches_python(spark, blobs):
    rng = random.Random(len(blobs))
    blobs = blobs + [bytes(rng.choice([0x61, 0x80, 0xC3, 0xA9, 0xE2, 0xF0, 0x9F, 0xFF]) for _ in range(8))]
    expected = [b.decode("utf-8", errors="replace") for b in blobs]
    assert _decode_all(spark, blobs) == expected
