"""Packed-record codec: fixed byte vectors, struct round trips and edge cases."""

import struct

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skylark.functions import binary as B

VECTORS = [
    ("HIqqH", "05800051250215CD5B0700000000FBFFFFFFFFFFFFFFC201", [32773, 36000000, 123456789, -5, 450]),
    ("HIiih", "058000512502A8E4FFFF2A000000FDFF", [32773, 36000000, -7000, 42, -3]),
    ("HIiiih", "058000512502A8E4FFFF630000002A000000FDFF", [32773, 36000000, -7000, 99, 42, -3]),
    ("BIiihhhhh", "A500512502905F01003850FFFF0100FFFF0200FEFF2C01", [165, 36000000, 90000, -45000, 1, -1, 2, -2, 300]),
]


def unpack_row(spark, data: bytes, layout: str, endian="little"):
    df = spark.createDataFrame([(bytearray(data),)], "b binary")
    cols = B.unpack(F.col("b"), layout, endian=endian)
    return list(df.select(*[c.alias(n) for n, c in cols.items()]).first())


@pytest.mark.parametrize("layout,hexbytes,values", VECTORS)
def test_fixed_vectors_decode(spark, layout, hexbytes, values):
    assert unpack_row(spark, bytes.fromhex(hexbytes), layout) == values


@pytest.mark.parametrize("layout,hexbytes,values", VECTORS)
def test_fixed_vectors_encode(spark, layout, hexbytes, values):
    df = spark.createDataFrame([tuple(values)], [f"v{i}" for i in range(len(values))])
    out = df.select(B.pack([F.col(c) for c in df.columns], layout).alias("p")).first()["p"]
    assert bytes(out).hex().upper() == hexbytes


def test_edges(spark):
    assert unpack_row(spark, bytes.fromhex("FF"), "b") == [255]
    assert unpack_row(spark, bytes.fromhex("FEFF"), "h") == [-2]
    assert unpack_row(spark, bytes.fromhex("FEFF"), "h", "big") == [-257]
    assert int(unpack_row(spark, b"\xff" * 8, "Q")[0]) == 2 ** 64 - 1
    assert int(unpack_row(spark, b"\x00" * 8, "Q")[0]) == 0
    assert int(unpack_row(spark, b"\x00" * 7 + b"\x01", "Q", "big")[0]) == 1
    # Input ending between fields: the missing field is null.
    assert unpack_row(spark, bytes.fromhex("0100"), "HH") == [1, None]


def test_layout_checks(spark):
    with pytest.raises(ValueError):
        B.parse_layout("")
    with pytest.raises(ValueError):
        B.parse_layout("<>9")
    assert [f.offset for f in B.parse_layout("<H2I")] == [0, 2]
    df = spark.createDataFrame([(bytearray(bytes.fromhex("010002")),), (bytearray(b"\x01\x00"),),
                                (bytearray(b"\x01\x00\x02\x00"),)], "b binary")
    got = [r[0] for r in df.select(B.unpack_check(F.col("b"), "HH")).collect()]
    assert got == ["truncated", "partial", None]


def test_pack_wide_and_bad_values(spark):
    df = spark.createDataFrame([(65537, "x", 2 ** 40)], "a bigint, s string, w bigint")
    row = df.select(B.pack([F.col("a")], "H").alias("h"),
                    B.pack([F.col("s")], "H").alias("bad"),
                    B.pack([F.col("w")], "H").alias("too_big")).first()
    assert bytes(row["h"]).hex() == "0100"
    assert row["bad"] is None
    assert row["too_big"] is None


LETTERS = "bBhHiIlLqQ"
RANGES = {"b": (0, 255), "B": (0, 255), "h": (-2 ** 15, 2 ** 15 - 1), "H": (0, 2 ** 16 - 1),
          "i": (-2 ** 31, 2 ** 31 - 1), "I": (0, 2 ** 32 - 1), "l": (-2 ** 31, 2 ** 31 - 1),
          "L": (0, 2 ** 32 - 1), "q": (-2 ** 63, 2 ** 63 - 1), "Q": (0, 2 ** 64 - 1)}


@st.composite
def records(draw):
    layout = draw(st.text(alphabet=LETTERS, min_size=1, max_size=6))
    values = [draw(st.integers(*RANGES[c])) for c in layout]
    endian = draw(st.sampled_from(["little", "big"]))
    return layout, values, endian


@settings(max_examples=25, deadline=None)
@given(records())
def test_unpack_matches_struct(spark, rec):
    layout, values, endian = rec
    data = struct.pack(("<" if endian == "little" else ">") + layout.replace("b", "B"), *values)
    got = [int(v) for v in unpack_row(spark, data, layout, endian)]
    assert got == values


@settings(max_examples=25, deadline=None)
@given(records())
def test_pack_matches_struct(spark, rec):
    layout, values, endian = rec
    want = struct.pack(("<" if endian == "little" else ">") + layout.replace("b", "B"), *values)
    schema = T.StructType([T.StructField(f"v{i}", T.DecimalType(20, 0)) for i in range(len(values))])
    from decimal import Decimal
    df = spark.createDataFrame([tuple(Decimal(v) for v in values)], schema)
    out = df.select(B.pack([F.col(c) for c in df.columns], layout, endian).alias("p")).first()["p"]
    assert bytes(out) == want


def test_status_bits(spark):
    df = spark.createDataFrame([(bytearray(bytes.fromhex("0580")),)], "b binary")
    spec = [("channel", 2), ("model", 2), ("cm", 2), ("spectrum", 2), ("fm", 2), ("rest", 6)]
    row = df.select(*[c.alias(n) for n, c in B.status_fields(F.col("b"), 2, spec).items()]).first()
    assert row["fm"] == 2 and row["spectrum"] == 1 and row["cm"] == 1 and row["channel"] == 0


def test_bit_text_to_bytes(spark):
    # Made-up bit texts, including a short tail, junk and an empty value.
    rows = [("101",), ("0000000100000010",), ("1111111101",), ("10x1",), ("",), (None,)]
    df = spark.createDataFrame(rows, "bits string")
    got = [r[0] for r in df.select(B.bit_text_to_bytes(F.col("bits"))).collect()]
    assert [None if g is None else bytes(g).hex() for g in got] == ["05", "0102", "ff01", None, None, None]


def test_unknown_letters_are_not_packed(spark):
    with pytest.raises(ValueError, match="unknown letters"):
        B.encode_records(spark.createDataFrame([(1, 2)], "x int, y int"), ["x", "y"], "HzH")
