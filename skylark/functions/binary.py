"""Column expressions that read and write packed binary records.

Everything here builds plain Spark column expressions (``substring``, ``hex``,
``conv``, shifts), so decoding stays inside whole-stage code generation and
runs wherever the rows already are: no Python per row, no shuffle.

A *layout* is a string of struct letters. Field offsets are fixed when the
expression is built, not per record.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Struct letters and their widths in bytes. ``c``, ``b`` and ``B`` are all read
# as unsigned single bytes; upper-case wider letters are unsigned.
LETTER_WIDTHS = {
    "c": 1, "b": 1, "B": 1,
    "h": 2, "H": 2,
    "i": 4, "I": 4, "l": 4, "L": 4,
    "q": 8, "Q": 8,
}
SIGNED_LETTERS = {"h", "i", "l", "q"}


@dataclass(frozen=True)
class Field:
    name: str
    letter: str
    offset: int

    @property
    def width(self) -> int:
        return LETTER_WIDTHS[self.letter]

    @property
    def end(self) -> int:
        return self.offset + self.width


def parse_layout(layout: str, names: list[str] | None = None, start: int = 0) -> list[Field]:
    """Turn a layout string into fields with fixed byte offsets.

    Characters that are not struct letters (digits, ``<``, ``>``, unknown
    letters) consume nothing and produce no field. An empty layout, or one with
    no letter at all, is refused up front.
    """
    letters = [ch for ch in (layout or "") if ch in LETTER_WIDTHS]
    if not letters:
        raise ValueError(f"layout {layout!r} has no struct letter")
    if names is None:
        names = [f"f{i}" for i in range(len(letters))]
    if len(names) != len(letters):
        raise ValueError(f"layout {layout!r} has {len(letters)} fields, got {len(names)} names")
    fields, offset = [], start
    for name, letter in zip(names, letters):
        fields.append(Field(name, letter, offset))
        offset += LETTER_WIDTHS[letter]
    return fields


def layout_size(layout: str) -> int:
    return sum(f.width for f in parse_layout(layout))


def _byte_hex(hex_col: Column, offset: int) -> Column:
    """Two hex digits of the byte at ``offset`` from an upper-case hex string."""
    return F.substring(hex_col, 2 * offset + 1, 2)


def field_hex(hex_col: Column, offset: int, width: int, endian: str = "little") -> Column:
    """Hex digits of a field, most significant byte first."""
    if endian == "big":
        return F.substring(hex_col, 2 * offset + 1, 2 * width)
    if endian != "little":
        raise ValueError(f"endian must be 'little' or 'big', got {endian!r}")
    return F.concat(*[_byte_hex(hex_col, offset + i) for i in reversed(range(width))])


def _sign_extend(unsigned: Column, bits: int) -> Column:
    shift = 64 - bits
    return F.shiftright(F.shiftleft(unsigned, shift), shift)


def field_value(hex_col: Column, field: Field, endian: str = "little") -> Column:
    """Typed value of one field read from the hex text of a record.

    Types: 1-byte letters give ``smallint``; ``h``/``H`` give ``int``;
    ``i``/``I``/``l``/``L``/``q`` give ``bigint``; ``Q`` gives ``decimal(20,0)``
    so the full unsigned range is exact.
    """
    h = field_hex(hex_col, field.offset, field.width, endian)
    letter, width = field.letter, field.width
    if letter == "Q":
        return F.conv(h, 16, 10).cast("decimal(20,0)")
    if letter == "q":
        return F.conv(h, 16, -10).cast("bigint")
    unsigned = F.conv(h, 16, 10).cast("bigint")
    if width == 1:
        return unsigned.cast("smallint")
    value = _sign_extend(unsigned, 8 * width) if letter in SIGNED_LETTERS else unsigned
    return value.cast("int") if width == 2 else value


def unpack(binary: Column, layout: str, names: list[str] | None = None,
           endian: str = "little", start: int = 0, hex_col: Column | None = None) -> dict[str, Column]:
    """Columns for every field of ``layout``; a field past the end of the input is null.

    Pass ``hex_col`` (``hex(binary)`` computed once in an earlier projection)
    when several layouts read the same bytes.
    """
    hx = F.hex(binary) if hex_col is None else hex_col
    length = F.length(binary)
    out = {}
    for field in parse_layout(layout, names, start):
        out[field.name] = F.when(length >= field.end, field_value(hx, field, endian))
    return out


def unpack_check(binary: Column, layout: str, start: int = 0) -> Column:
    """Why a record does not fit ``layout``: null when it holds every field,
    ``'partial'`` when it ends between fields, ``'truncated'`` when it ends inside one."""
    fields = parse_layout(layout, None, start)
    ends = {f.end for f in fields} | {start}
    length = F.length(binary)
    total = fields[-1].end
    boundary = F.lit(False)
    for e in sorted(ends):
        boundary = boundary | (length == e)
    return (F.when(binary.isNull(), F.lit("null"))
            .when(length >= total, F.lit(None).cast("string"))
            .when(boundary, F.lit("partial"))
            .otherwise(F.lit("truncated")))


def _int_text(value: Column) -> Column:
    """Decimal text of an integral value, or null when the value is not an integer."""
    as_dec = value.cast("string")
    return F.when(as_dec.rlike(r"^-?[0-9]+$"), as_dec)


def pack_field(value: Column, letter: str, endian: str = "little") -> Column:
    """Bytes of one field. Too-wide values keep their low bytes; a value that is
    not an integer, or lies beyond int32 (1- and 2-byte fields) or the 64-bit
    range (wider fields), gives null."""
    width = LETTER_WIDTHS[letter]
    text = _int_text(value)
    dec = text.cast("decimal(38,0)")
    lo, hi = (-(2 ** 31), 2 ** 31 - 1) if width <= 2 else (-(2 ** 63), 2 ** 64 - 1)
    in_range = dec.between(F.lit(str(lo)).cast("decimal(38,0)"), F.lit(str(hi)).cast("decimal(38,0)"))
    # conv(…, 10, 16) reads negatives as 64-bit two's complement.
    hex16 = F.lpad(F.conv(text, 10, 16), 16, "0")
    low = F.substring(hex16, 17 - 2 * width, 2 * width)
    if endian == "little":
        low = F.concat(*[F.substring(low, 2 * (width - 1 - i) + 1, 2) for i in range(width)])
    elif endian != "big":
        raise ValueError(f"endian must be 'little' or 'big', got {endian!r}")
    return F.when(in_range, F.unhex(low))


def pack(values: list[Column], layout: str, endian: str = "little") -> Column:
    """Binary record of ``values`` in ``layout``; null when any value can't be packed
    or when there are fewer values than fields. Surplus values are ignored. A
    letter that names no type is refused: its value could not be written."""
    if unknown := [ch for ch in layout or "" if ch.isalpha() and ch not in LETTER_WIDTHS]:
        raise ValueError(f"layout {layout!r} has unknown letters {unknown}")
    fields = parse_layout(layout)
    if len(values) < len(fields):
        return F.lit(None).cast("binary")
    return F.concat(*[pack_field(v, f.letter, endian) for v, f in zip(values, fields)])


def status_fields(binary: Column, n_bytes: int, spec: list[tuple[str, int]],
                  offset: int = 0) -> dict[str, Column]:
    """Named bit fields of ``n_bytes`` status bytes.

    Bits are numbered most significant first over the bytes in wire order
    (byte 0 first), whatever the byte order of the integers around them.
    """
    total = 8 * n_bytes
    word = F.conv(F.hex(F.substring(binary, offset + 1, n_bytes)), 16, 10).cast("bigint")
    out, pos = {}, 0
    for name, width in spec:
        if pos + width > total:
            raise ValueError(f"bit field {name} runs past {total} bits")
        shift = total - pos - width
        out[name] = F.shiftright(word, shift).bitwiseAND((1 << width) - 1).cast("int")
        pos += width
    return out


def bit_text_chunks(bits: Column) -> Column:
    """Chunks of eight characters from the left; a shorter tail is its own chunk.
    Null when the text is null, empty or holds anything but ``0`` and ``1``."""
    return F.when(bits.rlike("^[01]+$"), F.regexp_extract_all(bits, F.lit("[01]{1,8}"), 0))


def bit_text_to_bytes(bits: Column) -> Column:
    """Bytes of a bit text, eight characters per byte (``'101'`` is ``0x05``)."""
    chunks = bit_text_chunks(bits)
    hex_bytes = F.transform(chunks, lambda c: F.lpad(F.conv(c, 2, 16), 2, "0"))
    return F.unhex(F.array_join(hex_bytes, ""))


def unsigned_big_endian(chunks: Column) -> Column:
    """Unsigned big-endian value of byte chunks as ``double`` (exact to 2^53)."""
    return F.aggregate(chunks, F.lit(0.0),
                       lambda acc, c: acc * F.lit(256.0) + F.conv(c, 2, 10).cast("double"))


def decode_records(df, column: str, layout: str, names: list[str] | None = None,
                   endian: str = "little", reject_col: str = "reject_reason"):
    """``df`` with one typed column per field of ``layout`` read from the binary
    ``column``, and ``reject_col`` set to ``'truncated'`` for records that end
    inside a field (their fields are null). A record ending between fields
    keeps the fields it holds; the rest are null."""
    hex_name = f"_{column}_hex"
    fields = unpack(F.col(column), layout, names, endian, hex_col=F.col(hex_name))
    check = unpack_check(F.col(column), layout)
    truncated = check == "truncated"
    out = df.withColumn(hex_name, F.hex(column)).select(
        "*", *[F.when(~F.coalesce(truncated, F.lit(False)), c).alias(n) for n, c in fields.items()],
        F.when(truncated, F.lit("truncated")).alias(reject_col))
    return out.drop(hex_name)


def encode_records(df, columns: list[str], layout: str, endian: str = "little", out: str = "record"):
    """``df`` with ``out`` holding ``columns`` packed in ``layout`` (null when a
    value cannot be packed)."""
    return df.withColumn(out, pack([F.col(c) for c in columns], layout, endian))
