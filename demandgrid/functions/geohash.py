"""Geohashes as integer arithmetic.

Six characters make a *word* of 30 bits, in which the bits of a longitude index ``x`` and a
latitude index ``y`` alternate. A *cell* is a geohash of exactly one word, so the cells form a
square grid on which neighbours and distances are plain sums. A longer geohash is a sequence of
words, each of which subdivides the box of the words before it.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The geohash digits, and the digits with which ``conv`` writes base 32.
ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"
_BASE_32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV"

# Every character whose lower case is a digit. That of the Kelvin sign is a plain k.
_CASE_INSENSITIVE_DIGIT = f"[{ALPHABET}{ALPHABET.upper()}\N{KELVIN SIGN}]"

CELL_LENGTH = 6
AXIS_BITS = 15
GRID_SIZE = 2**AXIS_BITS
CELL_PATTERN = rf"\A[{ALPHABET}]{{{CELL_LENGTH}}}\z"

# The lowest bit of each index in a word.
_X_BIT, _Y_BIT = 1, 0

# Masks that select alternate runs of 1, 2, 4, 8 and 16 bits.
_DEINTERLEAVE_MASKS = (0x55555555, 0x33333333, 0x0F0F0F0F, 0x00FF00FF, 0x0000FFFF)

# The digit 11000: appended to a geohash, it names the box whose corner is that geohash's centre.
_CENTRE_DIGIT = "s"


def is_valid(geohash: Column) -> Column:
    """Whether the text, in any case, is a geohash of some length. False for null."""
    return geohash.rlike(rf"\A{_CASE_INSENSITIVE_DIGIT}++\z").eqNullSafe(True)


def is_cell(geohash: Column) -> Column:
    """Whether the text, in any case, names a cell."""
    return geohash.rlike(rf"\A{_CASE_INSENSITIVE_DIGIT}{{{CELL_LENGTH}}}\z")


def _code_sql(word: str) -> str:
    return f"BIGINT(conv(translate({word}, '{ALPHABET}', '{_BASE_32}'), 32, 10))"


def _index_sql(code: str, first_bit: int) -> str:
    """Every second bit of a word's code, packed together."""
    packed = f"(shiftright({code}, {first_bit}) & {_DEINTERLEAVE_MASKS[0]})"
    for step, mask in enumerate(_DEINTERLEAVE_MASKS[1:]):
        gap = 2**step
        # The runs do not overlap when shifted, so this product is ``packed | packed >> gap``
        # without repeating ``packed`` in the expression.
        packed = f"(shiftright({packed} * {2**gap + 1}, {gap}) & {mask})"
    return packed


def decode_cell(geohash: str) -> Column:
    """The 30 bits of the valid, lower-case geohash in a column; null if it is not a cell."""
    return F.expr(
        f"IF(octet_length({geohash}) = {CELL_LENGTH}, {_code_sql(geohash)}, NULL)"
    )


def grid_position(code: str) -> tuple[Column, Column]:
    """``x`` and ``y`` of the cell whose :func:`cell_code` is in a column."""
    return F.expr(_index_sql(code, _X_BIT)), F.expr(_index_sql(code, _Y_BIT))


def _spread_bits(index: Column) -> Column:
    # Binary digits read in base 4 land on every second bit.
    return F.conv(F.bin(index), 4, 10).cast("long")


def encode_cell(x: Column, y: Column) -> Column:
    """The cell at a grid position."""
    digits = F.conv((_spread_bits(x) * 2 + _spread_bits(y)).cast("string"), 10, 32)
    return F.translate(F.lpad(digits, CELL_LENGTH, "0"), _BASE_32, ALPHABET)


def centre(geohash: str, code: str) -> tuple[Column, Column]:
    """Latitude and longitude of the centre of the valid, lower-case geohash in a column.

    The column ``code`` holds its :func:`cell_code`, which spares cells the splitting into words.
    """
    padded = f"concat({geohash}, '{_CENTRE_DIGIT.ljust(CELL_LENGTH, '0')}')"
    finest_first = f"reverse(regexp_extract_all({padded}, '.{{{CELL_LENGTH}}}', 0))"

    def degrees(first_bit: int, extent: int) -> Column:
        of_cell = f"({_index_sql(code, first_bit)} + 0.5D) / {GRID_SIZE}"
        of_word = _index_sql(_code_sql("word"), first_bit)
        step = f"(finer, word) -> ({of_word} + finer) / {GRID_SIZE}"
        share = f"coalesce({of_cell}, aggregate({finest_first}, 0D, {step}))"
        return F.expr(f"{share} * {extent} - {extent // 2}")

    return degrees(_Y_BIT, 180), degrees(_X_BIT, 360)
