"""A keyed, format-preserving permutation implemented as a column expression.

A value is an array of symbols, each with a `code` in the range `[low, low + radix)`. Symbols at
even and odd indices form the two halves of a Feistel network: each round adds a keyed hash of one
half to the other, modulo the radix. Every round is invertible, so distinct inputs never collide
(Bellare, Ristenpart, Rogaway and Stegers, SAC 2009).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.llm.columns import let

ROUNDS = 12


def make_symbol(code: Column, low: Column | int, radix: Column | int) -> Column:
    fields = {"code": code, "low": F.lit(low), "radix": F.lit(radix)}
    return F.struct(*(value.cast("long").alias(name) for name, value in fields.items()))


def make_symbol_in_ranges(code: Column, ranges: Sequence[tuple[int, int]]) -> Column:
    """Build a symbol that is permuted within the inclusive range containing `code`.

    Codes outside all ranges are left unchanged by the permutation.
    """
    candidates = (
        F.when(code.between(low, high), make_symbol(code, low, high - low + 1))
        for low, high in ranges
    )
    return F.coalesce(*candidates, make_symbol(code, code, 1))


def permute(symbols: Column, key: Column) -> Column:
    """Apply the Feistel network to `symbols` and return the permuted codes."""

    def apply_round(state: Column, round_number: Column) -> Column:
        def is_target_half(index: Column) -> Column:
            return (index + round_number) % 2 == 0

        def shift_symbol(symbol: Column, index: Column, digest: Column) -> Column:
            shift = F.when(
                is_target_half(index), F.pmod(F.xxhash64(digest, index), symbol.radix)
            ).otherwise(0)
            return symbol.withField(
                "code", symbol.low + (symbol.code - symbol.low + shift) % symbol.radix
            )

        source_half = F.filter(state, lambda _, index: ~is_target_half(index))
        offsets = F.transform(
            source_half, lambda symbol: (symbol.code - symbol.low).cast("string")
        )
        digest = F.sha2(
            F.concat_ws(":", key, round_number, F.size(state), offsets, key), 256
        )
        return let(
            digest,
            lambda digest: F.transform(state, lambda s, i: shift_symbol(s, i, digest)),
        )

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), symbols, apply_round).code


def permute_characters(text: Column, alphabets: Sequence[str], key: Column) -> Column:
    """Permute each character within its alphabet, given by its first and last Latin-1 character."""
    ranges = [(ord(first), ord(last)) for first, last in alphabets]

    def permute_char_array(chars: Column) -> Column:
        symbols = F.transform(
            chars, lambda char: make_symbol_in_ranges(F.ascii(char), ranges)
        )
        return F.zip_with(
            chars,
            permute(symbols, key),
            lambda char, code: F.when(code < 256, F.char(code)).otherwise(char),
        )

    return F.array_join(let(F.split(text, ""), permute_char_array), "")
