"""Format-preserving encryption of strings and integer arrays, using built-in Spark expressions.

This is an alternating Feistel network over mixed radices: each round adds a SHA-256 keystream,
derived from the key and one half of the symbols, to the other half. Every round is invertible, so
the cipher is a bijection within a format. See Bellare et al., "Format-Preserving Encryption"
(2009).
"""

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    concat_ws,
    conv,
    instr,
    length,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    sha2,
    split,
    struct,
    substr,
    transform,
    upper,
    when,
    zip_with,
)

from tieout.llm.corpus import let

_ROUNDS = 10


@dataclass(frozen=True)
class FeistelCipher:
    """A permutation defined by ``key`` and ``tweak``. Set ``inverse`` to decrypt."""

    key: str
    tweak: str
    inverse: bool = False

    def permute(self, symbols: Column, radices: Column) -> Column:
        """Encrypt or decrypt an array of integers, keeping each in its range ``[0, radix)``."""
        subkey = hashlib.sha256(f"{self.tweak}:{self.key}".encode()).hexdigest()
        rounds = list(range(_ROUNDS))
        sign = -1 if self.inverse else 1

        def run_rounds(moduli: Column) -> Column:
            def apply_round(state: Column, round_index: Column) -> Column:
                def apply_keystream(seed: Column) -> Column:
                    def shift_symbol(symbol: Column, position: Column) -> Column:
                        keystream = sha2(concat_ws(":", seed, position), 256).substr(
                            1, 15
                        )
                        offset = sign * conv(keystream, 16, 10).cast("long")
                        shifted = pmod(symbol + offset, moduli[position])
                        return when(
                            (position + round_index) % 2 == 0, shifted
                        ).otherwise(symbol)

                    return transform(state, shift_symbol)

                fixed_half = F.filter(
                    state, lambda _, position: (position + round_index) % 2 == 1
                )
                round_inputs = (
                    round_index,
                    moduli.cast("string"),
                    fixed_half.cast("string"),
                )
                return let(
                    sha2(concat_ws(":", lit(subkey), *round_inputs), 256),
                    apply_keystream,
                )

            return aggregate(
                lit(rounds[::sign]), symbols.cast("array<long>"), apply_round
            )

        return let(radices, run_rounds)

    def scramble(self, value: Column, alphabets: Sequence[str]) -> Column:
        """Encrypt or decrypt the characters that belong to one of the lower-case ``alphabets``.

        Each character stays in its alphabet and keeps its case. All other characters are left in
        place. Neither they nor the case affect the permutation.
        """
        alphabet_chars = "".join(alphabets)
        char_pattern = f"[{alphabet_chars}{alphabet_chars.upper()}]"

        def tag_with_alphabet(char: Column) -> Column:
            alphabet = F.filter(
                lit(list(alphabets)), lambda x: x.contains(lower(char))
            )[0]
            return struct(char.alias("char"), alphabet.alias("alphabet"))

        def symbol_to_char(token: Column, symbol: Column) -> Column:
            char = substr(token.alphabet, (symbol + 1).cast("int"), lit(1))
            return when(token.char == lower(token.char), char).otherwise(upper(char))

        def permute_tokens(tokens: Column) -> Column:
            symbols = transform(
                tokens, lambda token: instr(token.alphabet, lower(token.char)) - 1
            )
            radices = transform(tokens, lambda token: length(token.alphabet))
            return zip_with(tokens, self.permute(symbols, radices), symbol_to_char)

        tokens = transform(
            regexp_extract_all(value, lit(char_pattern), 0), tag_with_alphabet
        )
        return interleave(split(value, char_pattern), let(tokens, permute_tokens))


def interleave(parts: Column, separators: Column) -> Column:
    """Rejoin the ``parts`` of a split string, inserting ``separators`` at the split points."""
    return array_join(zip_with(parts, separators, lambda a, b: concat_ws("", a, b)), "")
