"""String helpers for trimming, key normalization and templating."""

from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from string import Formatter

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import btrim, col, concat, lit, lower, regexp_replace, when

# All Unicode whitespace characters. The ideographic space, U+3000, has the highest code point.
WHITESPACE = "".join(
    character for character in map(chr, range(0x3001)) if character.isspace()
)

# Matches where a key needs an underscore: a capitalized word plus the space separating it from the previous word,
# any other capitalized word that is neither first nor preceded by an underscore, or a non-word character.
# The leading lookahead is an optimization that skips lowercase letters.
_KEY_BOUNDARY_PATTERN = (
    r"(?=[^a-z])(?: (?<=[\p{L}\p{N}_] )([A-Z][a-z])|(?<=[^_])([A-Z][a-z])|\W)"
)


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace. Spark's ``trim`` removes only ASCII spaces."""
    return btrim(text, lit(WHITESPACE))


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return when(text != "", text)


def snake_case(label: Column) -> Column:
    """The key of a line item or JSON member: ``Total Revenue`` and ``totalRevenue`` give ``total_revenue``.

    Acronyms are not split (``trailingPE`` gives ``trailingpe``) and runs of underscores stay, so that labels that
    differ in their punctuation keep different keys.
    """
    return lower(regexp_replace(label, _KEY_BOUNDARY_PATTERN, "_$1$2"))


def slug(label: Column) -> Column:
    """The key of a page label: ``PE Ratio (TTM)`` gives ``pe_ratio_ttm``, and mere symbols give ''."""
    return btrim(regexp_replace(lower(label), "[^a-z0-9]+", "_"), lit("_"))


def fill_template(template: str, **values: Column) -> Column:
    """Replace each ``{name}`` placeholder with the matching column cast to a string, without encoding it."""
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        parts.append(lit(literal))
        if name is None:
            continue
        if name not in values:
            raise ValueError(
                f"unknown placeholder {{{name}}}; the template may use {', '.join(values)}"
            )
        parts.append(values[name].cast("string"))
    return concat(*parts)


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, so that it may contain dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Return the column with this literal name, without interpreting dots or backticks."""
    return col(quoted(name))


def spellings(upper: str, most: int | None = None) -> Iterator[str]:
    """Yield every string that uppercases to ``upper``, optionally truncated to the first ``most`` characters.

    Includes Unicode special cases such as long s (U+017F) for ``S`` and sharp s (U+00DF) for ``SS``.
    """
    if not upper or most == 0:
        yield ""
        return
    for length in range(1, min(len(upper), 3) + 1):
        first_chars = [upper[0]] * (length == 1) + _build_inverse_uppercase_map().get(
            upper[:length], []
        )
        yield from (
            first + rest
            for first in first_chars
            for rest in spellings(upper[length:], most and most - 1)
        )


def iter_prefix_case_variants(upper: str) -> Iterator[str]:
    """Yield every possible prefix of a string whose uppercase form starts with ``upper``.

    For ``AS``, this includes ``a`` followed by sharp s (U+00DF).
    """
    yield from spellings(upper)
    for split_index in range(len(upper)):
        for expansion, characters in _build_inverse_uppercase_map().items():
            if len(expansion) > len(upper) - split_index and expansion.startswith(
                upper[split_index:]
            ):
                yield from (
                    prefix + last_char
                    for prefix in spellings(upper[:split_index])
                    for last_char in characters
                )


@cache
def _build_inverse_uppercase_map() -> dict[str, list[str]]:
    """Map each uppercase form to the other characters that produce it. All are in the first two Unicode planes."""
    inverse_map = defaultdict(list)
    all_chars = np.arange(0x20000, dtype="<u4").tobytes().decode("utf-32-le", "ignore")
    blocks = (all_chars[start : start + 256] for start in range(0, len(all_chars), 256))
    for character in "".join(block for block in blocks if block.upper() != block):
        if character.upper() != character:
            inverse_map[character.upper()].append(character)
    return inverse_map
