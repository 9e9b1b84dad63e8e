"""Unicode character classes as a NumPy lookup table, for vectorized classification of text."""

import sys
import unicodedata

import numpy as np

# Maps each class to its Unicode general categories. Caseless letters are treated as lowercase.
CHARACTER_CLASSES = {
    "lower": "Ll Lm Lo",
    "upper": "Lu Lt",
    "mark": "Mn Mc Me",
    "digit": "Nd Nl No",
    "space": "Zs Zl Zp",
    "punctuation": "Pd Ps Pe Pi Pf Po",
    "symbol": "Pc Sm Sc Sk So",
    "other": "Cc Cf Cs Co Cn",
}
LOWER, UPPER, MARK, DIGIT, SPACE, PUNCTUATION, SYMBOL, OTHER = range(
    len(CHARACTER_CLASSES)
)


def class_table() -> np.ndarray:
    """Map each code point to its class. Tabs and line breaks are spaces; punctuation rare in prose is a symbol."""
    class_ids = {
        name: class_id
        for class_id, names in enumerate(CHARACTER_CLASSES.values())
        for name in names.split()
    }
    table = np.fromiter(
        map(
            class_ids.get,
            map(unicodedata.category, map(chr, range(sys.maxunicode + 1))),
        ),
        np.uint8,
    )
    table[to_code_points("\t\n\v\f\r")] = SPACE
    table[to_code_points("#%&*@\\{}")] = SYMBOL
    return table


def to_code_points(text: str) -> np.ndarray:
    """Convert text to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")
