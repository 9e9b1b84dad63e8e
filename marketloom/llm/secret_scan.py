"""Detect credentials in text using known patterns and a compression-based entropy check.

Generated secrets have high entropy, whereas names, paths and placeholders consist of common programming words or words
from the surrounding code. Each string in a sensitive context is therefore compressed with Zstandard, using a
dictionary of common identifiers and nearby text. It is reported if its compressed size is still most of its length.
"""

import re
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, chain

import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from marketloom.llm.columns import sanitized_text_column, with_row_udf_columns

PATTERN_KINDS = ("assign", "access", "hex")
NOVEL_KIND = "novel"

# Words commonly found in identifiers, paths and placeholders in code and configuration.
COMMON_IDENTIFIERS = tuple("""
    access account admin algorithm application args authentication authorization backend base bearer bucket builder
    cache callback certificate change client cloud code config configuration connection context cookie create
    credentials current data database decode default deploy development directory dummy encode encryption endpoint
    environ environment example expiration expired factory fetch field file format from generate getenv handler hash
    header here home host identifier identity index insert instance internal invalid json keys length load local
    localhost location login manager master message missing name none null options parameter params password path
    placeholder private process production profile properties provider public random read refresh replace request
    required reset response sample secrets secure security self server service session settings signature signing
    staging storage store string system temporary test this timeout token type update user username validate value
    variable vault verify version with your
    """.split())

_ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
_MIN_ASSIGNED_VALUE_LENGTH = 6
_ACCESS_KEY_PATTERN = re.compile("AKIA[A-Z0-9]{16,}")
_HEX_STRING_PATTERN = re.compile("[0-9a-f]{24,}")

_TOKEN_CHAR_PATTERN = "[A-Za-z0-9+/_.~!#$%^*-]"
# Text immediately preceding a sensitive string: a credential keyword, an HTTP auth scheme, or a URL username.
_SENSITIVE_CONTEXT_PATTERN = re.compile(
    r"""(?:(?:key|secret|token|pass|pwd|credential|signature|session|cookie|salt|auth(?!or(?!iz)))[\w.-]{0,24}
             ["'\]]{0,2}(?:\s*[:=(,>]{1,2}\s*|\x20is\x20|[\x20\t]+)["'`]?
         | (?:bearer|basic)\x20+
         | ://[^\s:/@]*:)\Z""",
    re.IGNORECASE | re.ASCII | re.VERBOSE,
)
_LOOKBEHIND_LENGTH = 64
# A password value: either a whole quoted string, or an unquoted token that stops at the next URL query parameter.
_NAMED_PASSWORD_PATTERN = re.compile(
    rf"""p(?:ass(?:word|wd|phrase|code)?|wd)(?:[\d_.-][\w.-]{{0,23}})?
         ["'\]]{{0,2}}(?:\s*+[:=(,>]{{1,2}}\s*+|\x20is\x20|[\x20\t]++)
         (?=(?P<quote>["'`])(?P<quoted>(?:(?!(?P=quote))[!-~])++)(?P=quote)
          | ["'`]?(?P<bare>(?:{_TOKEN_CHAR_PATTERN}|@|[&?](?!\w++=))++={{0,2}}))""",
    re.IGNORECASE | re.ASCII | re.VERBOSE,
)
# A password in a URL extends to the last @ before the host.
_URL_PASSWORD_PATTERN = re.compile(
    r"""://[^\s:/@]*+:(?P<bare>(?:(?![/"'`<>,])[!-~])+)@""", re.ASCII
)
# Words, dotted names and placeholders. At password length they are too short to compress and would be flagged.
_FALSE_POSITIVE_PATTERN = re.compile(
    r"[$~./]*+(?:(?:[A-Z]?[a-z]++|[A-Z]++)(?:[_./-]|[!?=]*+\Z))++|[$%]?[\[<{(]++[\w.-]++[\]>})]++s?"
)
# Token prefixes of widely used services.
_TOKEN_PREFIX_PATTERN = re.compile(
    r"gh[pousr]_|github_pat_|glpat-|[sr]k[_-]|xox[a-z]-|AIza|eyJ|hf_|npm_"
)
_PRIVATE_KEY_PATTERN = re.compile(
    r"PRIVATE KEY-----\s++([A-Za-z0-9+/=\r\n]{32,}[A-Za-z0-9+/=])"
)

_COMPRESSION_PARAMS = {
    "window_log": 15,
    "chain_log": 14,
    "hash_log": 13,
    "search_log": 4,
    "min_match": 3,
    "target_length": 64,
    "strategy": zstandard.STRATEGY_BTULTRA,
}


@dataclass(frozen=True)
class NoveltyDetector:
    """Flag a string as novel if it compresses to at least ``min_share`` bytes per character.

    The compression dictionary contains ``identifiers`` and ``context`` characters from each side of the string. Mixed
    case and digits compress poorly; single-case letters compress well even when random, so they are rarely flagged.

    Only strings of at least ``min_length`` characters are checked, or ``min_password_length`` for those that follow a
    password keyword or a URL username.
    """

    identifiers: Sequence[str] = COMMON_IDENTIFIERS
    context: int = 1024
    min_share: float = 0.85
    min_length: int = 16
    min_password_length: int = _MIN_ASSIGNED_VALUE_LENGTH

    def marginal_bytes(self, text: str, start: int, end: int) -> int:
        """Return the number of bytes that ``text[start:end]`` adds to a compressed frame.

        Other occurrences of the string are masked out of the dictionary, so a repeated secret is still detected.
        """
        candidate = text[start:end]
        margin = self.context + len(candidate)
        before, after = (
            side.replace(candidate, " " * len(candidate))
            for side in (text[max(start - margin, 0) : start], text[end : end + margin])
        )
        vocabulary = "_".join(self.identifiers)
        dict_content = " ".join(
            [
                vocabulary.title().replace("_", ""),
                vocabulary,
                before[-self.context :],
                after[: self.context],
            ]
        )
        if candidate.isupper():
            candidate, dict_content = candidate.lower(), dict_content.lower()
        dictionary = zstandard.ZstdCompressionDict(
            dict_content.encode(), zstandard.DICT_TYPE_RAWCONTENT
        )
        compressor = zstandard.ZstdCompressor(
            dict_data=dictionary,
            compression_params=zstandard.ZstdCompressionParameters(
                **_COMPRESSION_PARAMS
            ),
        )
        # Reversed identifiers match nothing, but absorb the frame overhead and prime the coder's letter frequencies.
        prefix = f"{' '.join(self.identifiers)[::-1]} "
        return len(compressor.compress(f"{prefix}{candidate}".encode())) - len(
            compressor.compress(prefix.encode())
        )

    def is_novel(self, text: str, start: int, end: int) -> bool:
        """Return whether the string compresses poorly. For long strings the threshold is just over 4 bits per char."""
        length = end - start
        return self.marginal_bytes(text, start, end) >= min(
            self.min_share * length, 16 + length / 2
        )


def with_secrets(
    docs: DataFrame,
    novelty: NoveltyDetector = NoveltyDetector(),
    whole_assignments: bool = False,
) -> DataFrame:
    """Add a ``secrets`` array of ``kind``, ``start`` and ``end`` (zero-based code point offsets, end exclusive).

    The kinds are ``assign`` (a value assigned to a password, secret, token or API key), ``access`` (a cloud access key
    ID), ``hex`` (24 or more hex digits) and ``novel`` (an incompressible string in a sensitive context that is not
    contained in a span of another kind). Spans are sorted by start, then by kind in the order above, and may overlap.
    Null and empty texts have no spans. No shuffle is required.

    With ``whole_assignments``, ``assign`` spans start at the key name instead of the value.
    """
    schema = "secrets array<struct<kind: string, start: bigint, end: bigint>>"
    return with_row_udf_columns(
        docs,
        schema,
        lambda text: (find_secrets(text, novelty, whole_assignments),),
        sanitized_text_column(),
    )


def redact_secrets(
    docs: DataFrame,
    mask: str = "[REDACTED]",
    novelty: NoveltyDetector = NoveltyDetector(),
) -> DataFrame:
    """Replace each contiguous range of secrets in ``text`` with ``mask``, and add the secret count as ``n_secrets``.

    Texts without secrets, including nulls, are left unchanged.
    """
    masked_col = "masked" + "_" * max(map(len, docs.columns))
    scanned = with_row_udf_columns(
        docs,
        f"n_secrets bigint, {masked_col} string",
        partial(_redact_text, mask, novelty),
        sanitized_text_column(),
    )
    return scanned.withColumn("text", coalesce(masked_col, "text")).drop(masked_col)


def find_secrets(
    text: str,
    novelty: NoveltyDetector = NoveltyDetector(),
    whole_assignments: bool = False,
) -> list[tuple[str, int, int]]:
    """Return ``(kind, start, end)`` for each secret in a single text."""
    group = 0 if whole_assignments else 2
    spans = [
        ("assign", *match.span(group))
        for match in _ASSIGNMENT_PATTERN.finditer(text)
        if len(match[2]) >= _MIN_ASSIGNED_VALUE_LENGTH
    ]
    spans += [("access", *match.span()) for match in _ACCESS_KEY_PATTERN.finditer(text)]
    spans += [("hex", *match.span()) for match in _HEX_STRING_PATTERN.finditer(text)]
    spans.sort(key=lambda span: span[1])

    starts = [span[1] for span in spans]
    max_ends = list(accumulate((span[2] for span in spans), max, initial=0))
    last_novel_end = 0
    for start, end in sorted(
        set(_find_sensitive_spans(text, novelty)), key=lambda span: (span[0], -span[1])
    ):
        if max(
            max_ends[bisect_right(starts, start)], last_novel_end
        ) < end and novelty.is_novel(text, start, end):
            spans.append((NOVEL_KIND, start, end))
            last_novel_end = end
    return sorted(spans, key=lambda span: span[1])


def _find_sensitive_spans(
    text: str, novelty: NoveltyDetector
) -> Iterator[tuple[int, int]]:
    for match in re.finditer(
        rf"{_TOKEN_CHAR_PATTERN}{{{novelty.min_length},}}={{0,2}}", text
    ):
        start = match.start()
        length = len(match[0].rstrip("."))
        is_sensitive = _TOKEN_PREFIX_PATTERN.match(
            text, start
        ) or _SENSITIVE_CONTEXT_PATTERN.search(text, start - _LOOKBEHIND_LENGTH, start)
        if is_sensitive and length >= novelty.min_length:
            yield start, start + length
    for match in chain(
        _NAMED_PASSWORD_PATTERN.finditer(text), _URL_PASSWORD_PATTERN.finditer(text)
    ):
        start = match.start(match.lastgroup)
        password = match["bare"].rstrip(".") if match["bare"] else match["quoted"]
        if len(
            password
        ) >= novelty.min_password_length and not _FALSE_POSITIVE_PATTERN.fullmatch(
            password
        ):
            yield start, start + len(password)
    for match in _PRIVATE_KEY_PATTERN.finditer(text):
        yield match.span(1)


def _redact_text(
    mask: str, novelty: NoveltyDetector, text: str
) -> tuple[int, str | None]:
    spans = find_secrets(text, novelty)
    clean_parts = []
    cursor = 0
    for _, start, end in spans:
        if start > cursor or not clean_parts:
            clean_parts.append(text[cursor:start])
        cursor = max(cursor, end)
    return len(spans), mask.join([*clean_parts, text[cursor:]]) if spans else None
