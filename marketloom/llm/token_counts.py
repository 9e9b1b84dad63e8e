"""Token counting with a unigram vocabulary, using a Viterbi search that does not materialize the tokens.

An Aho-Corasick automaton finds every vocabulary piece in a text. The search stores only the best score and its token
count at each position, so it needs no lattice or backtracking.
"""

import os
import re
from dataclasses import dataclass
from heapq import merge
from operator import itemgetter

import ahocorasick
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import DataFrame

from marketloom.llm.columns import sanitized_text_column, with_row_udf_columns

DEFAULT_VOCABULARY = "piece_bpe_32k.model"

# Subtracted from the lowest piece score to get the score of an unknown character.
_UNKNOWN_PENALTY = 10.0
# Matches a word with its leading SentencePiece space markers, or a run of markers alone.
_MARKED_WORD_PATTERN = re.compile("▁*[^▁]+|▁+")
_CROSS_WORD_PATTERN = re.compile("[^▁]▁")
_WORD_CACHE_SIZE = 400_000
_MAX_CACHED_WORD_LENGTH = 40


@dataclass(frozen=True)
class UnigramVocabulary:
    """Vocabulary pieces and their log-probabilities.

    With ``byte_fallback``, an unknown character counts as one token per byte. Otherwise, consecutive unknown
    characters count as a single token.
    """

    scores: dict[str, float]
    byte_fallback: bool = True

    @classmethod
    def from_sentencepiece(cls, path: str | None = None) -> "UnigramVocabulary":
        """Load the non-special pieces and scores of a SentencePiece model, by default the one in ``TOKENIZER_DIR``.

        The model is treated as unigram even if it was trained as BPE, so counts may differ from the BPE tokenizer's.
        """
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        normal_ids = (
            piece_id
            for piece_id in ids
            if not any(check(piece_id) for check in special_checks)
        )
        scores = {
            model.id_to_piece(piece_id): model.get_score(piece_id)
            for piece_id in normal_ids
        }
        return cls(scores, byte_fallback=any(map(model.is_byte, ids)))


def with_token_count(
    docs: DataFrame, vocabulary: UnigramVocabulary | None = None
) -> DataFrame:
    """Add ``n_tokens``, the number of tokens in the text's best segmentation, excluding BOS and EOS tokens.

    Spaces are replaced with ``▁`` and one is prepended; no other normalisation is applied. Null or empty text has
    zero tokens. Ties are broken in favour of the longer final piece, matching the ``tokenizers`` library's Unigram
    model. Does not shuffle.
    """
    vocabulary = vocabulary or UnigramVocabulary.from_sentencepiece()
    broadcast_vocabulary = docs.sparkSession.sparkContext.broadcast(
        compile_vocabulary(vocabulary)
    )
    return with_row_udf_columns(
        docs,
        "n_tokens bigint",
        _LazyPieceCounter(broadcast_vocabulary),
        sanitized_text_column(),
    )


def compile_vocabulary(vocabulary: UnigramVocabulary) -> dict:
    """Build the ``PieceCounter`` constructor arguments as plain values that can be broadcast."""
    automaton = ahocorasick.Automaton()
    for piece, score in vocabulary.scores.items():
        automaton.add_word(piece, (len(piece), float(score), 1))
    automaton.make_automaton()
    characters = frozenset(piece for piece in vocabulary.scores if len(piece) == 1)
    return {
        "automaton": automaton,
        "characters": characters,
        "unknown_score": min(vocabulary.scores.values()) - _UNKNOWN_PENALTY,
        "byte_fallback": vocabulary.byte_fallback,
        "by_word": "▁" in characters
        and not any(map(_CROSS_WORD_PATTERN.search, vocabulary.scores)),
    }


@dataclass
class PieceCounter(dict):
    """Token counter. If no piece crosses a word boundary, it counts word by word and caches recent results."""

    automaton: ahocorasick.Automaton
    characters: frozenset[str]
    unknown_score: float
    byte_fallback: bool
    by_word: bool

    def count(self, text: str) -> int:
        """Return the number of tokens in ``text``."""
        if not text:
            return 0
        normalised = "▁" + text.replace(" ", "▁")
        return (
            sum(map(self.__getitem__, _MARKED_WORD_PATTERN.findall(normalised)))
            if self.by_word
            else self._viterbi(normalised)
        )

    def __missing__(self, word: str) -> int:
        count = self._viterbi(word)
        if len(self) >= _WORD_CACHE_SIZE:
            self.clear()
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            self[word] = count
        return count

    def _viterbi(self, text: str) -> int:
        """Return the token count of the highest-scoring segmentation.

        Matches are ordered by end position, then longest first with unknowns last. On a tie, the earlier match is kept.
        """
        matches = self.automaton.iter(text)
        if not self.characters.issuperset(text):
            unknown = (
                (end, (1, self.unknown_score, 0))
                for end, char in enumerate(text)
                if char not in self.characters
            )
            matches = merge(matches, unknown, key=itemgetter(0))

        # Index -1 holds the initial state, before the first character.
        best_scores = [float("-inf")] * len(text) + [0.0]
        counts = [0] * (len(text) + 1)
        last_unknown_end = None
        for end, (length, score, num_tokens) in matches:
            score += best_scores[end - length]
            if score > best_scores[end]:
                if not num_tokens:
                    num_tokens = (
                        len(text[end].encode())
                        if self.byte_fallback
                        else int(last_unknown_end != end - 1)
                    )
                    last_unknown_end = end
                best_scores[end], counts[end] = score, counts[end - length] + num_tokens
        return counts[len(text) - 1]


@dataclass
class _LazyPieceCounter:
    """Creates its ``PieceCounter`` on first use, so only the broadcast handle is serialized with each task."""

    shared: Broadcast
    counter: PieceCounter | None = None

    def __call__(self, text: str) -> tuple[int]:
        if self.counter is None:
            self.counter = PieceCounter(**self.shared.value)
        return (self.counter.count(text),)
