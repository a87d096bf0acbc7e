"""The lexicon and the dense features by which toxicity is judged."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.llm.characters import (
    CAPITAL,
    PUNCTUATION,
    TokenizedTexts,
    code_points,
    classify_chars,
    tokenize_words,
)
from starcast.llm.tasks import map_batches, chunk_slices, run_starts

# Insults that count even if no labelled text has them: English, German, French and Spanish.
INSULTS = """
    asshole bastard bitch cretin dumbass idiot idiots imbecile moron morons scumbag
    arschloch dummkopf vollidiot wichser  abruti connard crétin imbécile salaud
    cabrón estúpido gilipollas idiota imbécil pendejo
""".split()

# Second-person pronouns of the same languages.
SECOND_PERSON_PRONOUNS = """
    you your yours yourself u ur  du dich dir dein deine euch  tu toi tes vous votre
    tú tus usted ustedes vosotros
""".split()

# Signs written in place of a letter, and that letter. A star may be any.
_LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "@": "a",
    "$": "s",
    "!": "i",
}
_DEOBFUSCATION_TABLE = np.array(
    [ord((_LEETSPEAK_MAP | {"*": "*"}).get(chr(c), "\0")) for c in range(128)], "u4"
)

_STEM_LENGTHS = (3, 4, 5, 6, 7)
_WEAK, _FAIR, _STRONG = 0.2, 0.4, 0.6
_CONFIDENCE_Z = 1.96
_PROXIMITY_WINDOW_WORDS = 5
_BURST_WINDOW_WORDS = 50
_PASSAGE_BYTES = 24
_SKETCH_SIZE = 9
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Lexicon:
    """Words and stems typical of toxic texts, with their strengths from 0 to 1.

    ``strengths`` has a row per term and a last one of zeros. Its columns hold the strength without
    one clean text, without one toxic text, and as counted. A training text reads the column that
    leaves itself out, so the trees see the lexicon work as it will on new texts.
    """

    terms: pa.Array
    strengths: np.ndarray

    @classmethod
    def learn(cls, examples: DataFrame, toxic_share: float, size: int) -> "Lexicon":
        """The ``size`` strongest terms, counted in all rows of binary ``text`` and ``label``."""
        counts = map_batches(examples, _count_terms, "term string, toxic long, n long")
        totals = counts.groupBy("term").agg(
            F.sum("toxic").alias("toxic"), F.sum("n").alias("n")
        )
        toxic, n_texts = F.col("toxic"), F.col("n")
        best = _term_toxicity_score(toxic, F.greatest(n_texts - 1, toxic), toxic_share)
        found = (
            totals.filter((toxic > 1) & (best >= _WEAK))
            .orderBy(best.desc(), "term")
            .limit(size)
        )
        terms, toxic, n_texts = (
            column.combine_chunks() for column in found.toArrow().columns
        )
        toxic = toxic.to_numpy()
        n_texts = n_texts.to_numpy()
        less_clean = (toxic, np.maximum(n_texts - 1, toxic))
        less_toxic = (toxic - 1, n_texts - 1)
        views = (less_clean, less_toxic, (toxic, n_texts))
        strengths = np.column_stack(
            [_term_toxicity_score(*view, toxic_share) for view in views]
        )
        return cls(terms, np.vstack([strengths, np.zeros(len(views))]))

    def features(self, texts: pa.Array, own_labels: pa.Array) -> list[list[float]]:
        """The features of whole texts. ``own_labels`` is null but for the texts learned from."""
        plain, by_character = zip(*map(_character_features, texts.to_pylist()))
        words = tokenize_words(plain)
        own_view = own_labels.fill_null(2).to_numpy()[words.text_no]
        strength = self._term_strengths(words.vocabulary)[words.term_no, own_view]
        by_word = _word_features(words, strength, len(texts))
        return np.column_stack([*by_word, by_character]).tolist()

    def _term_strengths(self, vocabulary: pa.Array) -> np.ndarray:
        rows = [
            pc.index_in(form, self.terms).fill_null(-1)
            for form in _words_and_stems(vocabulary)
        ]
        learned = np.max([self.strengths[row.to_numpy()] for row in rows], axis=0)
        return np.maximum(learned, _is_in_word_list(vocabulary, INSULTS)[:, None])


def passage_sketches(texts: pa.Array) -> list[np.ndarray]:
    """The lowest hashes of each text's passages, at least one. Near copies share most of them."""

    def sketch(text: bytes) -> np.ndarray:
        padded = text.lower().ljust(_PASSAGE_BYTES)
        hashes = np.zeros(len(padded) - _PASSAGE_BYTES + 1, np.uint64)
        for offset in range(0, _PASSAGE_BYTES, hashes.itemsize):
            part = np.ndarray(len(hashes), "<u8", padded, offset, strides=1)
            hashes = (hashes ^ hashes >> 32 ^ part) * _HASH_MULTIPLIER
        hashes = np.sort(hashes.view(np.int64))
        return hashes[run_starts(hashes)[:_SKETCH_SIZE]]

    return list(map(sketch, texts.to_pylist()))


def _term_toxicity_score(toxic, n_texts, toxic_share: float):
    """How far the Wilson lower bound of a term's toxic share lies above that of all texts.

    The counts may be columns or arrays.
    """
    z = _CONFIDENCE_Z
    spread = (toxic * (1 - toxic / n_texts) + z * z / 4) ** 0.5
    at_least = (toxic + z * z / 2 - z * spread) / (n_texts + z * z)
    return (at_least - toxic_share) / (1 - toxic_share or 1)


def _words_and_stems(vocabulary: pa.Array) -> Iterator[pa.Array]:
    """The words, then their stems of each length, so that inflections share their evidence."""
    yield vocabulary
    for length in _STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(vocabulary, 0, length)
        yield pc.binary_join_element_wise(stems, str(length), " ")


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    for rows in (
        batch[piece] for batch in batches for piece in chunk_slices(batch["text"])
    ):
        words = tokenize_words(map(code_points, rows["text"].to_pylist()))
        for form in map(pc.dictionary_encode, _words_and_stems(words.vocabulary)):
            form_no = form.indices.to_numpy().astype(np.int64)[words.term_no]
            held, _ = np.unique_counts(form_no * len(rows) + words.text_no)
            form_no, text_no = np.divmod(held, len(rows))
            toxic = np.bincount(form_no, rows["label"].to_numpy()[text_no])
            yield [form.dictionary, toxic.astype(np.int64), np.bincount(form_no)]


def _character_features(text: bytes) -> tuple[np.ndarray, list[float]]:
    """The text with its look-alikes undone, and its rates of shouting and of obfuscation."""
    points = code_points(b" %b " % text).copy()
    kind = classify_chars(points)
    letter = kind <= CAPITAL
    is_sign = ~letter & (points != ord(" "))
    inside = 1 + np.flatnonzero(letter[:-2] & is_sign[1:-1] & letter[2:])
    meant = _DEOBFUSCATION_TABLE.take(points[inside], mode="clip")
    points[inside] = np.where(meant, meant, points[inside])
    again = points[1:] == points[:-1]
    marks = (
        kind == CAPITAL,
        kind == PUNCTUATION,
        (points == ord("!")) | (points == ord("?")),
        meant,
        again[1:] & again[:-1] & letter[2:],
    )
    return points, [np.count_nonzero(marked) / len(points) for marked in marks]


def _word_features(
    words: TokenizedTexts, strength: np.ndarray, n_texts: int
) -> Iterator[np.ndarray]:
    def count(where) -> np.ndarray:
        return np.bincount(words.text_no[where], minlength=n_texts)

    def highest(where, values: np.ndarray) -> np.ndarray:
        result = np.zeros(n_texts)
        np.maximum.at(result, words.text_no[where], values)
        return result

    n_words = np.maximum(count(slice(None)), 1)
    for tier in (_WEAK, _FAIR, _STRONG):
        yield count(strength >= tier) / n_words

    # A doubtful word that is said fifty times is no more evidence than if it is said once.
    listed = np.flatnonzero(strength >= _WEAK)
    _, first = np.unique(
        words.term_no[listed] * n_texts + words.text_no[listed], return_index=True
    )
    distinct = listed[first]
    yield count(distinct[strength[distinct] >= _FAIR])
    yield np.bincount(words.text_no[distinct], strength[distinct] ** 2, n_texts)
    yield highest(distinct, strength[distinct])

    # Texts are set so far apart that no window reaches from one into the next.
    place = np.arange(len(strength)) + words.text_no * _BURST_WINDOW_WORDS
    hits = np.flatnonzero(strength >= _FAIR)
    yield highest(
        hits, _count_within_distance(place[hits], place[hits], _BURST_WINDOW_WORDS // 2)
    )
    you = np.flatnonzero(
        _is_in_word_list(words.vocabulary, SECOND_PERSON_PRONOUNS)[words.term_no]
    )
    yield count(you) / n_words
    yield count(
        hits[
            _count_within_distance(place[hits], place[you], _PROXIMITY_WINDOW_WORDS) > 0
        ]
    ) / n_words


def _count_within_distance(
    centres: np.ndarray, places: np.ndarray, reach: int
) -> np.ndarray:
    """How many of the sorted ``places`` lie in reach of each centre."""
    return places.searchsorted(centres + reach, "right") - places.searchsorted(
        centres - reach
    )


def _is_in_word_list(vocabulary: pa.Array, listed: list[str]) -> np.ndarray:
    return pc.is_in(vocabulary, pa.array(listed)).to_numpy(zero_copy_only=False)
