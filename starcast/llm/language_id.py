"""Language identification using rank-order n-gram profiles (Cavnar and Trenkle 1994).

A profile lists the most frequent character n-grams (n = 1 to 3) of lowercased, space-padded words.
Each document is assigned the language with the smallest out-of-place distance: the sum of the
differences between each n-gram's rank in the document and its rank in that language.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.llm.characters import (
    CAPITAL,
    MARK,
    SPACE,
    code_points,
    normalize_chars,
    classify_chars,
)
from starcast.llm.corpus import text_bytes
from starcast.llm.tasks import map_batches, chunk_slices, make_text_udf
from starcast.operators.ranking import top_per_group
from starcast.sources.filesystem import Location
from starcast.sources.outputs import publish

UNDETERMINED = "und"
MAX_LANGUAGES = 500

_BITS_PER_CHARACTER = 21
_CHARS_PER_CHUNK = 1 << 16


@dataclass(frozen=True)
class LanguageProfiles:
    """Language identification model with one ranked n-gram profile per language.

    ``ranks[g, l]`` is the rank of ``grams[g]`` in ``languages[l]``, or ``size`` if it is absent.
    ``grams`` is sorted and ends with a sentinel, larger than any n-gram, for unknown n-grams.
    ``bars`` maps each language to the score threshold a text must exceed; see ``calibrated``.
    """

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray
    size: int
    bars: dict[str, float]

    @classmethod
    def fit(cls, docs: DataFrame, size: int = 1000) -> "LanguageProfiles":
        """Fit profiles on the full ``text`` of all rows with a ``lang``, including duplicates.

        Only the profiles are collected to the driver: at most ``size`` n-grams for each of
        ``MAX_LANGUAGES`` languages.
        """
        labelled = docs.filter(F.isnotnull("lang")).select(
            F.col("lang").cast("string"), text_bytes().alias("text")
        )
        counts = map_batches(
            labelled, _count_ngrams_by_language, "lang string, gram long, n long"
        )
        totals = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
        ranked = top_per_group(totals, ["lang"], [F.desc("n"), "gram"], size)
        top_ngrams = ranked.limit(MAX_LANGUAGES * size + 1).toArrow()
        profiles = defaultdict(list)
        for row in top_ngrams.sort_by("rank_no").to_pylist():
            profiles[row["lang"]].append(row["gram"])
        if len(profiles) > MAX_LANGUAGES:
            raise ValueError(f"lang has more than {MAX_LANGUAGES} distinct values")
        return cls._from_lists(profiles, size)

    @classmethod
    def _from_lists(
        cls,
        profiles: dict[str, list[int]],
        size: int,
        bars: dict[str, float] | None = None,
    ) -> "LanguageProfiles":
        """Build the model from each language's n-grams, listed in rank order."""
        languages = sorted(profiles)
        grams = np.unique([*chain(*profiles.values()), np.iinfo(np.int64).max])
        ranks = np.full((len(grams), len(languages)), size, np.min_scalar_type(size))
        for column, profile in enumerate(map(profiles.get, languages)):
            ranks[grams.searchsorted(profile), column] = np.arange(len(profile))
        return cls(languages, grams, ranks, size, bars or {})

    def calibrated(
        self, docs: DataFrame, document_size: int = 300
    ) -> "LanguageProfiles":
        """Return a copy with a threshold per language: half the median score of its labelled texts.

        A text below the threshold scores closer to one with none of the language's n-grams than to
        a typical one. Unlike a low quantile, this does not reject a fixed fraction of clean texts,
        and it is robust to some noise in the labelled data. Closely related languages may still
        pass.
        """
        labelled = docs.select(F.col("lang").cast("string"), "text")
        scored = self.identify(
            labelled.filter(F.col("lang").isin(self.languages)), document_size
        )
        # Round to limit the number of distinct values the exact median has to count.
        score = F.when(F.col("score") > 0, F.round("score", 3))
        thresholds = scored.groupBy("lang").agg(F.median(score) / 2).collect()
        return replace(
            self, bars={lang: threshold for lang, threshold in thresholds if threshold}
        )

    def save(self, spark: SparkSession, path: str) -> str:
        """Publish the profiles so that later runs can label texts that have no ``lang``."""
        profiles = {
            language: self.grams[
                np.argsort(ranks)[: (ranks < self.size).sum()]
            ].tolist()
            for language, ranks in zip(self.languages, self.ranks.T)
        }

        def write_model(output_dir: str) -> None:
            content = {"profiles": profiles, "size": self.size, "bars": self.bars}
            Location(spark, f"{output_dir}/model.json").create_json(content)

        return publish(spark, path, write_model)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageProfiles":
        """Load profiles written by ``save``."""
        return cls._from_lists(**Location(spark, f"{path}/model.json").read_json())

    def identify(self, docs: DataFrame, document_size: int = 300) -> DataFrame:
        """Add ``lang_pred`` and ``score`` to every row, based only on its full ``text``.

        The ``document_size`` most frequent n-grams are compared. The score is 1 when all ranks
        match and 0 when the language has none of the n-grams. Frequency ties are broken by n-gram
        length, then by code point; distance ties are broken by language name. The result is
        ``und`` with score 0 if the text is null or has no letters, or the model has no languages.
        """
        prediction = self._verdict(docs, document_size)
        return docs.withColumns(
            {"lang_pred": prediction["lang"], "score": prediction["score"]}
        )

    def keep_identified(
        self, docs: DataFrame, min_score: float = 0.1, document_size: int = 300
    ) -> DataFrame:
        """Filter to the rows that match a known language, leaving their columns unchanged.

        The score must exceed ``min_score``, whose default rejects texts that have no letters or are
        mostly in an unknown script. With ``calibrated`` profiles it must also exceed the predicted
        language's threshold, which rejects other languages and noise in a known script.
        """
        prediction = self._verdict(docs, document_size)
        thresholds = F.create_map(
            *map(F.lit, chain(*{UNDETERMINED: 0.0, **self.bars}.items()))
        )
        threshold = F.greatest(
            F.try_element_at(thresholds, prediction["lang"]), F.lit(min_score)
        )
        return docs.filter(prediction["score"] > threshold)

    def _verdict(self, docs: DataFrame, document_size: int) -> Column:
        model_bc = docs.sparkSession.sparkContext.broadcast(self)

        def predict(texts: pa.Array) -> list[tuple[str, float]]:
            return [
                model_bc.value._nearest(text, document_size)
                for text in texts.to_pylist()
            ]

        return make_text_udf(docs.sparkSession, predict, "lang string, score double")(
            text_bytes()
        )

    def _nearest(self, text: bytes, document_size: int) -> tuple[str, float]:
        codepoints = code_points(text)
        if not self.languages or not (classify_chars(codepoints) <= CAPITAL).any():
            return UNDETERMINED, 0.0
        grams, counts = _count_ngrams(codepoints)
        profile = grams[
            np.argsort(-counts, kind="stable")[: min(document_size, self.size)]
        ]
        rows = self.grams.searchsorted(profile)
        ranks = self.ranks[np.where(self.grams[rows] == profile, rows, -1)]
        rank_diffs = np.abs(ranks - np.arange(len(profile))[:, None])
        distances = np.where(ranks == self.size, self.size, rank_diffs).sum(axis=0)
        best = distances.argmin()
        return self.languages[best], 1 - distances[best] / (self.size * len(profile))


def _count_ngrams_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            chunks = (
                b" ".join(texts[chunk_slice].to_pylist())
                for chunk_slice in chunk_slices(texts)
            )
            grams, counts = _merge_ngram_counts(
                [_count_ngrams(code_points(text)) for text in chunks]
            )
            yield [pa.repeat(language, len(grams)), grams, counts]


def _count_ngrams(codepoints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's sorted distinct n-grams, each packed into an int64, and their counts."""
    padded = np.full(len(codepoints) + 3, SPACE, np.uint32)
    padded[1:-2] = normalize_chars(codepoints, MARK)
    partials = []
    for start in range(0, len(codepoints) + 1, _CHARS_PER_CHUNK):
        chunk = padded[start : start + _CHARS_PER_CHUNK + 2].astype(np.int64)
        first = chunk[:-2]
        second = chunk[1:-1]
        third = chunk[2:]
        bigrams = first << _BITS_PER_CHARACTER | second
        trigrams = bigrams << _BITS_PER_CHARACTER | third
        first_mask = first != SPACE
        second_mask = second != SPACE
        grams = np.concatenate(
            [
                first[first_mask],
                bigrams[first_mask | second_mask],
                trigrams[second_mask],
            ]
        )
        partials.append(np.unique(grams, return_counts=True))
    return _merge_ngram_counts(partials)


def _merge_ngram_counts(
    partials: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    if len(partials) == 1:
        return partials[0]
    grams, counts = map(np.concatenate, zip(*partials))
    distinct, inverse = np.unique(grams, return_inverse=True)
    return distinct, np.bincount(inverse, counts).astype(np.int64)
