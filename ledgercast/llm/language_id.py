"""Compression-based language identification.

Each language is modeled by a zstandard raw-content dictionary: a sample of its text that the compressor can reference.
A text is compressed with every dictionary and assigned the language with the smallest output, unless the runner-up is
too close. Training and input texts are first normalized to their distinct lowercase words, without digits or
punctuation, because repetitive text would compress well with any dictionary.
"""

from __future__ import annotations

from base64 import b64decode, b64encode
from collections import defaultdict
from collections.abc import Collection
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    explode_outer,
    inline,
    lit,
    min_by,
    pmod,
    xxhash64,
)

from ledgercast.llm.arrays import slice_by_text_bytes
from ledgercast.llm.corpus import broadcast_with_worker_cache, select_texts
from ledgercast.sources.storage import write_json_atomic, read_json

UNDETERMINED = "und"
# Text is compressed in independent chunks of this size, so that the input never dominates the dictionary.
CHUNK_BYTES = 1024
# Dictionaries are assembled from pieces of this size, sampled from across the training examples.
PIECE_BYTES = 128

# The compressor skips matching in the last few bytes, and stores a chunk uncompressed if the savings are small. This
# padding costs the same with every dictionary and works around both, so that even a two-word text can be classified.
_END_PADDING = bytes(32)
_ASCII_LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)
_NON_ASCII_NON_LETTER_PATTERN = r"[^\x00-\x7F\pL\pM]"
_PREDICTION_SCHEMA = "struct<language: string, closest: string, rejected: boolean, margin: double, score: double>"


@dataclass(frozen=True)
class LanguageSettings:
    """Settings for dictionary training and prediction.

    Each dictionary holds up to ``dictionary_bytes``, taken from at most ``max_examples`` distinct texts sampled by
    hash. With more than ``full_languages`` languages, both limits scale down proportionally to bound the broadcast size.
    A prediction is rejected unless its compressed size beats the runner-up by at least the fraction ``min_margin``.
    """

    max_examples: int = 1000
    dictionary_bytes: int = 64 << 10
    full_languages: int = 256
    level: int = 5
    min_margin: float = 0.07


@dataclass(frozen=True)
class LanguageModel:
    """Per-language compression dictionaries, ordered by descending training row count."""

    dictionaries: dict[str, bytes]
    settings: LanguageSettings = LanguageSettings()

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageModel:
        """Load a saved model, so that later batches are classified consistently with the first."""
        payload = read_json(spark, path)
        dictionaries = {
            language: b64decode(content)
            for language, content in payload["dictionaries"]
        }
        return cls(dictionaries, LanguageSettings(**payload["settings"]))

    def save(self, spark: SparkSession, path: str) -> None:
        """Atomically write the model to a new JSON file. The file contains words from the training examples."""
        dictionaries = [
            (language, b64encode(content).decode())
            for language, content in self.dictionaries.items()
        ]
        write_json_atomic(
            spark,
            path,
            {"settings": asdict(self.settings), "dictionaries": dictionaries},
        )

    def identify(self, spark: SparkSession, text: Column) -> Column:
        """Return a struct column with the language prediction, which depends only on ``text``.

        ``closest`` is the language with the smallest compressed size, with ties going to the first in the model.
        ``margin`` is its relative improvement over the runner-up, or 1 if there is no other language. ``language``
        equals ``closest``, or ``und`` if the prediction is ``rejected`` for a low margin. ``score`` ranges from
        1 / (number of languages) to 1 and increases with margin and text length; it ranks predictions but is not a
        probability. For null text, text without letters, or a model with no languages, both language fields are
        ``und``, the prediction is rejected, and margin and score are 0.
        """
        labels = [*self.dictionaries, UNDETERMINED]
        level = self.settings.level
        min_margin = self.settings.min_margin
        dictionaries = list(self.dictionaries.values())
        get_compressors = broadcast_with_worker_cache(
            spark,
            dictionaries,
            lambda contents: [build_compressor(content, level) for content in contents],
        )

        @arrow_udf(_PREDICTION_SCHEMA)
        def predict_language(text: pa.Array) -> pa.Array:
            closest, (margin, score) = np.full(len(text), len(labels) - 1), np.zeros(
                (2, len(text))
            )
            for batch_slice in slice_by_text_bytes(text) if get_compressors() else ():
                normalized = extract_distinct_words(text[batch_slice])
                if row_indices := [
                    batch_slice.start + i for i, words in enumerate(normalized) if words
                ]:
                    sizes = [
                        [
                            compressed_size(words, compressor)
                            for words in normalized
                            if words
                        ]
                        for compressor in get_compressors()
                    ]
                    closest[row_indices], margin[row_indices], score[row_indices] = (
                        _score_languages(np.array(sizes))
                    )
            rejected = (margin < min_margin) | (closest == len(labels) - 1)
            closest = pa.array(labels).take(closest)
            language = pc.if_else(rejected, UNDETERMINED, closest)
            fields = {
                "language": language,
                "closest": closest,
                "rejected": rejected,
                "margin": margin,
                "score": score,
            }
            return pa.record_batch(fields).to_struct_array()

        return predict_language(coalesce(text, lit("")))


def fit_languages(
    docs: DataFrame, settings: LanguageSettings = LanguageSettings()
) -> LanguageModel:
    """Train a dictionary for each ``lang`` from its ``text``. The result is independent of row order.

    Rows with a null language or no letters are ignored, and texts are deduplicated within each language. If no usable
    rows remain, the model has no languages.
    """
    labelled_df = docs.select(
        col("lang").cast("string").alias("lang"), "text", xxhash64("text").alias("lot")
    )
    labelled_df = labelled_df.filter(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    )
    language_counts = (
        docs.filter(col("lang").isNotNull())
        .groupBy(col("lang").cast("string"))
        .count()
        .collect()
    )
    scale = min(1.0, settings.full_languages / max(len(language_counts), 1))

    @arrow_udf("array<binary>")
    def split_into_pieces(text: pa.Array) -> pa.Array:
        return pa.array(
            [_chunks(words, PIECE_BYTES) for words in extract_distinct_words(text)],
            pa.list_(pa.binary()),
        )

    sampled_hashes_df = broadcast(
        _group_by_sample_bucket(labelled_df, settings.max_examples * scale).agg(
            F.min("lot").alias("lot")
        )
    )
    examples_df = labelled_df.join(
        sampled_hashes_df, ["lang", "lot"], "left_semi"
    ).distinct()
    pieces_df = examples_df.select(
        "lang", explode_outer(split_into_pieces("text")).alias("piece")
    ).dropna()
    buckets = _group_by_sample_bucket(
        pieces_df.withColumn("lot", xxhash64("piece")),
        settings.dictionary_bytes / PIECE_BYTES * scale,
    )
    dictionaries = defaultdict(bytes)
    for language, _, piece in sorted(buckets.agg(min_by("piece", "lot")).collect()):
        dictionaries[language] += piece
    languages_by_frequency = [
        language
        for language, _ in sorted(language_counts, key=lambda row: (-row[1], row[0]))
    ]
    return LanguageModel(
        {
            name: dictionaries[name]
            for name in languages_by_frequency
            if name in dictionaries
        },
        settings,
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id`` and the fields of ``LanguageModel.identify`` for each row of ``docs``, without a shuffle."""
    return select_texts(docs).select(
        "doc_id", inline(array(model.identify(docs.sparkSession, col("text"))))
    )


def filter_by_language(
    docs: DataFrame, model: LanguageModel, languages: Collection[str]
) -> DataFrame:
    """Return the rows whose text is in one of ``languages``. Rows are classified independently and left unchanged.

    Rejected predictions, null texts and texts without letters are kept only if ``languages`` includes ``und``.
    Raises ``ValueError`` for a language missing from the model, since all its texts would otherwise be dropped.
    """
    if unknown := set(languages) - {*model.dictionaries, UNDETERMINED}:
        raise ValueError(f"The model has no dictionary for {sorted(unknown)}")
    return docs.filter(
        model.identify(docs.sparkSession, col("text"))["language"].isin(*languages)
    )


def extract_distinct_words(text: pa.Array) -> list[bytes]:
    """Normalize each text to its distinct lowercase words, surrounded by spaces, or to empty if it has no letters."""
    lowercased = pc.utf8_lower(
        pc.replace_substring_regex(text, _NON_ASCII_NON_LETTER_PATTERN, " ")
    ).cast(pa.large_binary())
    has_letter = pc.match_substring_regex(text, r"\pL")
    return [
        (
            b" %b "
            % b" ".join(dict.fromkeys(content.translate(_ASCII_LETTERS_ONLY).split()))
            if is_valid
            else b""
        )
        for content, is_valid in zip(lowercased.to_pylist(), has_letter.to_pylist())
    ]


def build_compressor(content: bytes, level: int) -> zstandard.ZstdCompressor:
    """Build a compressor with a precomputed raw-content dictionary and minimal framing overhead."""
    parameters = zstandard.ZstdCompressionParameters.from_level(
        level,
        source_size=CHUNK_BYTES,
        dict_size=len(content),
        min_match=4,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False,
    )
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def compressed_size(words: bytes, compressor: zstandard.ZstdCompressor) -> int:
    """Return the compressed size in bytes of a normalized text, summed over its chunks."""
    return sum(
        len(compressor.compress(chunk + _END_PADDING))
        for chunk in _chunks(words, CHUNK_BYTES)
    )


def _score_languages(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the best language index, margin and score per text, given compressed sizes of shape (languages, texts).

    The score scales size differences by the square root of the best size, because random variation grows at that rate.
    """
    best, runner_up = np.sort(
        np.pad(sizes.astype(float), ((0, 1), (0, 0)), constant_values=np.inf), axis=0
    )[:2]
    return (
        sizes.argmin(axis=0),
        1 - best / runner_up,
        1 / np.exp(2 * (best - sizes) / np.sqrt(best)).sum(axis=0),
    )


def _chunks(content: bytes, size: int) -> list[bytes]:
    return [content[start : start + size] for start in range(0, len(content), size)]


def _group_by_sample_bucket(df: DataFrame, num_buckets: float) -> GroupedData:
    """Group each language's rows into ``num_buckets`` buckets (at least one) by the hash column ``lot``.

    Taking the minimum hash per bucket samples distinct rows uniformly, with an aggregation immune to language skew.
    """
    return df.groupBy("lang", pmod("lot", lit(max(1, int(num_buckets)))).alias("lane"))
