"""Language identification by kernel ridge regression on a string kernel.

The kernel is the blended-spectrum presence kernel: the number of distinct character n-grams, of all
lengths up to a limit, that two texts share, divided by the geometric mean of their n-gram counts.
With the Nyström method, each language's one-vs-rest regression is a weighted sum of kernel
values against a few landmark texts.

Tasks aggregate the normal equations over a bounded sample, and only landmark-sized matrices are
collected. Prediction is one matrix multiplication per batch of full texts, with no shuffle.
"""

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, make_valid_utf8

from ratingspark.cluster import materialise
from ratingspark.llm.corpus import hash_sample
from ratingspark.llm.expressions import valid_text
from ratingspark.operators.ranking import get_top_n_per_group

UNDETERMINED = "und"

# N-grams are hashed to this many bits, which bounds the model size regardless of landmark length.
GRAM_BITS = 18
_MULTIPLIER = np.uint32(0x9E3779B1)
CHARACTERS_PER_STEP = 2**18
CELLS_PER_BATCH = 2**21
TRAINING_TASKS = 16


def hash_char_ngrams(text: str, max_gram: int) -> np.ndarray:
    """Return the sorted, distinct hashes of a text's n-grams of 1 to ``max_gram`` characters."""
    padded = f" {unicodedata.normalize('NFC', text).lower()} "
    code_points = np.frombuffer(padded.encode("utf-32-le"), np.uint32)
    hashes = code_points[:0]
    for start in range(0, len(code_points), CHARACTERS_PER_STEP):
        chunk = code_points[start : start + CHARACTERS_PER_STEP + max_gram - 1]
        ngrams = [(chunk + 1) * _MULTIPLIER]
        for n in range(1, max_gram):
            prefixes = ngrams[-1][:-1]
            ngrams.append(((prefixes ^ (prefixes >> 15)) + chunk[n:]) * _MULTIPLIER)
        hashes = np.sort(
            np.concatenate([hashes, np.concatenate(ngrams) >> (32 - GRAM_BITS)])
        )
        hashes = hashes[np.append(True, hashes[1:] != hashes[:-1])]
    return hashes


@dataclass(frozen=True)
class Landmarks:
    """Bit-packed n-gram presence matrix with one row per hash and one bit per landmark."""

    bits: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, ngram_sets: Sequence[np.ndarray]) -> "Landmarks":
        bits = np.zeros((2**GRAM_BITS, -(-len(ngram_sets) // 8)), np.uint8)
        for i, ngrams in enumerate(ngram_sets):
            bits[ngrams, i // 8] |= 128 >> i % 8
        return cls(bits, np.array([len(ngrams) for ngrams in ngram_sets]))

    def presence(self, ngrams: np.ndarray) -> np.ndarray:
        return np.unpackbits(self.bits[ngrams], axis=1, count=len(self.sizes))

    def kernel(self, ngrams: np.ndarray) -> np.ndarray:
        """Compute the kernel values between one text and every landmark."""
        return self.presence(ngrams).sum(axis=0, dtype=np.int32) / np.sqrt(
            self.sizes * len(ngrams)
        )


@dataclass(frozen=True)
class LanguageModel:
    """Fitted one-vs-rest regressions for language identification.

    Kernel values are linear in a text's presence vector, so the landmarks and their coefficients
    are premultiplied into ``weights``, with one row per known n-gram and one column per language.
    """

    languages: tuple[str, ...]
    max_gram: int
    grams: np.ndarray
    weights: np.ndarray

    def outputs(self, texts: Sequence[str]) -> np.ndarray:
        """Return raw scores per text and language: near 1 for its language, near 0 for others."""
        vocab_size = len(self.grams)
        hash_to_column = np.full(2**GRAM_BITS, vocab_size, np.int32)
        hash_to_column[self.grams] = np.arange(vocab_size)
        outputs = [np.zeros((0, len(self.languages)))]
        for batch in batched(texts, max(1, CELLS_PER_BATCH // (vocab_size + 1))):
            presence = np.zeros((len(batch), vocab_size + 1))
            for row, text in zip(presence, batch):
                ngrams = hash_char_ngrams(text, self.max_gram)
                row[hash_to_column[ngrams]] = len(ngrams) ** -0.5
            outputs.append(presence[:, :vocab_size] @ self.weights)
        return np.concatenate(outputs)

    def classify(self, texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Return the predicted language and score for each text."""
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        valid_indices = [
            i for i, text in enumerate(texts) if text and any(map(str.isalpha, text))
        ]
        if self.languages:
            outputs = self.outputs([texts[i] for i in valid_indices]).round(9)
            labels[valid_indices] = np.array(self.languages, object)[
                outputs.argmax(axis=1)
            ]
            scores[valid_indices] = outputs.max(axis=1).clip(0, 1)
        return labels, scores


def fit_language_model(
    labelled_df: DataFrame,
    max_examples: int = 50_000,
    examples_per_language: int = 1000,
    n_landmarks: int = 256,
    max_gram: int = 4,
    ridge: float = 0.01,
) -> LanguageModel:
    """Fit a model on the ``text`` and ``lang`` columns of a bounded sample of ``labelled_df``.

    Rows with no language or no letters are dropped, and duplicate rows count once. If no valid
    rows remain, the model has no languages.

    Args:
        labelled_df: Labelled training examples.
        max_examples: Maximum sample size. Rows are sampled by hash.
        examples_per_language: Maximum number of sampled rows per language.
        n_landmarks: Number of sampled texts to use as landmarks. They are selected round-robin
            across languages, so allow several per language.
        max_gram: Maximum n-gram length.
        ridge: L2 regularisation strength for each regression.
    """
    text_df = labelled_df.select(
        valid_text().alias("text"), make_valid_utf8("lang").alias("lang")
    )
    valid_df = text_df.filter(col("text").rlike(r"\p{L}")).dropna()
    sample_df = materialise(
        hash_sample(valid_df, max_examples, "lang", examples_per_language)
    )
    languages = tuple(
        sorted(row.lang for row in sample_df.select("lang").distinct().collect())
    )
    if not languages:
        return LanguageModel((), max_gram, np.zeros(0, int), np.zeros((0, 0)))

    ngram_sets = _collect_landmark_ngrams(sample_df, n_landmarks, max_gram)
    landmarks = Landmarks.of(ngram_sets)
    normal_equations = _build_normal_equations(
        sample_df, landmarks, languages, max_gram
    )
    gram_matrix, moments = np.hsplit(normal_equations, [len(ngram_sets)])
    landmark_kernel = np.array([landmarks.kernel(ngrams) for ngrams in ngram_sets])
    coefficients = np.linalg.lstsq(gram_matrix + ridge * landmark_kernel, moments)[0]

    vocabulary = np.flatnonzero(landmarks.bits.any(axis=1))
    scaled_coefs = coefficients / np.sqrt(landmarks.sizes)[:, None]
    weights = [
        landmarks.presence(chunk) @ scaled_coefs
        for chunk in np.array_split(vocabulary, 64)
    ]
    return LanguageModel(languages, max_gram, vocabulary, np.concatenate(weights))


def _collect_landmark_ngrams(
    sample_df: DataFrame, n: int, max_gram: int
) -> list[np.ndarray]:
    """Return the n-gram hashes of ``n`` sampled texts, each collected as a fixed-size bitmap."""

    def to_bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ngram_sets = (
                hash_char_ngrams(text.as_py(), max_gram) for text in batch["text"]
            )
            presence = (
                np.bincount(ngrams, minlength=2**GRAM_BITS) for ngrams in ngram_sets
            )
            bitmaps = pa.array(
                [np.packbits(row).tobytes() for row in presence], pa.binary()
            )
            yield pa.record_batch([batch["draw"], bitmaps], ["draw", "bitmap"])

    ranked_df = get_top_n_per_group(
        sample_df.select("lang", "draw"), "lang", ["draw"], n
    )
    landmark_keys_df = broadcast(
        ranked_df.orderBy("rank", "draw").limit(n).select("draw")
    )
    text_df = sample_df.join(landmark_keys_df, "draw").select("draw", "text")
    rows = sorted(
        text_df.mapInArrow(to_bitmaps, "draw bigint, bitmap binary").collect()
    )
    return [
        np.flatnonzero(np.unpackbits(np.frombuffer(row.bitmap, np.uint8)))
        for row in rows
    ]


def _build_normal_equations(
    sample_df: DataFrame, landmarks: Landmarks, languages: Sequence[str], max_gram: int
) -> np.ndarray:
    """Compute ``K.T @ [K Y]`` for the sample's kernel matrix ``K`` and one-hot labels ``Y``."""
    landmarks_bc = sample_df.sparkSession.sparkContext.broadcast(landmarks)
    shape = len(landmarks.sizes), len(landmarks.sizes) + len(languages)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            ngram_sets = (
                hash_char_ngrams(text.as_py(), max_gram) for text in batch["text"]
            )
            kernel = np.array(
                [landmarks_bc.value.kernel(ngrams) for ngrams in ngram_sets]
            )
            labels = np.equal.outer(
                batch["lang"].to_numpy(False), np.array(languages, object)
            )
            total += kernel.T @ np.hstack([kernel, labels])
        yield pa.record_batch({"total": [total.tobytes()]})

    partial_sums = (
        sample_df.repartition(TRAINING_TASKS)
        .mapInArrow(sum_partition, "total binary")
        .collect()
    )
    landmarks_bc.destroy()
    return sum(np.frombuffer(row.total).reshape(shape) for row in partial_sums)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` (0 to 1) per row, using only its full text.

    Texts that are null or have no letters get ``und`` with score 0, as do all texts if the model
    has no languages. Ties go to the language that sorts first. A text unlike any known language
    gets a low score. Invalid UTF-8 bytes are treated as U+FFFD. Duplicate rows and rows with null
    ids are preserved.
    """
    model_bc = documents.sparkSession.sparkContext.broadcast(model)
    chunk_size = 1024

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), chunk_size):
                chunk = batch.slice(offset, chunk_size)
                labels, scores = model_bc.value.classify(chunk["text"].to_pylist())
                columns = [
                    chunk["doc_id"],
                    pa.array(labels, pa.string()),
                    pa.array(scores),
                ]
                yield pa.record_batch(columns, ["doc_id", "lang_pred", "score"])

    text_df = documents.select(col("doc_id").cast("bigint"), valid_text().alias("text"))
    return text_df.mapInArrow(predict, "doc_id bigint, lang_pred string, score double")
