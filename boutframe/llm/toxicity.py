"""Toxicity classification using an SVM with a subsequence string kernel and Nyström approximation.

A sentence's toxicity is the maximum over its words, so the SVM is trained on labelled sentences with
multiple-instance learning (Andrews et al., NIPS 2002): every word in a clean sentence must be negative, while a toxic
sentence needs at least one positive word, its witness. The kernel is evaluated once per distinct word, against only
a few hundred landmark words (Williams and Seeger, NIPS 2000).

A long clean text is likely to contain a word that merely resembles an insult. To limit false positives, a text is
toxic only if one word scores clearly above every word in the clean sentences, or if two positive words fall within
one window (200 words by default). Scores are max-pooled over windows, so surrounding clean text never lowers the
score of a passage.
"""

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import chain, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from boutframe.llm.arrays import (
    to_record_batch,
    release_unused_memory,
    slice_by_size,
    iter_rows,
)
from boutframe.llm.corpus import select_document_texts, coalesce_splits, store
from boutframe.llm.string_kernel import MAX_SKIPPED, LandmarkIndex
from boutframe.operators.joins import lookup
from boutframe.session import get_shuffle_partitions

_LETTERS = re.compile(r"[^\W_]+")
_SPACED_OUT = re.compile(r" \w \w \w(?: \w)+\b")
_SENTENCE = (
    r"(?:\S++(?<![.!?])[ \t]++){0,39}\S++"  # longer sentences are split every 40 words
)

# Weak labelling of sentences in toxic documents.
_FRAGMENT_LETTERS = 6
_MIN_LIFT_RATIO = 8  # minimum toxic-to-clean frequency ratio for a fragment
_MIN_EVIDENCE = 5  # minimum number of occurrences in excess of that ratio

# Training.
_MIN_INDICATOR_LIFT_RATIO = 30  # minimum toxic-to-clean frequency ratio for a witness
_KERNEL_DEGREE = 2
_SVM_PENALTY = 10.0
_REFITS = 2
_HARD_WORDS_PER_REFIT = 2_000
_DISGUISES, _DISGUISE_WEIGHT = 3, 0.9

# Scoring.
_CLEARANCE = (
    0.25  # amount by which a single word must exceed the highest clean-word margin
)
_WINDOW_WORDS = 200
_MAX_CACHED_TOKENS = 300_000
_BYTES_PER_BATCH = 500_000

_MODEL_SCHEMA = pa.schema(
    {
        "words": pa.list_(pa.string()),
        "max_skipped": pa.int32(),
        "weights": pa.list_(pa.float64()),
    }
    | {"bias": pa.float64(), "lone_margin": pa.float64(), "window_words": pa.int64()}
)


class ToxicityModel(NamedTuple):
    """Word-level kernel SVM. A word's margin is the bias plus the weighted sum of its kernel values over the landmarks."""

    landmarks: LandmarkIndex
    weights: np.ndarray
    bias: float
    lone_margin: float = 0.0
    """The margin threshold at which a single word makes a text toxic."""
    window_words: int = _WINDOW_WORDS
    """The window size, in words, within which two positive words make a text toxic."""

    def margins(self, words: Sequence[str]) -> np.ndarray:
        blocks = [
            block**_KERNEL_DEGREE @ self.weights
            for block in self.landmarks.similarities(words)
        ]
        return np.concatenate([[], *blocks]) + self.bias

    def score(self, text: Column | str) -> Column:
        """Score a text column from 0 to 1, where 0.5 or higher means toxic. Texts without words score 0."""

        @F.arrow_udf("double")
        def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            cache: dict[str, float] = {}
            for texts in batches:
                texts = texts.fill_null("")
                slices = slice_by_size(
                    pc.binary_length(texts).to_numpy(), _BYTES_PER_BATCH
                )
                margins = [
                    margin
                    for batch_slice in slices
                    for margin in self.text_margins(
                        texts[batch_slice].to_pylist(), cache
                    )
                ]
                yield pa.array(0.5 + 0.5 * np.tanh(margins), pa.float64())
            cache.clear()
            release_unused_memory()

        return toxicity(text)

    def text_margins(
        self, texts: Sequence[str], cache: dict[str, float]
    ) -> list[float]:
        """Return the margin of each text. ``cache`` holds a bounded number of token margins and is updated in place."""
        tokens = [_tokenise(text) for text in texts]
        cache_misses = list(set().union(*tokens).difference(cache))
        variants_per_token = [_token_variants(token) for token in cache_misses]
        words = list(set(chain.from_iterable(variants_per_token)).difference(cache))
        cache.update(zip(words, self.margins(words).tolist(), strict=True))
        cache.update(
            zip(
                cache_misses,
                [
                    max(map(cache.get, variants), default=-np.inf)
                    for variants in variants_per_token
                ],
                strict=True,
            )
        )
        margins = [
            self._pooled(np.fromiter(map(cache.get, text_tokens), float))
            for text_tokens in tokens
        ]
        while len(cache) > _MAX_CACHED_TOKENS:
            cache.popitem()
        return margins

    def _pooled(self, margins: np.ndarray) -> float:
        pair_margins = np.minimum(
            margins[1:], _rolling_max(margins[:-1], self.window_words - 1)
        )
        return max(
            margins.max(initial=-np.inf) - self.lone_margin,
            pair_margins.max(initial=-np.inf),
        )


def _rolling_max(values: np.ndarray, width: int) -> np.ndarray:
    """Return the maximum over a trailing window of ``width`` values at each position."""
    maxima, covered = values.copy(), 1
    while covered < min(width, len(values)):
        step = min(covered, width - covered)
        maxima[step:] = np.maximum(maxima[step:], maxima[:-step])
        covered += step
    return maxima


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``(doc_id, score, predicted)`` for every document, based solely on its full text.

    Null texts and texts without words score 0, and empty input returns no rows. See
    :func:`~boutframe.llm.corpus.select_document_texts` for the handling of null ids, duplicate ids and extra columns.
    """
    scored = coalesce_splits(select_document_texts(docs)).select(
        "doc_id", model.score("text").alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def train_on_documents(
    docs: DataFrame, labels: DataFrame, **options: int
) -> ToxicityModel:
    """Train on ``(doc_id, toxic)`` labels, excluding the holdout set. ``options`` are passed to :func:`train`."""
    return train(label_sentences(docs, labels.where(~is_held_out())), **options)


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set used for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def label_sentences(
    docs: DataFrame, labels: DataFrame, max_documents: int = 3_000
) -> DataFrame:
    """Derive ``(sentence, toxic)`` from document labels, sampling at most ``max_documents`` per class.

    All sentences in a clean document are labelled clean. A sentence in a toxic document is labelled toxic if it
    contains a word fragment typical of toxic documents, with at least a fifth of the highest evidence score in that
    document. Other sentences stay unlabelled. Null labels are ignored, and multiple labels resolve to their maximum.
    """
    doc_labels = (
        labels.where("toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.expr("max(int(toxic) > 0) AS toxic"))
    )
    texts = select_document_texts(docs)
    matched_labels = doc_labels.join(texts.select("doc_id"), "doc_id")
    hash_ordered = (
        matched_labels.where(condition).orderBy(F.xxhash64("doc_id"), "doc_id")
        for condition in ("toxic", "NOT toxic")
    )
    class_samples = [class_labels.limit(max_documents) for class_labels in hash_ordered]
    sampled_docs = texts.join(F.broadcast(DataFrame.union(*class_samples)), "doc_id")
    sentence = F.explode(F.regexp_extract_all("text", F.lit(_SENTENCE), 0)).alias(
        "sentence"
    )
    repartitioned = sampled_docs.repartition(
        get_shuffle_partitions(docs.sparkSession), "doc_id"
    )
    sentences = store(repartitioned.select("doc_id", "toxic", sentence))

    tokenised = sentences.withColumn(
        "words",
        F.regexp_extract_all(F.lower("sentence"), F.lit(r"[\p{L}\p{N}]{1,100}"), 0),
    )
    toxic_doc_words = tokenised.where("toxic").select(
        "doc_id", "sentence", "toxic", F.explode("words").alias("word")
    )
    scored_words = lookup(toxic_doc_words, _find_indicator_words(tokenised), "word")
    max_evidence = F.max("evidence").over(Window.partitionBy("doc_id"))
    toxic_sentences = (
        scored_words.withColumn("best", max_evidence)
        .where("evidence >= best / 5")
        .select("sentence", "toxic")
    )
    return store(toxic_sentences).union(
        sentences.where("NOT toxic").select("sentence", "toxic")
    )


def _find_indicator_words(sentences: DataFrame) -> DataFrame:
    """Return ``(word, evidence)`` for words that are overrepresented in toxic documents.

    ``evidence`` is the highest count of toxic occurrences in excess of the lift threshold among a word's fragments.
    Occurrences are deduplicated by their neighbouring words so that duplicate documents do not inflate the counts.
    """
    class_counts = {True: 0, False: 1} | dict(
        sentences.groupBy("toxic").count().collect()
    )
    clean_weight = _MIN_LIFT_RATIO * class_counts[True] / class_counts[False]
    occurrences = sentences.select(
        "toxic", "words", F.posexplode("words").alias("place", "word")
    )
    context_hash_expr = "xxhash64(get(words, place - 1), get(words, place + 1))"
    distinct_occurrences = occurrences.selectExpr(
        "toxic", "word", context_hash_expr
    ).distinct()
    excess_count = F.sum(F.when(F.col("toxic"), 1.0).otherwise(-clean_weight)).alias(
        "surplus"
    )
    starts_expr = f"sequence(1, greatest(1, length(word) + 3 - {_FRAGMENT_LETTERS}))"
    substring_expr = f"substring('^' || word || '$', start, {_FRAGMENT_LETTERS})"
    fragment_expr = (
        f"explode(transform({starts_expr}, start -> {substring_expr})) AS fragment"
    )
    fragments = (
        distinct_occurrences.groupBy("word")
        .agg(excess_count)
        .selectExpr("*", fragment_expr)
    )
    scored_fragments = fragments.withColumn(
        "evidence", F.sum("surplus").over(Window.partitionBy("fragment"))
    )
    indicators = scored_fragments.where(f"surplus > 0 AND evidence >= {_MIN_EVIDENCE}")
    return indicators.groupBy("word").agg(F.max("evidence").alias("evidence"))


def train(
    sentences: DataFrame,
    max_toxic: int = 5_000,
    max_clean: int = 50_000,
    **options: int,
) -> ToxicityModel:
    """Fit a model on distinct ``(sentence, toxic)`` rows, sampled by hash up to ``max_toxic`` and ``max_clean``.

    Rows with nulls are ignored. If either class is missing, the model classifies every text as clean. ``options``
    are passed to :func:`fit`, which runs on an executor so that only the model is collected to the driver.
    """
    labelled = (
        sentences.select("sentence", F.col("toxic").cast("boolean")).dropna().distinct()
    )
    sort_keys = F.xxhash64("sentence"), "sentence"

    def sample_class(condition: str, limit: int) -> DataFrame:
        return labelled.where(condition).orderBy(*sort_keys).limit(limit)

    def fit_sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sentences_by_class: dict[bool, list[str]] = {True: [], False: []}
        for sentence, is_toxic in (
            row for batch in batches for row in iter_rows(batch, "sentence", "toxic")
        ):
            sentences_by_class[is_toxic].append(sentence)
        landmarks, *model_params = fit(
            sentences_by_class.pop(True), sentences_by_class.pop(False), **options
        )
        release_unused_memory()
        yield to_record_batch(
            [(landmarks.words, landmarks.max_skipped, *model_params)], _MODEL_SCHEMA
        )

    training_set = (
        sample_class("toxic", max_toxic)
        .union(sample_class("NOT toxic", max_clean))
        .repartition(1)
    )
    model_rows = (
        training_set.sortWithinPartitions(*sort_keys)
        .mapInArrow(fit_sample, from_arrow_schema(_MODEL_SCHEMA))
        .collect()
    )
    if not model_rows:
        return fit([], [], **options)
    words, max_skipped, weights, *model_params = model_rows[0]
    return ToxicityModel(
        LandmarkIndex(words, max_skipped), np.array(weights), *model_params
    )


def fit(
    toxic: Sequence[str],
    clean: Sequence[str],
    landmarks: int = 600,
    max_skipped: int = MAX_SKIPPED,
    window_words: int = _WINDOW_WORDS,
) -> ToxicityModel:
    """Train by alternating SVM fitting with witness selection and hard negative mining.

    A larger ``max_skipped`` tolerates longer insertions, but the cost per word grows cubically.
    """
    rng = np.random.default_rng(0)
    clean_counts = Counter(
        word for sentence in clean for word in _extract_words(sentence)
    )
    clean_words = [word for word, _ in clean_counts.most_common()]
    toxic_counts = Counter(
        word for sentence in toxic for word in _extract_words(sentence)
    )
    min_ratio = max(1, _MIN_INDICATOR_LIFT_RATIO * len(toxic) / (len(clean) or 1))
    indicator_words = {
        word
        for word, count in toxic_counts.items()
        if count > min_ratio * clean_counts[word]
    }
    bags = [
        bag
        for sentence in toxic
        if (
            bag := [
                word for word in _extract_words(sentence) if word in indicator_words
            ]
        )
    ]
    clean_words = [word for word in clean_words if word not in indicator_words]
    if not bags or not clean_words:
        return ToxicityModel(LandmarkIndex([]), np.zeros(0), -1.0)

    positives = Counter(chain.from_iterable(bags))
    candidates = list(positives)
    negatives = dict.fromkeys(
        clean_words[:: 1 + len(clean_words) // (2 * _HARD_WORDS_PER_REFIT)]
    )
    model = _fit_kernel_svm(positives, list(negatives), landmarks, max_skipped)
    for _ in range(_REFITS):
        margin_by_word = dict(zip(candidates, model.margins(candidates), strict=True))
        positives = Counter(max(bag, key=margin_by_word.get) for bag in bags)
        hard_negative_idx = np.argsort(-model.margins(clean_words), kind="stable")[
            :_HARD_WORDS_PER_REFIT
        ]
        negatives = (
            dict.fromkeys(clean_words[idx] for idx in hard_negative_idx) | negatives
        )
        augmented_positives = positives + _obfuscate_words(positives, rng, landmarks)
        model = _fit_kernel_svm(
            augmented_positives, list(negatives), landmarks, max_skipped
        )
    calibration_words = [
        *negatives,
        *(word for word in candidates if clean_counts[word]),
    ]
    single_word_threshold = max(
        0.0, float(model.margins(calibration_words).max()) + _CLEARANCE
    )
    return model._replace(lone_margin=single_word_threshold, window_words=window_words)


def _obfuscate_words(
    word_counts: Counter[str], rng: np.random.Generator, max_words: int
) -> Counter[str]:
    """Generate weighted variants with ``#`` inserted at random, as data augmentation for robustness to obfuscation."""
    variants: Counter[str] = Counter()
    for word, count in word_counts.most_common(max_words):
        positions = rng.permutation(np.arange(1, len(word)))[
            : _DISGUISES * min(count - 1, 3)
        ]
        variants.update(
            {f"{word[:pos]}#{word[pos:]}": _DISGUISE_WEIGHT for pos in positions}
        )
    return variants


def _fit_kernel_svm(
    positives: Counter[str], negatives: list[str], size: int, max_skipped: int
) -> ToxicityModel:
    """Fit an SVM on Nyström features, using the most frequent positives and the first negatives as landmarks."""
    top_positives = [
        word for word, count in positives.most_common(size // 2) if count >= 1
    ]
    landmarks = LandmarkIndex(
        [*top_positives, *islice(negatives, size - len(top_positives))], max_skipped
    )

    def compute_kernel(words: Sequence[str]) -> np.ndarray:
        return np.concatenate(
            [
                (block**_KERNEL_DEGREE).astype(np.float32)
                for block in landmarks.similarities(words)
            ]
        )

    eigenvalues, eigenvectors = np.linalg.eigh(compute_kernel(landmarks.words))
    whitening = eigenvectors[:, eigenvalues > 1e-4] / np.sqrt(
        eigenvalues[eigenvalues > 1e-4]
    )
    features = compute_kernel([*positives, *negatives]) @ whitening
    signs = np.repeat([1.0, -1.0], [len(positives), len(negatives)])
    costs = _SVM_PENALTY * np.append(
        np.sqrt(list(positives.values())), np.ones(len(negatives))
    )
    solution = _solve_svm(
        np.pad(features, ((0, 0), (0, 1)), constant_values=1), signs, costs
    )
    return ToxicityModel(landmarks, whitening @ solution[:-1], float(solution[-1]))


def _solve_svm(
    features: np.ndarray, signs: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Minimise ``|w|² + Σ cost · max(0, 1 - sign · w·x)²`` with Newton's method (Keerthi and DeCoste, JMLR 2005)."""

    def compute_slack(weights: np.ndarray) -> np.ndarray:
        return np.maximum(0, 1 - signs * (features @ weights.astype(features.dtype)))

    def compute_loss(weights: np.ndarray) -> float:
        return weights @ weights + costs @ compute_slack(weights) ** 2

    weights = np.zeros(features.shape[1])
    while True:
        support_mask = compute_slack(weights) > 0
        scaled = features[support_mask] * np.sqrt(costs[support_mask, None]).astype(
            features.dtype
        )
        target = scaled.T @ (signs * np.sqrt(costs))[support_mask].astype(
            features.dtype
        )
        step = (
            np.linalg.solve(np.eye(len(weights)) + scaled.T @ scaled, target) - weights
        )
        best_weights = min(
            (weights + step / 2**halvings for halvings in range(6)), key=compute_loss
        )
        if compute_loss(best_weights) > compute_loss(weights) * (1 - 1e-4):
            return weights
        weights = best_weights


def _tokenise(text: str) -> list[str]:
    """Lowercase the text and split on whitespace, merging letters that are s p a c e d out into one token."""
    normalised = " " + text.lower().replace("\n", " ")
    return _SPACED_OUT.sub(
        lambda match: " " + match[0].replace(" ", ""), normalised
    ).split()


def _token_variants(token: str) -> list[str]:
    """Return a token's alphanumeric parts and their concatenation, since punctuation may separate or obfuscate words."""
    parts = [token] if token.isalnum() else _LETTERS.findall(token)
    return [*parts, "".join(parts)] if len(parts) > 1 else parts


def _extract_words(sentence: str) -> list[str]:
    return [word for token in _tokenise(sentence) for word in _token_variants(token)]
