"""Toxicity classifier: a sentence-level SVM with a subsequence string kernel.

The kernel of two sentences is the sum of `string_kernel` over their word pairs, so an insult is
still detected when obfuscated with inserted characters. Nyström landmarks turn the kernel into
explicit features. A sentence's margin is then a sum of per-word scores, which executors compute
once per distinct word. A document gets its maximum sentence score, regardless of its length.

Labels may apply to single sentences or to longer texts. Every sentence in a clean text is a
negative, and training uses the hardest of them. In a toxic text, the positives are the sentences
whose word prefixes are most strongly associated with toxic texts.
"""

import random
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bargain_radar.llm import arrays
from bargain_radar.llm.batches import (
    doc_id,
    apply_text_udf,
    map_batches,
    repartition_small_corpus,
    iter_text_slices,
    sanitize_text,
)
from bargain_radar.llm.labels import sample_labels
from bargain_radar.llm.linear import fit_linear, sigmoid, squared_hinge_loss
from bargain_radar.llm.memo import WordCache
from bargain_radar.llm.sentences import MAX_WORD_LETTERS, Sentences
from bargain_radar.llm.string_kernel import Landmarks
from bargain_radar.sources.scratch import materialize_measuring, scratch_scope

THRESHOLD = 0.5

_PREFIX_LENGTHS = (3, 4, 5, 6, 7, 8, 12)
_MAX_PREFIXES = 20_000
_CONFIDENCE_SIGMAS = 3
_CANDIDATES_PER_TEXT = 4
_CANDIDATE_SCORE_RATIO = 0.7
_AUGMENTATION_RATE = 0.1
_PENALTY = 0.5
_LOG_ODDS_PER_MARGIN = 3
_TEXT_BYTES_PER_CHUNK = 4 * 1024 * 1024

WordScorer = Callable[[pa.Array], np.ndarray]
SentenceSelector = Callable[[Sentences, np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class ToxicityModel:
    """Kernel SVM whose sentence margin is `bias` plus a weighted sum of landmark kernel values."""

    landmarks: list[str]
    coefficients: np.ndarray
    bias: float

    @cached_property
    def _memo(self) -> WordCache:
        landmarks = Landmarks(pa.array(self.landmarks, pa.string()))
        return WordCache(
            lambda words: pa.array(landmarks.project(words, self.coefficients))
        )

    def word_values(self, words: pa.Array) -> np.ndarray:
        return self._memo(words).to_numpy()

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Score each text from 0 to 1, where `THRESHOLD` is the SVM decision boundary."""
        sentences = Sentences.of(texts)
        sentence_scores = sentences.totals(self.word_values(sentences.vocabulary))
        top_sentences = sentences.best(sentence_scores)
        margins = np.full(len(texts), self.bias)
        margins[sentences.texts[top_sentences]] += sentence_scores[top_sentences]
        return sigmoid(_LOG_ODDS_PER_MARGIN * margins)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 8000,
    num_landmarks: int = 512,
    num_rounds: int = 3,
) -> ToxicityModel:
    """Train on the `toxic` column of `labels`, using a sample of at most `max_documents` texts.

    Only a few sentences of bounded length are collected per text. Each round after the first adds
    hard negatives: the clean sentences that the current model scores highest. Without usable
    examples of both classes, the returned model predicts every text as non-toxic.
    """
    model = ToxicityModel([], np.zeros(0), -1.0)
    sampled_labels = F.broadcast(sample_labels(labels, "toxic", docs, max_documents))
    texts = docs.select(doc_id(), "text").join(sampled_labels, "doc_id")
    deduplicated = texts.groupBy(sanitize_text().alias("text")).agg(
        F.bool_or("label").alias("label")
    )
    num_partitions = docs.sparkSession.sparkContext.defaultParallelism
    with scratch_scope():
        sample, toxic_rate = materialize_measuring(
            deduplicated.repartition(num_partitions),
            F.avg(F.col("label").cast("double")),
        )
        if toxic_rate in (None, 0, 1):
            return model
        examples = _collect_examples(
            sample, _build_lift_scorer(sample, toxic_rate), _select_candidate_sentences
        )
        if len(examples["label"].unique()) < 2:
            return model
        model = _fit(examples, num_landmarks)
        for _ in range(num_rounds - 1):
            hard_negatives = _collect_examples(
                sample.filter("not label"), model.word_values, _select_hard_examples
            )
            examples = pa.concat_tables([examples, hard_negatives])
            model = _fit(examples, num_landmarks)
    return model


def toxicity_score(spark: SparkSession, model: ToxicityModel) -> Column:
    """Return the toxicity score of the full `text` column. Null or wordless texts score as neutral."""
    broadcast_model = spark.sparkContext.broadcast(replace(model))

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(broadcast_model.value.scores(texts))

    return apply_text_udf(spark, score, "double", slice_bytes=_TEXT_BYTES_PER_CHUNK)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's `doc_id`, `score` and `predicted` (1 if the score is at least `THRESHOLD`).

    Scores depend only on the text. Duplicate rows and rows with a null `doc_id` are scored too.
    """
    score = toxicity_score(docs.sparkSession, model).alias("score")
    scored = repartition_small_corpus(docs.select(doc_id(), "text")).select(
        "doc_id", score
    )
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out the rows that `score_toxicity` predicts to be toxic."""
    return docs.filter(toxicity_score(docs.sparkSession, model) < THRESHOLD)


def _word_prefixes(words: pa.Array) -> list[pa.Array]:
    """Return word prefixes for each of `_PREFIX_LENGTHS`. A trailing space marks a whole word."""
    terminated = pc.binary_join_element_wise(words, "", " ")
    return [
        pc.utf8_slice_codeunits(terminated, 0, length) for length in _PREFIX_LENGTHS
    ]


def _count_prefixes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each prefix's total and toxic document frequency, per batch slice."""
    for batch in batches:
        for chunk in (
            batch[rows]
            for rows in iter_text_slices(batch["text"], _TEXT_BYTES_PER_CHUNK // 2)
        ):
            sentences = Sentences.of(chunk["text"])
            dict_encoded = pc.dictionary_encode(
                pa.concat_arrays(_word_prefixes(sentences.vocabulary))
            )
            word_prefix_ids = dict_encoded.indices.to_numpy().reshape(
                len(_PREFIX_LENGTHS), -1
            )[:, sentences.words]
            word_text_ids = np.repeat(sentences.texts, np.diff(sentences.offsets))
            pairs = np.sort(
                word_prefix_ids * np.int64(len(chunk)) + word_text_ids, axis=None
            )
            prefix_ids, text_ids = np.divmod(
                pairs[arrays.mark_run_starts(pairs)], len(chunk)
            )
            is_toxic = chunk["label"].to_numpy(zero_copy_only=False)[text_ids]
            offsets = arrays.find_run_offsets(prefix_ids)
            yield pa.record_batch(
                {
                    "stem": dict_encoded.dictionary.take(prefix_ids[offsets[:-1]]),
                    "n": np.diff(offsets),
                    "toxic": np.diff(arrays.lengths_to_offsets(is_toxic)[offsets]),
                }
            )


def _build_lift_scorer(sample: DataFrame, toxic_rate: float) -> WordScorer:
    """Build a word scorer returning the maximum prefix lift (Wilson lower bound / `toxic_rate`)."""
    counts = map_batches(sample, _count_prefixes, "stem string, n bigint, toxic bigint")
    n = F.sum("n")
    toxic = F.sum("toxic")
    z = _CONFIDENCE_SIGMAS
    wilson_lower = (
        toxic + z**2 / 2 - z * F.sqrt(toxic * (n - toxic) / n + z**2 / 4)
    ) / (n + z**2)
    lifts = counts.groupBy("stem").agg((wilson_lower / toxic_rate).alias("lift"))
    top_prefixes = (
        lifts.filter("lift > 1")
        .orderBy(F.desc("lift"), "stem")
        .limit(_MAX_PREFIXES)
        .toArrow()
    )
    return partial(
        _max_prefix_lift,
        top_prefixes["stem"].combine_chunks(),
        top_prefixes["lift"].combine_chunks(),
    )


def _max_prefix_lift(stems: pa.Array, lifts: pa.Array, words: pa.Array) -> np.ndarray:
    prefix_lifts = (
        lifts.take(pc.index_in(prefixes, stems)).fill_null(0).to_numpy()
        for prefixes in _word_prefixes(words)
    )
    return np.max(list(prefix_lifts), axis=0)


def _select_candidate_sentences(
    sentences: Sentences, values: np.ndarray, is_toxic: np.ndarray
) -> np.ndarray:
    """Rank sentences by maximum word score; select the top one per clean text, a few per toxic text."""
    max_scores = values[sentences.peaks(values)]
    order = np.lexsort((-max_scores, sentences.texts))
    group_start = np.searchsorted(sentences.texts, sentences.texts)
    rank = np.arange(len(order)) - group_start
    sorted_scores = max_scores[order]
    is_candidate = (rank < _CANDIDATES_PER_TEXT) & (
        sorted_scores > _CANDIDATE_SCORE_RATIO * sorted_scores[group_start]
    )
    return order[np.where(is_toxic[sentences.texts], is_candidate, rank == 0)]


def _select_hard_examples(
    sentences: Sentences, values: np.ndarray, _: np.ndarray
) -> np.ndarray:
    """Select each text's sentence with the highest total score, from one word or many near matches."""
    return sentences.best(sentences.totals(values))


def _collect_examples(
    sample: DataFrame, word_scorer: WordScorer, selector: SentenceSelector
) -> pa.Table:
    """Collect the selected sentences, each with its top-scoring word and its text's label."""

    def select_in_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_text_slices(batch["text"], _TEXT_BYTES_PER_CHUNK):
                yield _select_sentences(batch[rows], word_scorer, selector)

    selected = map_batches(
        sample,
        select_in_partition,
        "sentence string, word string, value double, label boolean",
    )
    return selected.toArrow().sort_by(
        [(name, "ascending") for name in selected.columns]
    )


def _select_sentences(
    batch: pa.RecordBatch, word_scorer: WordScorer, selector: SentenceSelector
) -> pa.RecordBatch:
    sentences = Sentences.of(batch["text"])
    word_scores = word_scorer(sentences.vocabulary).astype(float)
    is_toxic = batch["label"].to_numpy(zero_copy_only=False)
    selected = selector(sentences, word_scores, is_toxic)
    top_word_ids = sentences.peaks(word_scores)[selected]
    return pa.record_batch(
        {
            "sentence": sentences.spell(selected),
            "word": pc.utf8_slice_codeunits(
                sentences.vocabulary.take(top_word_ids), 0, MAX_WORD_LETTERS
            ),
            "value": word_scores[top_word_ids],
            "label": is_toxic[sentences.texts[selected]],
        }
    )


def _select_landmarks(examples: pa.Table, count: int) -> list[str]:
    """Select the highest-weighted words from toxic sentences and the near matches from clean ones."""
    weights_by_label = {True: Counter(), False: Counter()}
    for row in examples.select(["word", "value", "label"]).to_pylist():
        weights_by_label[row["label"]][row["word"]] += max(row["value"], 0) ** 3
    return sorted(
        {
            word
            for weights in weights_by_label.values()
            for word, _ in weights.most_common(count // 2)
        }
    )


def _augment_with_obfuscations(examples: pa.Table) -> Iterator[tuple[str, bool]]:
    """Yield all examples, plus copies of some toxic ones with a character inserted into the top word.

    The copies teach the SVM how far from a known insult its decision boundary should lie.
    """
    rng = random.Random(0)
    for row in examples.to_pylist():
        yield row["sentence"], row["label"]
        if row["label"] and rng.random() < _AUGMENTATION_RATE:
            word = row["word"]
            position = rng.randint(1, len(row["word"]))
            yield row["sentence"].replace(
                word, f"{word[:position]}0{word[position:]}"
            ), True


def _fit(examples: pa.Table, num_landmarks: int) -> ToxicityModel:
    words = _select_landmarks(examples, num_landmarks)
    landmarks = Landmarks(pa.array(words))
    whitening = landmarks.whitening()
    label_by_text = dict(_augment_with_obfuscations(examples))
    texts = pa.array(label_by_text.keys(), pa.string())
    features = np.zeros((len(texts), whitening.shape[1]), np.float32)
    for rows in iter_text_slices(texts, 128 * 1024):
        sentences = Sentences.of(texts[rows])
        kernels = landmarks.kernel(sentences.vocabulary)
        words_per_sentence = np.split(sentences.words, sentences.offsets[1:-1])
        for text_id, word_ids in zip(sentences.texts, words_per_sentence):
            features[rows.start + text_id] += kernels[word_ids].sum(axis=0)
        features[rows] = features[rows] @ whitening.astype(np.float32)
    svm = fit_linear(
        features, np.array(list(label_by_text.values())), squared_hinge_loss, _PENALTY
    )
    return ToxicityModel(words, whitening @ svm.weights, svm.bias)
