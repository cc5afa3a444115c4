"""Toxicity classification with multiple-instance learning: labels are per document, but the model scores sentences.

A sentence's toxicity probability is a logistic function of its word weights. A document is clean only if every
sentence is, so its score is the noisy-OR 1 - (1 - leak) * prod(1 - p). The leak term models toxicity that no
sentence explains. Training maximises the likelihood of the document labels, which attributes toxicity to the few
sentences that explain them. Weights are non-negative, so benign words cannot offset toxic ones.
"""

from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64

from tickloom.llm.arrays import (
    factorize,
    make_list_array,
    splitmix64,
    make_struct_array,
)
from tickloom.llm.groups import row_key, with_struct_fields, workspace
from tickloom.llm.text import Words, map_texts, hash_byte_ranges, sanitize_text

SCORE_SCHEMA = "struct<score: double, offending_sentences: array<struct<start: long, end: long, score: double>>>"
MODEL_SCHEMA = "features binary, weights array<double>, bias double, leak double"

IS_WORD_BYTE = np.array([byte > 0x7F or chr(byte).isalnum() for byte in range(256)])
IS_SENTENCE_END = np.isin(np.arange(256), list(b".!?\n"))
# Prefixes and suffixes are features alongside the whole word, so the model generalises to unseen word forms.
PREFIX_BYTES = (4, 5, 6, 7, 8)
SUFFIX_BYTES = (4, 6)

MAX_FEATURES = 20_000
MIN_LOG_LIKELIHOOD_RATIO = 3.0
TRAINING_STEPS = 300
LEARNING_RATE = 0.3
ADAM_BETAS = (0.9, 0.95)
INITIAL_LOGIT = -6.0
MIN_LOGIT = -16.0


@dataclass(frozen=True)
class ToxicityModel:
    """Weights for up to `MAX_FEATURES` hashed features, plus the sentence-level bias and the leak, both as logits."""

    features: np.ndarray
    weights: np.ndarray
    bias: float
    leak: float


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 10_000,
    sample_bytes: int = 8 << 20,
    penalty: float = 3.0,
) -> ToxicityModel:
    """Train on the documents labelled 0 or 1 in `labels` (`doc_id`, `toxic`); conflicting labels resolve to 1.

    A single task fits the model on a stratified sample. Each class contributes up to `sample_rows` whole documents
    totalling at most `sample_bytes`, selected by hash and reweighted to the class size. Duplicate rows count once.
    Each weight has an L1 penalty of `penalty` divided by its feature's log-likelihood ratio (adaptive lasso), which
    stops rare words from overfitting to label noise. Without toxic examples, every text scores close to 0.
    """
    labels_by_id = labels.where(col("toxic").cast("int").isin(0, 1)).groupBy(
        col("doc_id").alias("id")
    )
    texts_df = docs.select(
        row_key("doc_id", "text").alias("key"), sanitize_text().alias("text")
    )
    sizes_df = texts_df.select(
        "key", "key.id", octet_length("text").alias("bytes")
    ).where(col("bytes") <= sample_bytes)
    with workspace(docs.sparkSession) as materialize:
        labelled_df = materialize(
            sizes_df.distinct().join(
                labels_by_id.agg(F.max("toxic").cast("int").alias("toxic")), "id"
            )
        )
        samples = [
            _sample_documents(
                labelled_df.where(col("toxic") == label), sample_rows, sample_bytes
            )
            for label in (0, 1)
        ]
    if not len(samples[1]):
        return ToxicityModel(np.empty(0, np.uint64), np.empty(0), MIN_LOGIT, MIN_LOGIT)
    sample_keys_df = broadcast(
        docs.sparkSession.createDataFrame(pa.concat_tables(samples))
    )
    train_df = texts_df.join(sample_keys_df, "key").dropDuplicates(["key"]).drop("key")
    (fitted,) = (
        train_df.repartition(1)
        .mapInArrow(partial(_fit_sample, penalty=penalty), MODEL_SCHEMA)
        .collect()
    )
    return ToxicityModel(
        np.frombuffer(fitted.features, np.uint64),
        np.array(fitted.weights),
        fitted.bias,
        fitted.leak,
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, sentence_threshold: float = 0.5
) -> DataFrame:
    """Add `score` (0 to 1) and `offending_sentences`, the sentences that score at least `sentence_threshold`.

    Each sentence is reported as a zero-based, half-open character range with its score. Only `text` is read;
    a text that is null or has no words gets the leak probability as its score.
    """
    return with_struct_fields(
        docs,
        map_texts(
            partial(_score_texts, model=model, threshold=sentence_threshold),
            SCORE_SCHEMA,
        ),
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows of `docs` that score below `threshold`, unchanged."""
    return docs.where(
        map_texts(
            partial(_score_texts, model=model, threshold=threshold), SCORE_SCHEMA
        )["score"]
        < threshold
    )


class _Sentences:
    """Sentence boundaries and hashed word features for a batch of texts.

    Sentence s contains the words from `edges[s]` up to `edges[s + 1]` (exclusive) and belongs to text `owner[s]`.
    `codes` maps each word to its vocabulary index, and column c of `features` holds the feature hashes of
    vocabulary entry c, with 0 for a missing feature.
    """

    def __init__(self, texts: pa.Array):
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(texts), r"[^\pL\pM\pN\x00-\x7F]", " "
        )
        self.words = words = Words.of(normalized, IS_WORD_BYTE)
        terminators = np.flatnonzero(IS_SENTENCE_END.take(words.data))
        terminators = terminators[
            (words.data[terminators] == ord("\n"))
            | ~IS_WORD_BYTE[words.data.take(terminators + 1, mode="clip")]
        ]
        self.edges = np.unique(np.append(0, np.searchsorted(words.starts, terminators)))
        self.owner = np.searchsorted(words.first, self.edges[:-1], "right") - 1

        hashes = words.hashes()
        self.codes, unique_idx = factorize(hashes)
        starts = words.starts[unique_idx]
        ends = words.ends[unique_idx]
        affix_ranges = [(starts, starts + size) for size in PREFIX_BYTES] + [
            (ends - size, ends) for size in SUFFIX_BYTES
        ]
        self.features = np.zeros((1 + len(affix_ranges), len(unique_idx)), np.uint64)
        self.features[0] = hashes[unique_idx]
        for affix_type, (low, high) in enumerate(affix_ranges, 1):
            fits = high - low <= ends - starts
            self.features[affix_type, fits] = splitmix64(
                hash_byte_ranges(words.data, low[fits], high[fits])
                + np.uint64(affix_type)
            )

    def character_ranges(
        self, sentence_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end character offsets of the given sentences within their texts."""
        words = self.words
        first = self.edges[sentence_idx]
        last = self.edges[sentence_idx + 1] - 1
        byte_offsets = np.array(
            [
                words.bounds[self.owner[sentence_idx]],
                words.starts[first],
                words.ends[last],
            ]
        )
        text_start, start, end = byte_offsets - np.searchsorted(
            np.flatnonzero(words.data & 0xC0 == 0x80), byte_offsets
        )
        return start - text_start, end - text_start


def _score_texts(texts: pa.Array, model: ToxicityModel, threshold: float) -> pa.Array:
    sentences = _Sentences(texts)
    feature_idx = (
        pc.index_in(sentences.features.ravel(), pa.array(model.features))
        .fill_null(-1)
        .to_numpy()
    )
    word_weights = (
        np.append(model.weights, 0)[feature_idx]
        .reshape(sentences.features.shape)
        .sum(axis=0)
    )
    logits = model.bias + np.add.reduceat(
        word_weights[sentences.codes], sentences.edges[:-1]
    )
    hazards = _softplus(model.leak) + np.bincount(
        sentences.owner, _softplus(logits), len(texts)
    )
    offending_idx = np.flatnonzero(_sigmoid(logits) >= threshold)
    start, end = sentences.character_ranges(offending_idx)
    spans = make_struct_array(
        start=start, end=end, score=_sigmoid(logits[offending_idx])
    )
    span_offsets = np.searchsorted(
        sentences.owner[offending_idx], np.arange(len(texts) + 1)
    )
    return make_struct_array(
        score=-np.expm1(-hazards),
        offending_sentences=make_list_array(spans, span_offsets),
    )


def _sample_documents(
    labelled_df: DataFrame, max_rows: int, max_bytes: int
) -> pa.Table:
    sample = (
        labelled_df.withColumn("draw", xxhash64("key"))
        .orderBy("draw")
        .limit(max_rows)
        .toArrow()
    )
    sample = sample.filter(np.cumsum(sample["bytes"].to_numpy()) <= max_bytes)
    return sample.append_column(
        "stands_for",
        pa.array(np.full(len(sample), labelled_df.count() / max(1, len(sample)))),
    )


def _fit_sample(
    batches: Iterator[pa.RecordBatch], penalty: float
) -> Iterator[pa.RecordBatch]:
    sample = pa.concat_batches(list(batches)).sort_by("draw")
    is_toxic = sample["toxic"].to_numpy() == 1
    sample_weights = sample["stands_for"].to_numpy()
    model = _fit_noisy_or(
        _Sentences(sample["text"]),
        is_toxic,
        sample_weights / sample_weights.min(),
        penalty,
    )
    yield pa.RecordBatch.from_pylist(
        [asdict(model) | {"features": model.features.tobytes()}]
    )


def _select_candidate_features(
    sentences: _Sentences, is_toxic: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Select the features that are over-represented in toxic documents.

    Returns the candidate features, their log-likelihood ratios, and the candidate index of each entry of
    `sentences.features`, which is -1 for features that were not selected.
    """
    vocab_size = sentences.features.shape[1]
    doc_word_keys = (
        np.repeat(np.arange(len(is_toxic)) * vocab_size, sentences.words.counts)
        + sentences.codes
    )
    doc_idx, word_idx = np.divmod(
        pc.unique(doc_word_keys).to_numpy(), max(1, vocab_size)
    )
    features, feature_idx = np.unique(sentences.features, return_inverse=True)
    feature_idx = feature_idx.reshape(sentences.features.shape)
    doc_freqs = (
        np.bincount(word_idx[is_toxic[doc_idx] == label], minlength=vocab_size)
        for label in (False, True)
    )
    observed = np.array(
        [
            np.bincount(
                feature_idx.ravel(), np.tile(row, len(feature_idx)), len(features)
            )
            for row in doc_freqs
        ]
    )
    expected = np.outer(
        np.bincount(is_toxic[doc_idx], minlength=2) + 1, observed.sum(axis=0)
    ) / (len(doc_idx) + 2)
    llr = np.sum(observed * np.log(np.maximum(observed, 1) / expected), axis=0)
    eligible = np.flatnonzero(
        (observed[1] > np.maximum(expected[1], 1))
        & (llr >= MIN_LOG_LIKELIHOOD_RATIO)
        & (features != 0)
    )
    selected = eligible[np.argsort(-llr[eligible], kind="stable")[:MAX_FEATURES]]
    candidate_idx = np.full(len(features), -1)
    candidate_idx[selected] = np.arange(len(selected))
    return features[selected], llr[selected], candidate_idx[feature_idx]


def _fit_noisy_or(
    sentences: _Sentences,
    is_toxic: np.ndarray,
    sample_weights: np.ndarray,
    penalty: float,
) -> ToxicityModel:
    """Minimise the penalised noisy-OR loss, where a document is clean with probability exp(-hazard)."""
    features, llr, candidate_idx = _select_candidate_features(sentences, is_toxic)
    feature_idx = candidate_idx[candidate_idx >= 0]
    word_idx = np.nonzero(candidate_idx >= 0)[1]
    vocab_size = candidate_idx.shape[1]
    tokens = np.flatnonzero((candidate_idx >= 0).any(axis=0)[sentences.codes])
    active_sentences, token_sentence = np.unique(
        np.searchsorted(sentences.edges, tokens, "right") - 1, return_inverse=True
    )
    token_word = sentences.codes[tokens]
    doc_idx = sentences.owner[active_sentences]
    # Sentences with no candidate feature all have the bias as their logit, so only their count per document matters.
    num_featureless = np.bincount(
        np.delete(sentences.owner, active_sentences), minlength=len(is_toxic)
    )

    def compute_gradient(params: np.ndarray) -> np.ndarray:
        weights, (bias, leak) = params[:-2], params[-2:]
        word_weights = np.bincount(word_idx, weights[feature_idx], vocab_size)
        logits = bias + np.bincount(
            token_sentence, word_weights[token_word], len(doc_idx)
        )
        hazards = (
            _softplus(leak)
            + num_featureless * _softplus(bias)
            + np.bincount(doc_idx, _softplus(logits), len(is_toxic))
        )
        grad_hazard = sample_weights * np.where(
            is_toxic, np.exp(-hazards) / np.expm1(-hazards), 1
        )
        grad_logit = grad_hazard[doc_idx] * _sigmoid(logits)
        grad_word = np.bincount(token_word, grad_logit[token_sentence], vocab_size)
        grad_weight = (
            np.bincount(feature_idx, grad_word[word_idx], len(features)) + penalty / llr
        )
        grad_bias = grad_logit.sum() + np.sum(grad_hazard * num_featureless) * _sigmoid(
            bias
        )
        return np.append(grad_weight, [grad_bias, grad_hazard.sum() * _sigmoid(leak)])

    fitted = _minimise_with_adam(
        compute_gradient,
        lowest=np.append(np.zeros(len(features)), [MIN_LOGIT, MIN_LOGIT]),
    )
    is_nonzero = fitted[:-2] > 0
    return ToxicityModel(features[is_nonzero], fitted[:-2][is_nonzero], *fitted[-2:])


def _minimise_with_adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray], lowest: np.ndarray
) -> np.ndarray:
    """Run projected Adam with lower bounds `lowest`, decaying the learning rate linearly over the second half."""
    params = np.maximum(lowest, INITIAL_LOGIT)
    momentum, variance = np.zeros((2, len(params)))
    for step in range(1, TRAINING_STEPS + 1):
        grad = gradient_fn(params)
        momentum += (
            (grad - momentum) * (1 - ADAM_BETAS[0]) / (1 - ADAM_BETAS[0] ** step)
        )
        variance += (
            (grad**2 - variance) * (1 - ADAM_BETAS[1]) / (1 - ADAM_BETAS[1] ** step)
        )
        learning_rate = LEARNING_RATE * min(1, 2 * (1 - step / TRAINING_STEPS))
        params = np.maximum(
            lowest, params - learning_rate * momentum / (np.sqrt(variance) + 1e-8)
        )
    return params


def _softplus(logits: np.ndarray | float) -> np.ndarray:
    return np.maximum(logits, 0) + np.log1p(np.exp(-np.abs(logits)))


def _sigmoid(logits: np.ndarray | float) -> np.ndarray:
    return 1 / (1 + np.exp(-logits))
