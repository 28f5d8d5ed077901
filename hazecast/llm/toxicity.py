"""A toxicity classifier: FTRL-proximal logistic regression over hashed n-grams and skip-grams.

Labelled texts are hash-partitioned into shards of a fixed target size. Each shard is trained with
FTRL-proximal (McMahan et al. 2013), whose per-coordinate learning rate adapts quickly to rare words
and whose L1 threshold keeps nearly all weights at exactly zero. Spark averages the weights across
shards, and the resulting sparse model is broadcast for scoring. A shard's weights depend only on
its rows, so failed tasks are safe to retry.
"""

import math
import sys
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    count,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from hazecast.llm import arrays
from hazecast.llm.columns import text_or_empty
from hazecast.llm.joins import LookupTable
from hazecast.llm.shipping import broadcast_object
from hazecast.session import create_small_df, repartition_across_cores

WEIGHTS_SCHEMA = "feature long, weight double"
INTERCEPT_FEATURE_ID = 0

# Longer texts take their maximum passage score, so that length cannot dilute a toxic passage.
PASSAGE_WORDS = 500

# Word prefixes are also features, so that inflected forms of an insult share a weight.
_STEM_BYTES = (4, 6)

# Word distances for bigrams and skip-grams. Pair features have odd hashes, word features even.
_PAIR_DISTANCES = (1, 2)
_PAIR_SCALE = 0.25

# Smoothing pseudo-counts that limit the influence of very short texts and very rare features.
_PRIOR_FEATURES = 300
_PRIOR_TEXTS = 10

# Non-ASCII characters are word characters, except Latin-1 symbols and General Punctuation.
_UNICODE_PUNCTUATION_PATTERN = r"[\x{A0}-\x{BF}\x{2000}-\x{206F}]"
_IS_WORD_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])
_FILTER_MASK = (1 << 22) - 1


def features(
    texts: pa.Array, passage_words: int = sys.maxsize
) -> tuple[np.ndarray, ...]:
    """Return each feature's passage ID and 64-bit hash, and each text's passage count.

    Each text is split evenly into as few passages as ``passage_words`` allows, and at least one.
    """
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(texts), _UNICODE_PUNCTUATION_PATTERN, " "
    )
    data, offsets = arrays.flatten_bytes(normalised)
    starts, ends, counts = arrays.find_marked_runs(_IS_WORD_BYTE[data], offsets)
    num_passages = np.maximum(-(-counts // passage_words), 1)
    row, pos = arrays.expand_counts(counts)
    passage_ids = (np.cumsum(num_passages) - num_passages)[row] + pos * num_passages[
        row
    ] // counts[row]
    words = arrays.hash_spans(data, starts, ends)
    prefixes = arrays.octets(data)[starts]
    parts = [(passage_ids, words << 1)]
    for size in _STEM_BYTES:
        mask = ends - starts >= size
        parts.append(
            (
                passage_ids[mask],
                arrays.mix64(~(prefixes[mask] & arrays.LOW_BYTE_MASKS[size])) << 1,
            )
        )
    for distance in _PAIR_DISTANCES:
        pairs = arrays.mix64(
            words[:-distance] * arrays.GOLDEN_RATIO_64 + words[distance:] + distance
        )
        same_passage = passage_ids[:-distance] == passage_ids[distance:]
        parts.append(
            (passage_ids[distance:][same_passage], pairs[same_passage] << 1 | 1)
        )
    passage_ids, hashes = map(np.concatenate, zip(*parts))
    return passage_ids, hashes.view(np.int64), num_passages


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def _compute_frequencies(counts: np.ndarray, total: np.ndarray | int) -> np.ndarray:
    """Return smoothed occurrences per 10,000 features for a text with ``total`` features."""
    return 10_000 * counts / (total + _PRIOR_FEATURES)


class Example(NamedTuple):
    """A text's sparse feature vector: the active indices and their values."""

    active: np.ndarray
    values: np.ndarray


def _build_examples(texts: pa.Array) -> tuple[np.ndarray, list[Example]]:
    """Return the features found in at least two texts, and each text's sparse vector over them."""
    feature_sets, frequencies = [], []
    for batch in arrays.iter_text_slices(texts):
        passage_ids, hashes, num_passages = features(texts[batch])
        sizes = np.bincount(passage_ids, minlength=len(num_passages))
        for text_hashes in np.split(
            hashes[np.argsort(passage_ids, kind="stable")], np.cumsum(sizes)[:-1]
        ):
            distinct, counts = np.unique(text_hashes, return_counts=True)
            feature_sets.append(distinct)
            frequencies.append(
                _compute_frequencies(counts, len(text_hashes)).astype(np.float32)
            )
    all_hashes = np.concatenate(feature_sets)
    all_hashes.sort()
    vocab = pc.unique(all_hashes[1:][all_hashes[1:] == all_hashes[:-1]])
    indices = (
        pc.index_in(pa.chunked_array(feature_sets), vocab).fill_null(-1).to_numpy()
    )
    by_text = zip(
        np.split(indices, np.cumsum(list(map(len, feature_sets)))[:-1]), frequencies
    )
    return vocab.to_numpy(), [
        Example(idx[idx >= 0], values[idx >= 0]) for idx, values in by_text
    ]


@dataclass(frozen=True)
class FtrlOptimizer:
    """FTRL-proximal with per-coordinate learning rate ``alpha / (beta + sqrt(sum(grad**2)))``."""

    alpha: float = 0.4
    beta: float = 1.0
    l1: float = 2.0
    l2: float = 0.1
    epochs: int = 6
    seed: int = 0

    def weights(self, z: np.ndarray, sqrt_n: np.ndarray) -> np.ndarray:
        return (np.clip(z, -self.l1, self.l1) - z) / (
            (self.beta + sqrt_n) / self.alpha + self.l2
        )

    def learn(
        self, examples: list[Example], labels: np.ndarray, num_features: int
    ) -> np.ndarray:
        z, sqrt_n = np.zeros((2, num_features))
        rng = np.random.default_rng(self.seed)
        for _ in range(self.epochs):
            for i in rng.permutation(len(examples)):
                active = examples[i].active.astype(np.intp)
                values = examples[i].values
                old_sqrt_n = sqrt_n[active]
                weights = self.weights(z[active], old_sqrt_n)
                gradient = (_sigmoid((weights * values).sum()) - labels[i]) * values
                sqrt_n[active] = new_sqrt_n = np.sqrt(old_sqrt_n**2 + gradient**2)
                z[active] += gradient - (new_sqrt_n - old_sqrt_n) / self.alpha * weights
        return self.weights(z, sqrt_n)

    def fit_shard(self, shard: pa.Table) -> pa.Table:
        """Fit one shard of ``text, label`` rows and return its non-zero weights and intercept.

        Each feature's frequency is scaled by how far the toxic rate of the texts containing it
        deviates from the base rate (after Wang and Manning 2012), so that thousands of harmless
        words do not outweigh a few insults. The returned weights include this scaling.
        """
        shard = shard.sort_by("text")
        labels = shard["label"].to_numpy()
        vocab, examples = _build_examples(shard["text"].combine_chunks())
        doc_counts, toxic_counts = np.zeros((2, len(vocab)))
        for example, label in zip(examples, labels):
            doc_counts[example.active] += 1
            toxic_counts[example.active] += label
        base_rate = toxic_counts.sum() / max(doc_counts.sum(), 1)
        scales = np.abs(toxic_counts - base_rate * doc_counts) / (
            doc_counts + _PRIOR_TEXTS
        )
        scales[vocab % 2 == 1] *= _PAIR_SCALE
        vocab, scales = np.append(vocab, INTERCEPT_FEATURE_ID), np.append(scales, 1)
        examples = [
            Example(np.append(active, -1), np.append(values * scales[active], 1))
            for active, values in examples
        ]
        weights = self.learn(examples, labels, len(vocab)) * scales
        keep_mask = (weights != 0) | (vocab == INTERCEPT_FEATURE_ID)
        return pa.table({"feature": vocab[keep_mask], "weight": weights[keep_mask]})


class ToxicityModel:
    """Sparse logistic model. A passage's margin is the intercept plus its weighted frequencies."""

    def __init__(self, weights: dict[int, float]):
        self.weights = weights

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        optimizer: FtrlOptimizer = FtrlOptimizer(),
        shard_bytes: int = 8 << 20,
        max_features: int = 100_000,
        label_col: str = "toxic",
    ) -> Self:
        """Train on all ``docs`` (``doc_id, text``) that have a 0 or 1 label in ``labels``.

        Null IDs and other label values are ignored. Texts are deduplicated and repeated labels are
        averaged. The model keeps the ``max_features`` largest weights by magnitude. With no
        labelled texts, it has no weights and scores every text as 0.
        """
        valid_labels = labels.filter(col(label_col).cast("double").isin(0, 1))
        means = valid_labels.groupBy("doc_id").agg(
            avg(col(label_col).cast("double")).alias("label")
        )
        texts = docs.select("doc_id", text_or_empty("text").alias("text"))
        labelled_df = (
            LookupTable(means, "doc_id", "label")
            .attach(texts, "doc_id", "label")
            .dropna()
        )
        [total_bytes] = labelled_df.agg(F.sum(octet_length("text") + 100)).first()
        if not total_bytes:
            return cls({})
        num_shards = math.ceil(total_bytes / shard_bytes)
        deduped_df = labelled_df.groupBy("text").agg(avg("label").alias("label"))
        sharded_df = deduped_df.withColumn(
            "shard", pmod(xxhash64("text"), lit(num_shards))
        )
        per_shard = repartition_across_cores(sharded_df, "shard").groupBy("shard")
        per_shard = per_shard.applyInArrow(
            lambda shard: optimizer.fit_shard(shard), WEIGHTS_SCHEMA
        )
        # Decimal sums are order-independent. Every non-empty shard emits an intercept.
        weight_sum = (
            F.sum(col("weight").cast("decimal(18, 9)")).cast("double").alias("total")
        )
        sums_df = per_shard.groupBy("feature").agg(
            weight_sum, count("*").alias("shards")
        )
        sort_keys = (col("feature") != INTERCEPT_FEATURE_ID, -F.abs("total"), "feature")
        top_features = sums_df.orderBy(*sort_keys).limit(max_features).collect()
        return cls(
            {row.feature: row.total / top_features[0].shards for row in top_features}
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the weights as a DataFrame that can be saved in any format."""
        return create_small_df(spark, self.weights.items(), WEIGHTS_SCHEMA)

    @classmethod
    def from_frame(cls, weights: DataFrame) -> Self:
        return cls(dict(weights.select("feature", "weight").collect()))

    def transform(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``score`` (0 to 1) and ``predicted`` (1 if the score is at least 0.5, else 0).

        The score depends only on the text and covers every passage, so identical texts get the
        same score. Null or empty texts get the intercept-only score. No shuffle is required.
        """
        model_bc = broadcast_object(docs.sparkSession, self)

        @arrow_udf("double")
        def score_udf(texts: pa.Array) -> pa.Array:
            scores = np.zeros(len(texts))
            for batch in (
                arrays.iter_text_slices(texts) if model_bc.value.weights else ()
            ):
                scores[batch] = model_bc.value.score(texts[batch])
            return pa.array(scores)

        scored_df = docs.withColumn("score", score_udf(text_or_empty(text_col)))
        return scored_df.withColumn("predicted", (col("score") >= 0.5).cast("int"))

    def score(self, texts: pa.Array) -> np.ndarray:
        vocab, weights, prefilter = self._tables
        passage_ids, hashes, num_passages = features(texts, PASSAGE_WORDS)
        candidates = np.flatnonzero(prefilter[hashes & _FILTER_MASK])
        indices = np.searchsorted(vocab, hashes[candidates]).clip(max=len(vocab) - 1)
        hits = (passage_ids[candidates] * len(vocab) + indices)[
            vocab[indices] == hashes[candidates]
        ]
        hits, counts = np.unique(hits, return_counts=True)
        passage, feature = np.divmod(hits, len(vocab))
        terms = weights[feature] * _compute_frequencies(
            counts, np.bincount(passage_ids)[passage]
        )
        margins = np.bincount(passage, terms, num_passages.sum())
        max_margins = np.maximum.reduceat(
            margins, np.cumsum(num_passages) - num_passages
        )
        return _sigmoid(max_margins + self.weights.get(INTERCEPT_FEATURE_ID, 0.0))

    @cached_property
    def _tables(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        vocab, weights = map(np.array, zip(*sorted(self.weights.items())))
        prefilter = np.zeros(_FILTER_MASK + 1, bool)
        prefilter[vocab & _FILTER_MASK] = True
        return vocab, weights, prefilter
