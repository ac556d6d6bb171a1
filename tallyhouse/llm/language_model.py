"""Text scoring with a class-based log-bilinear language model.

Texts are tokenized into ASCII-lowercased words followed by one end token. The network predicts a
token's class from the preceding tokens. The most frequent words each get their own class, and the
rest are bucketed by prefix. A token's probability within its class is proportional to its smoothed
corpus count, and each class reserves one pseudocount for unseen words. Probabilities therefore sum
to one over a vocabulary of any size, at a constant cost per token.

Counts are exact and stored in a distributed table. A fixed number of the most frequent words is
broadcast to avoid skewed join keys; counts for each text's rare words are looked up with a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import (
    Columns,
    annotate,
    document_text,
    select_id_and_text,
    map_slices,
    iter_slices,
)
from tallyhouse.llm.log_bilinear import LogBilinear, NoiseContrastiveTrainer
from tallyhouse.llm.ragged import Ragged
from tallyhouse.llm.top_rows import collect_top_rows
from tallyhouse.llm.words import EncodedWords, splitmix64_mix
from tallyhouse.sources.scratch import materialize

# Words are never empty, so this sentinel cannot collide with one.
END_TOKEN = ""
SMOOTHING = 0.1
# Longer words are excluded from the broadcast to bound its size in bytes.
MAX_BROADCAST_WORD_BYTES = 48

_COPIES_PER_SUM = 32
_SCORE_SCHEMA = (
    "n_tokens long, n_common long, common_log_counts double, class_score double, "
    "rare array<string>"
)


@dataclass(frozen=True)
class LanguageModelConfig:
    """Hyperparameters. ``broadcast_words`` does not affect scores if >= ``context_words``."""

    word_classes: int = 256
    spelling_classes: int = 128
    context_words: int = 4_096
    context_tokens: int = 3
    width: int = 16
    averaging_steps: int = 2
    broadcast_words: int = 1 << 18


@dataclass(frozen=True)
class Vocabulary:
    """The most frequent tokens, sorted by ``counts`` in descending order."""

    shape: LanguageModelConfig
    tokens: pa.StringArray
    counts: np.ndarray

    def ranks(self, tokens: pa.StringArray) -> np.ndarray:
        """Return each token's frequency rank, or the int32 maximum if it is out of vocabulary."""
        return (
            pc.index_in(tokens, self.tokens)
            .fill_null(np.iinfo(np.int32).max)
            .to_numpy()
        )

    def examples(
        self, tokens: EncodedWords, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's context IDs and target class. ID 0 pads the start of a text."""
        config, codes = self.shape, tokens.codes
        spelling_ids = _assign_spelling_classes(
            tokens.vocabulary, config.spelling_classes
        )
        word_ids = config.spelling_classes + ranks.astype(np.int64)
        classes = np.where(ranks < config.word_classes, word_ids, spelling_ids)[
            codes.values
        ]
        input_ids = (
            1
            + np.where(ranks < config.context_words, word_ids, spelling_ids)[
                codes.values
            ]
        )
        positions = codes.places()
        lags = range(1, config.context_tokens + 1)
        return (
            np.stack([np.roll(input_ids, k) * (positions >= k) for k in lags], axis=1),
            classes,
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained network with its smoothed class counts and the ``counts`` of all tokens."""

    network: LogBilinear
    vocabulary: Vocabulary
    class_counts: np.ndarray
    counts: DataFrame
    n_tokens: int
    n_distinct: int


def train_language_model(
    docs: DataFrame, shape: LanguageModelConfig = LanguageModelConfig()
) -> LanguageModel:
    """Count all tokens in the ``text`` column and train the network for one epoch.

    Texts are hashed into ``averaging_steps`` shards. For each shard, every task trains a replica of
    the network on its partition, and the replicas are averaged by tree aggregation. The network
    therefore depends on the input partitioning, but the counts do not. Null texts are treated as
    empty and duplicate rows are counted. Empty input gives a uniform distribution over classes.
    """
    texts_df = docs.select(document_text().alias("text"))
    counts_df = materialize(
        map_slices(
            texts_df,
            "token string, spelling int, n long",
            partial(_count_batch_tokens, shape),
            8 << 20,
        )
        .groupBy("token", "spelling")
        .agg(F.sum("n").alias("n"))
    )
    vocabulary = _build_vocabulary(counts_df, shape)
    totals, sizes = np.zeros((2, shape.spelling_classes), np.int64)
    for spelling_id, total, size in (
        counts_df.groupBy("spelling").agg(F.sum("n"), F.count("*")).collect()
    ):
        totals[spelling_id], sizes[spelling_id] = total, size
    word_class_counts = vocabulary.counts[: shape.word_classes] + SMOOTHING
    top_spelling_ids = _assign_spelling_classes(
        vocabulary.tokens[: shape.word_classes], shape.spelling_classes
    )
    spelling_class_counts = (
        totals
        + SMOOTHING * (sizes + 1)
        - np.bincount(top_spelling_ids, word_class_counts, len(totals))
    )
    class_counts = np.concatenate([spelling_class_counts, word_class_counts])
    network = LogBilinear.untrained(
        1 + shape.spelling_classes + shape.context_words,
        class_counts / class_counts.sum(),
        shape.context_tokens,
        shape.width,
    )
    for step in range(shape.averaging_steps):
        shard_df = texts_df.where(
            F.pmod(F.xxhash64("text"), shape.averaging_steps) == step
        )
        network = _train_and_average(network, vocabulary, shard_df)
    return LanguageModel(
        network,
        vocabulary,
        class_counts,
        counts_df,
        int(totals.sum()),
        int(sizes.sum()),
    )


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

    ``score`` is the text's log10 probability under the model, and ``base_score`` is the smoothed
    unigram baseline. ``n_known`` counts the tokens seen in training.

    Null or empty texts contain only the end token, and long texts are not truncated. Each row is
    scored independently, even if its ID is null or duplicated. Empty input gives empty output, and
    other columns are ignored.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(
        (model.network, model.vocabulary, model.class_counts)
    )
    indexed_df = select_id_and_text(docs).withColumn(
        "row", F.monotonically_increasing_id()
    )
    scored_df = materialize(
        annotate(
            indexed_df,
            _SCORE_SCHEMA,
            lambda texts: _score_batch(*model_bc.value, texts),
        ).drop("text")
    )
    rare_stats_df = (
        scored_df.select("row", F.explode("rare").alias("token"))
        .join(model.counts, "token")
        .groupBy("row")
        .agg(
            F.count("*").alias("n_rare"),
            F.sum(F.log10(F.col("n") + SMOOTHING)).alias("logs"),
        )
    )
    n_known = F.col("n_common") + F.zeroifnull("n_rare")
    log_counts = (
        F.col("common_log_counts")
        + F.zeroifnull("logs")
        + (F.col("n_tokens") - n_known) * math.log10(SMOOTHING)
    )
    log_total = math.log10(model.n_tokens + SMOOTHING * (model.n_distinct + 1))
    return scored_df.join(rare_stats_df, "row", "left").select(
        "doc_id",
        "n_tokens",
        n_known.alias("n_known"),
        (log_counts - F.col("n_tokens") * log_total).alias("base_score"),
        (log_counts + F.col("class_score")).alias("score"),
    )


def _tokenize(texts: pa.StringArray) -> EncodedWords:
    words = EncodedWords.split(pc.ascii_lower(texts))
    codes = np.insert(words.codes.values, words.codes.bounds[1:], len(words.vocabulary))
    return EncodedWords(
        pa.concat_arrays([words.vocabulary, pa.array([END_TOKEN])]),
        Ragged(codes, words.codes.bounds + np.arange(len(texts) + 1)),
    )


def _assign_spelling_classes(tokens: pa.StringArray, n_classes: int) -> np.ndarray:
    """Assign each token a class by hashing its first three bytes."""
    prefixes = pc.binary_slice(pc.ascii_rpad(tokens, 3).cast(pa.binary()), 0, 3).cast(
        pa.binary(3)
    )
    prefix_bytes = np.frombuffer(
        prefixes.buffers()[1], np.uint8, 3 * len(prefixes)
    ).reshape(-1, 3)
    return (
        splitmix64_mix(prefix_bytes @ [1, 1 << 8, 1 << 16]) % np.uint64(n_classes)
    ).astype(np.int32)


def _count_batch_tokens(shape: LanguageModelConfig, docs: pa.RecordBatch) -> Columns:
    tokens = _tokenize(docs["text"])
    return {
        "token": tokens.vocabulary,
        "spelling": _assign_spelling_classes(tokens.vocabulary, shape.spelling_classes),
        "n": np.bincount(tokens.codes.values),
    }


def _build_vocabulary(counts_df: DataFrame, shape: LanguageModelConfig) -> Vocabulary:
    short_tokens_df = counts_df.where(
        F.octet_length("token") <= MAX_BROADCAST_WORD_BYTES
    )
    top_tokens = collect_top_rows(
        short_tokens_df, shape.broadcast_words, F.col("n"), "token"
    )
    return Vocabulary(
        shape, top_tokens["token"].combine_chunks(), top_tokens["n"].to_numpy()
    )


def _train_and_average(
    network: LogBilinear, vocabulary: Vocabulary, texts_df: DataFrame
) -> LogBilinear:
    config = vocabulary.shape
    top_slice = slice(max(config.context_words, config.word_classes))
    model_bc = texts_df.sparkSession.sparkContext.broadcast(
        (
            network,
            Vocabulary(
                config, vocabulary.tokens[top_slice], vocabulary.counts[top_slice]
            ),
        )
    )

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, train_vocab = model_bc.value
        trainer = NoiseContrastiveTrainer(model, seed=TaskContext.get().partitionId())
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                tokens = _tokenize(batch["text"][row_slice])
                trainer.learn(
                    *train_vocab.examples(tokens, train_vocab.ranks(tokens.vocabulary))
                )
        if trainer.n_examples:
            weighted_params = trainer.n_examples * np.append(
                trainer.model.weights(), np.float64(1)
            )
            yield pa.record_batch({"weighted": [weighted_params.tobytes()]})

    replicas_rdd = texts_df.mapInArrow(train_partition, "weighted binary").rdd
    depth = max(
        2, math.ceil(math.log(replicas_rdd.getNumPartitions() + 1, _COPIES_PER_SUM))
    )
    total = replicas_rdd.map(lambda row: np.frombuffer(row[0])).treeAggregate(
        0.0, np.add, np.add, depth
    )
    return network.with_weights(total[:-1] / total[-1]) if np.ndim(total) else network


def _score_batch(
    network: LogBilinear,
    vocabulary: Vocabulary,
    class_counts: np.ndarray,
    texts: pa.StringArray,
) -> Columns:
    tokens = _tokenize(texts)
    codes = tokens.codes
    ranks = vocabulary.ranks(tokens.vocabulary)
    contexts, classes = vocabulary.examples(tokens, ranks)
    class_scores = (
        network.log_probabilities(contexts, classes) - np.log(class_counts)[classes]
    )
    common_log_counts = np.append(np.log10(vocabulary.counts + SMOOTHING), 0).take(
        ranks, mode="clip"
    )
    rare_indices = np.flatnonzero((ranks >= len(vocabulary.counts))[codes.values])
    rare_offsets = rare_indices.searchsorted(codes.bounds).astype(np.int32)
    return {
        "n_tokens": codes.lengths,
        "n_common": codes.lengths - np.diff(rare_offsets),
        "common_log_counts": codes.sum_by_row(common_log_counts[codes.values]),
        "class_score": codes.sum_by_row(class_scores) / math.log(10),
        "rare": pa.ListArray.from_arrays(
            rare_offsets, tokens.vocabulary.take(codes.values[rare_indices])
        ),
    }
