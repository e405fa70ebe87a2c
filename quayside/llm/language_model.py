"""Score documents with a neural language model trained on the whole corpus.

Tokens are ASCII-lowercased words, plus one end token per text. A token's probability is
P(class | context) * P(token | class): a log-bilinear model predicts the class from the preceding
words, and the second factor comes from counts with add-half smoothing. The most frequent tokens
each have their own class; the rest are bucketed by frequency and last character. Probabilities are
therefore exactly normalised for any vocabulary size, at a few hundred multiplications per token.

Each partition trains a replica of the model, and Spark averages the replicas after every training
round. Counts of the most frequent words are broadcast; the rest are looked up with a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.corpus import stored
from quayside.llm.log_bilinear import GROUP_SIZE, LogBilinear
from quayside.llm.words import TokenizedTexts, iter_chunks, build_list_array, map_texts
from quayside.operators.lookup import lookup_join

END_TOKEN = ""
MAX_VOCAB_TOKEN_BYTES = 64
N_BANDS = 12
CHUNK_BYTES = 2 << 20

# Maps a token's last byte to its ending class: letter, full stop, comma, digit or symbol.
ENDING_CLASSES = np.array(
    [0 if code > 127 or chr(code).isalpha() else 4 for code in range(256)]
)
(
    ENDING_CLASSES[list(b".?")],
    ENDING_CLASSES[list(b",;:")],
    ENDING_CLASSES[list(b"0123456789")],
) = (1, 2, 3)
N_ENDING_CLASSES = 5


@dataclass(frozen=True)
class ModelConfig:
    """Model dimensions and training hyperparameters.

    By frequency, the top `n_classes` tokens get their own class, the top `n_vectors` get their own
    context embedding, and the top `n_listed` are broadcast with their counts. Each of the `n_turns`
    rounds trains on a separate shard of the documents, so every token is used once.
    """

    n_previous: int = 3
    width: int = 16
    n_classes: int = 256
    n_vectors: int = 8192
    n_listed: int = 1 << 17
    n_turns: int = 4
    batch_tokens: int = 2048
    rate: float = 1.0


@dataclass(frozen=True)
class Vocabulary:
    """Broadcast vocabulary: the end token, followed by words in descending order of count."""

    tokens: pa.Array
    counts: np.ndarray
    design: ModelConfig

    def classes(self, ranks: np.ndarray, endings: np.ndarray) -> np.ndarray:
        """Map token ranks and endings to classes. Out-of-vocabulary (OOV) tokens have rank -1."""
        log2_buckets = np.frexp(ranks // self.design.n_classes)[1]
        bands = np.where(ranks < 0, 0, np.minimum(log2_buckets, N_BANDS - 1))
        has_own_class = (ranks >= 0) & (ranks < self.design.n_classes)
        return np.where(
            has_own_class,
            N_BANDS * N_ENDING_CLASSES + ranks,
            bands * N_ENDING_CLASSES + endings,
        )

    def encode(
        self, words: TokenizedTexts
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the rank, class and context embedding IDs of each token, including end tokens."""
        word_ranks = pc.index_in(words.values(), self.tokens).fill_null(-1).to_numpy()
        ranks = np.insert(word_ranks, words.first[1:], 0)
        endings = np.insert(ENDING_CLASSES[words.last_bytes()], words.first[1:], 0)
        classes = self.classes(ranks, endings)

        vocab_offset = N_ENDING_CLASSES + N_BANDS * N_ENDING_CLASSES
        has_embedding = (ranks >= 0) & (ranks < self.design.n_vectors)
        embedding_ids = np.where(
            has_embedding, vocab_offset + ranks, N_ENDING_CLASSES + classes
        )
        bounds = words.first + np.arange(len(words.first))
        positions = np.arange(len(ranks)) - np.repeat(bounds[:-1], np.diff(bounds))
        lags = range(1, self.design.n_previous + 1)
        previous = [
            np.where(positions < lag, vocab_offset, np.roll(embedding_ids, lag))
            for lag in lags
        ]
        return ranks, classes, np.stack([np.roll(endings, 1), *previous], axis=1)


@dataclass(frozen=True)
class LanguageModel:
    """A model trained on `n_tokens` tokens. `counts` holds `n_distinct` (token, count) rows."""

    network: LogBilinear
    vocabulary: Broadcast
    class_masses: np.ndarray
    counts: DataFrame
    n_tokens: int
    n_distinct: int

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's doc_id, n_tokens, n_known and two log10 probabilities of its text.

        `score` comes from the model and `base_score` from a unigram baseline with add-half
        smoothing. An empty text has only the end token. Unseen words get a pseudocount of 0.5.
        """
        network = self.network
        vocabulary_bc = self.vocabulary
        class_counts = self.class_masses

        def score_chunk(chunk: pa.RecordBatch) -> dict:
            words = TokenizedTexts(chunk["text"])
            ranks, classes, contexts = vocabulary_bc.value.encode(words)
            counts = np.where(ranks < 0, 0, vocabulary_bc.value.counts[ranks])
            log_per_count = network.log_probabilities(contexts, classes) - np.log(
                class_counts[classes]
            )
            starts = words.first[:-1] + np.arange(len(chunk))
            oov_indices = np.flatnonzero(ranks[ranks != 0] < 0)
            return {
                "doc_id": chunk["doc_id"],
                "n_tokens": np.diff(words.first) + 1,
                "n_listed": np.add.reduceat(counts > 0, starts, dtype=np.int64),
                "log_listed": np.add.reduceat(np.log10(counts + 0.5), starts),
                "log_per_count": np.add.reduceat(log_per_count, starts) / math.log(10),
                "unlisted": words.per_text(
                    oov_indices, words.values().take(oov_indices)
                ),
            }

        schema = """doc_id bigint, n_tokens bigint, n_listed bigint, log_listed double,
            log_per_count double, unlisted array<string>"""
        partial_scores = map_texts(
            docs.select("doc_id", "text"), score_chunk, schema, CHUNK_BYTES
        )
        partial_scores = stored(
            partial_scores.withColumn("row", F.monotonically_increasing_id()), "scores"
        )
        oov_tokens = partial_scores.select("row", F.explode("unlisted").alias("token"))
        rare_scores = (
            lookup_join(oov_tokens, self.counts, "token", how="inner")
            .groupBy("row")
            .agg(
                F.count("*").alias("n_rare"),
                F.expr("sum(log10(2 * count + 1)) AS log_rare"),
            )
        )
        log_counts = F.expr("log_listed + coalesce(log_rare, 0)")
        log_total = math.log10(self.n_tokens + 0.5 * (self.n_distinct + 1))
        return partial_scores.join(rare_scores, "row", "left").select(
            "doc_id",
            "n_tokens",
            F.expr("n_listed + coalesce(n_rare, 0) AS n_known"),
            (log_counts - F.col("n_tokens") * log_total).alias("base_score"),
            (log_counts + F.col("log_per_count")).alias("score"),
        )


def train_language_model(
    docs: DataFrame, config: ModelConfig = ModelConfig()
) -> LanguageModel:
    """Count tokens and train a model on all rows, including duplicates.

    The weights depend slightly on the input partitioning. Empty input gives a uniform model.
    """
    texts = docs.select("doc_id", "text")
    chunk_counts = map_texts(
        texts.select("text"), _count_tokens, "token string, count bigint", CHUNK_BYTES
    )
    counts = stored(
        chunk_counts.groupBy("token").agg(F.sum("count").alias("count")), "token-counts"
    )
    tokens = counts.withColumn("ending", _ending_class(F.col("token")))
    totals, min_count = _compute_token_stats(tokens, config.n_listed)
    is_candidate = (F.col("count") >= min_count) & (
        F.octet_length("token") <= MAX_VOCAB_TOKEN_BYTES
    )
    is_end = F.col("token") == END_TOKEN
    ranked_tokens = tokens.filter(is_candidate | is_end).orderBy(
        ~is_end, F.desc("count"), "token"
    )
    vocab_table = ranked_tokens.limit(config.n_listed).toArrow()
    if not totals:
        vocab_table = pa.table({"token": [END_TOKEN], "count": [0], "ending": [0]})
    vocab_tokens = vocab_table["token"].combine_chunks().cast(pa.large_string())
    vocabulary = Vocabulary(vocab_tokens, vocab_table["count"].to_numpy(), config)
    class_counts = _smoothed_class_counts(
        vocabulary, vocab_table["ending"].to_numpy(), totals
    )

    vocabulary_bc = docs.sparkSession.sparkContext.broadcast(vocabulary)
    n_contexts = (
        N_ENDING_CLASSES
        + N_BANDS * N_ENDING_CLASSES
        + max(config.n_vectors, config.n_classes)
    )
    network = LogBilinear.untrained(
        n_contexts, class_counts, config.n_previous + 1, config.width
    )
    for round_index in range(config.n_turns):
        shard = texts.filter(
            F.pmod(F.xxhash64("doc_id"), F.lit(config.n_turns)) == round_index
        )
        network = _train_and_average(
            shard.select("text"), network, vocabulary_bc, round_index
        )
    n_tokens, n_distinct = (sum(row[i] for row in totals) for i in (1, 2))
    return LanguageModel(
        network, vocabulary_bc, class_counts, counts, n_tokens, n_distinct
    )


def _count_tokens(chunk: pa.RecordBatch) -> dict:
    tokens, counts = TokenizedTexts(chunk["text"]).values().value_counts().flatten()
    return {
        "token": pa.concat_arrays([tokens, pa.array([END_TOKEN], tokens.type)]),
        "count": np.append(counts, len(chunk)),
    }


def _ending_class(token: Column) -> Column:
    return F.lit(ENDING_CLASSES.tolist())[
        F.least(F.ascii(F.right(token, F.lit(1))), F.lit(255))
    ]


def _compute_token_stats(
    tokens: DataFrame, vocab_size: int
) -> tuple[list[tuple[int, int, int]], int]:
    """Return (ending, n_tokens, n_distinct) per ending class, and a minimum count threshold.

    At least `vocab_size` tokens meet the threshold (it is 0 if there are fewer), so rarer tokens
    can be filtered out before selecting the most frequent.
    """
    histogram = tokens.groupBy("ending", F.floor(F.log2("count"))).agg(
        F.sum("count").alias("n"),
        F.count("*").alias("n_distinct"),
        F.min("count").alias("least"),
    )
    sorted_bins = histogram.toArrow().sort_by([("least", "descending")])
    thresholds = sorted_bins["least"].to_numpy()[
        np.cumsum(sorted_bins["n_distinct"]) >= vocab_size
    ]
    totals = sorted_bins.group_by("ending").aggregate(
        [("n", "sum"), ("n_distinct", "sum")]
    )
    return [tuple(row.values()) for row in totals.to_pylist()], int(
        thresholds.max(initial=0)
    )


def _smoothed_class_counts(
    vocabulary: Vocabulary, endings: np.ndarray, totals: list
) -> np.ndarray:
    """Return add-half smoothed counts per class. Unseen words share one entry per ending class."""
    token_counts = vocabulary.counts + 0.5
    classes = vocabulary.classes(np.arange(len(token_counts)), endings)
    class_counts = np.bincount(
        classes, token_counts, N_BANDS * N_ENDING_CLASSES + vocabulary.design.n_classes
    )
    class_counts[:N_ENDING_CLASSES] = 0.5
    for ending, n_tokens, n_distinct in totals:
        class_counts[ending] += (
            n_tokens + 0.5 * n_distinct - token_counts[endings == ending].sum()
        )
    return class_counts


def _train_and_average(
    texts: DataFrame, network: LogBilinear, vocabulary_bc: Broadcast, round_index: int
) -> LogBilinear:
    """Train one replica per partition and average their parameters, weighted by token count."""
    n_rows, width = network.weights.shape

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        config = vocabulary_bc.value.design
        replica = replace(network, weights=network.weights.copy())
        n_tokens = 0
        rng = np.random.default_rng([round_index, TaskContext.get().partitionId()])
        learning_rate = config.rate * (1 - round_index / config.n_turns)
        for chunk in iter_chunks(batches, CHUNK_BYTES):
            _, classes, contexts = vocabulary_bc.value.encode(
                TokenizedTexts(chunk["text"])
            )
            n_tokens += len(classes)
            groups = np.resize(
                rng.permutation(len(classes)),
                (-(-len(classes) // GROUP_SIZE), GROUP_SIZE),
            )
            for minibatch in np.array_split(
                groups, -(-groups.size // config.batch_tokens)
            ):
                replica.learn(
                    contexts.take(minibatch.ravel(), axis=0),
                    classes[minibatch.ravel()],
                    learning_rate,
                    rng,
                )
        if n_tokens:
            vectors = build_list_array(
                np.arange(n_rows + 1) * width, replica.weights.ravel().astype(float)
            )
            columns = [np.arange(n_rows), np.full(n_rows, n_tokens), vectors]
            yield pa.record_batch(columns, ["row", "n_tokens", "vector"])

    replicas = texts.mapInArrow(
        train_partition, "row bigint, n_tokens bigint, vector array<double>"
    )
    means = (
        F.expr(f"sum(vector[{i}] * n_tokens) / sum(n_tokens)") for i in range(width)
    )
    averaged = (
        replicas.groupBy("row")
        .agg(F.array(*means).alias("vector"))
        .toArrow()
        .sort_by("row")
    )
    if not averaged.num_rows:
        return network
    weights = pc.list_flatten(averaged["vector"]).to_numpy().reshape(n_rows, width)
    return replace(network, weights=weights.astype(np.float32))
