"""Train a causal self-attention model on a full corpus and use it to score texts.

A softmax over fifty thousand subwords would cost a hundred times as much as the rest of the model,
so the output is factored by class (Goodman, "Classes for Fast Maximum Entropy Training", 2001).
Subword ids are grouped into classes of roughly equal frequency::

    P(id | context) = P(class | attention over the context) * P(id | class, previous id)

    P(id | class, previous id) = (n(previous id, id) + BACK_OFF_WEIGHT * P(id | class))
                                 / (n(previous id, class) + BACK_OFF_WEIGHT)

Bigrams are counted exactly over all training tokens, in a table that grows with the corpus. The
most frequent are broadcast and looked up during the scan; the rest are resolved with a join.

The network has an embedding for every id seen in training. It is trained for one epoch with
local SGD: each task trains on its own partition, and the weights are averaged between rounds.
Both factors sum to one, so a score is a true log probability.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from classmill.llm.attention import (
    Windows,
    class_probabilities,
    compute_gradients,
    init_weights,
)
from classmill.llm.batches import (
    LARGE_SLICE_BYTES,
    broadcast_model,
    to_list_array,
    counts_to_offsets,
    segment_sums,
    sliced_udf,
    iter_slices,
    to_struct_array,
)
from classmill.llm.frames import select_id_and_text, materialize, unit_hash
from classmill.llm.learning import Adam, RowAdam, Weights
from classmill.llm.subwords import ID_TYPE, SubwordTokenizer, deserialize_ids
from classmill.operators.partitioning import ensure_parallelism
from classmill.sources.scratch import checkpoint

# (Cumulative fraction of texts, learning rate) for each training round. The first round is short
# because weight averaging only helps once the hidden units are aligned across tasks.
TRAINING_SCHEDULE = ((0.1, 0.02), (0.4, 0.01), (1.0, 0.004))
BACK_OFF_WEIGHT = 8.0
PAIR_BYTES = 12

# Batches of a task's texts, as (concatenated token ids, token count per text).
TaskTexts = Iterator[tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class TokenizedCorpus:
    """Rows of ``doc_id``, ``text_hash``, serialized ``ids`` below ``n_ids``, and ``round``."""

    rows: DataFrame
    n_ids: int

    def where(self, condition: Column) -> "TokenizedCorpus":
        """Return the corpus filtered by ``condition``."""
        return replace(self, rows=self.rows.where(condition))


def tokenize_corpus(
    docs: DataFrame, tokenizer_path: str, key: str = "doc_id", text: str = "text"
) -> TokenizedCorpus:
    """Tokenize each text, append an EOS token, and materialize the result for later passes."""
    tokenizer = SubwordTokenizer(tokenizer_path)
    split_hash = unit_hash("doc_id", "text_hash")
    tokenized_df = (
        ensure_parallelism(select_id_and_text(docs, key, text))
        .select(
            "doc_id",
            F.xxhash64("text").alias("text_hash"),
            tokenizer.ids(docs.sparkSession, F.col("text"), tokenizer.n_ids).alias(
                "ids"
            ),
        )
        .withColumn(
            "round",
            sum((split_hash >= cutoff).cast("int") for cutoff, _ in TRAINING_SCHEDULE),
        )
    )
    return TokenizedCorpus(materialize(tokenized_df, ["round"]), tokenizer.n_ids + 1)


@dataclass(frozen=True)
class BackOffModel:
    """The model without its bigram table. Its size is bounded by the tokenizer's vocabulary.

    Each token id seen in training has its own slot (embedding index). Two special slots follow:
    one shared by all unseen ids, and one for the start of a text (BOS).

    Attributes:
        slots: the slot of each token id.
        id_scores: log10 P(id | class).
        classes: the class of each slot.
        shares: the back-off weight applied to P(id | class), per previous slot and class.
        weights: the attention network's weights, with one embedding per slot.
    """

    slots: np.ndarray
    id_scores: np.ndarray
    classes: np.ndarray
    shares: np.ndarray
    weights: Weights

    def token_scores(self, ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return per-token log10 probabilities for concatenated texts, excluding bigram gains."""
        windows = self.windows(ids, lengths)
        prev_slots = windows.inputs[:, -windows.targets.shape[1] :]
        windows = windows._replace(targets=self.classes.take(windows.targets))
        probabilities = self.shares.take(
            prev_slots * self.shares.shape[1] + windows.targets
        )
        probabilities *= np.concatenate(
            [
                class_probabilities(self.weights, inputs, targets)
                for inputs, targets, _ in windows.batches()
            ]
        )
        return np.log10(probabilities[windows.is_real]) + self.id_scores.take(ids)

    def windows(self, ids: np.ndarray, lengths: np.ndarray) -> Windows:
        """Build the network's context windows from concatenated texts."""
        return Windows.over(self.slots.take(ids), lengths, start=len(self.classes) - 1)


@dataclass(frozen=True)
class LanguageModel:
    """A back-off model combined with the gains of the bigrams seen in training.

    Attributes:
        back_off: the base model, which gives the full score for unseen bigrams.
        pairs: each observed bigram ``pair``, its count ``n``, and its log10 probability ``gain``.
    """

    back_off: BackOffModel
    pairs: DataFrame

    @property
    def slots(self) -> np.ndarray:
        """The embedding index of each token id."""
        return self.back_off.slots

    def score(
        self, corpus: TokenizedCorpus, frequent_bytes: int = 8 << 20
    ) -> DataFrame:
        """Return ``doc_id``, ``text_hash``, ``n_subwords`` and log10 probability ``score`` per row.

        A null or empty text is scored as just its EOS token, and long texts are not truncated.
        Identical texts get the same score regardless of key. Empty input gives empty output.
        ``frequent_bytes`` caps the size of the broadcast bigram table and does not affect results.
        """
        is_frequent = F.col("n") >= self._least_frequent(frequent_bytes // PAIR_BYTES)
        model_broadcast = broadcast_model(
            corpus.rows.sparkSession,
            (self.back_off, _BigramGains(self.pairs.where(is_frequent))),
        )
        score_udf = sliced_udf(
            lambda values: _score_frequent_bigrams(values, *model_broadcast.value),
            "score double, others array<bigint>",
        )
        partial_scores_df = checkpoint(
            corpus.rows.withColumn("part", score_udf("ids")).selectExpr(
                "monotonically_increasing_id() AS row",
                "doc_id",
                "text_hash",
                f"length(ids) DIV {ID_TYPE.itemsize} AS n_subwords",
                "part.*",
            )
        )
        rare_gains_df = (
            partial_scores_df.selectExpr("row", "explode(others) AS pair")
            .join(self.pairs.where(~is_frequent), "pair")
            .groupBy("row")
            .agg(F.sum("gain").alias("rare_gain"))
        )
        return partial_scores_df.join(rare_gains_df, "row", "left").selectExpr(
            "doc_id",
            "text_hash",
            "n_subwords",
            "score + zeroifnull(rare_gain) AS score",
        )

    def token_scores(self, ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return per-token log10 probabilities for concatenated texts, fetching gains via Spark."""
        bigrams = _pairs(ids, lengths, len(self.slots))
        keys_df = self.pairs.sparkSession.createDataFrame(
            pa.table({"pair": np.unique(bigrams)})
        )
        gains = _BigramGains(self.pairs.join(keys_df, "pair", "semi"))
        return self.back_off.token_scores(ids, lengths) + gains.of(bigrams)

    def _least_frequent(self, max_bigrams: int) -> int:
        """Return a minimum count threshold that selects at most ``max_bigrams`` bigrams."""
        histogram_df = self.pairs.groupBy(F.floor(4 * F.log2("n"))).agg(
            F.max("n").alias("most"), F.count("*").alias("n_pairs")
        )
        for max_count, n_bigrams in sorted(
            histogram_df.select("most", "n_pairs").collect(), reverse=True
        ):
            max_bigrams -= n_bigrams
            if max_bigrams < 0:
                return max_count + 1
        return 1


class _BigramGains:
    """In-memory gain lookup for a subset of the bigram table."""

    def __init__(self, bigrams_df: DataFrame):
        # Insert the most frequent bigrams first so they avoid hash collisions and stay in cache.
        table = bigrams_df.toArrow().sort_by([("n", "descending")])
        self._index = pd.Index(table["pair"].to_numpy())
        self._gains = np.append(table["gain"].to_numpy(), np.float32(0))

    def of(self, bigrams: np.ndarray) -> np.ndarray:
        """Return each bigram's gain: positive if it is in the lookup, otherwise 0."""
        return self._gains.take(self._index.get_indexer(bigrams))


def fit_language_model(corpus: TokenizedCorpus, n_classes: int = 32) -> LanguageModel:
    """Fit on all tokens, including duplicate rows. An empty corpus gives an untrained model.

    The network's weights depend slightly on how the rows are partitioned.
    """
    bigrams_df = checkpoint(_count_bigrams(corpus))
    id_counts = _sum_by_cell(
        bigrams_df.selectExpr("id AS cell", "n AS value"), corpus.n_ids
    )
    seen = np.flatnonzero(id_counts)
    id_counts += 1 / 32
    ranks = np.argsort(np.argsort(-id_counts, kind="stable"))
    slots = np.minimum(ranks, len(seen)).astype(np.int32)
    n_slots = len(seen) + 2
    classes = _assign_frequency_classes(
        np.bincount(slots, id_counts, n_slots), n_classes
    )
    id_classes = classes[slots]
    within_class_probs = id_counts / np.bincount(id_classes, id_counts)[id_classes]

    vocab_df = corpus.rows.sparkSession.createDataFrame(
        pa.table(
            {
                "id": seen,
                "class": id_classes[seen],
                "within_class": within_class_probs[seen],
            }
        )
    )
    bigrams_df = bigrams_df.join(F.broadcast(vocab_df), "id")
    cells_df = bigrams_df.selectExpr(
        f"previous * {n_classes} + class AS cell", "n AS value"
    )
    counts_by_prev_id = _sum_by_cell(cells_df, (corpus.n_ids + 1) * n_classes).reshape(
        -1, n_classes
    )
    class_counts = np.zeros((n_slots, n_classes))
    class_counts[np.append(slots, n_slots - 1)] = counts_by_prev_id
    model = BackOffModel(
        slots,
        np.log10(within_class_probs).astype(np.float32),
        classes,
        (BACK_OFF_WEIGHT / (class_counts + BACK_OFF_WEIGHT)).astype(np.float32),
        init_weights(n_slots, int(classes.max()) + 1),
    )
    for round_idx, (_, learning_rate) in enumerate(TRAINING_SCHEDULE):
        model = _train_round(
            model, corpus.where(F.col("round") == round_idx), learning_rate
        )
    gain_expr = f"float(log10(1 + n / ({BACK_OFF_WEIGHT}D * within_class))) AS gain"
    return LanguageModel(model, bigrams_df.selectExpr("pair", "n", gain_expr))


def _pairs(ids: np.ndarray, lengths: np.ndarray, n_ids: int) -> np.ndarray:
    """Encode each (previous id, id) bigram as one integer, using ``n_ids`` as the BOS id."""
    prev_ids = np.roll(ids, 1).astype(np.int64)
    prev_ids[counts_to_offsets(lengths)[:-1]] = n_ids
    return prev_ids * n_ids + ids


def _count_bigrams(corpus: TokenizedCorpus) -> DataFrame:
    """Return each distinct bigram ``pair`` with its count ``n``, ``previous`` id and ``id``."""
    n_ids = corpus.n_ids

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_slices(batch["ids"], LARGE_SLICE_BYTES):
                bigrams, counts = np.unique(
                    _pairs(*deserialize_ids(chunk), n_ids), return_counts=True
                )
                yield pa.record_batch({"pair": bigrams, "n": counts})

    partial_counts_df = corpus.rows.select("ids").mapInArrow(
        count_partition, "pair bigint, n bigint"
    )
    counts_df = partial_counts_df.groupBy("pair").agg(F.sum("n").alias("n"))
    return counts_df.selectExpr(
        "*", f"pair DIV {n_ids} AS previous", f"pair % {n_ids} AS id"
    )


def _score_frequent_bigrams(
    values: pa.Array, model: BackOffModel, frequent_gains: _BigramGains
) -> pa.StructArray:
    """Return each text's score including frequent bigram gains, and its unmatched bigrams."""
    ids, lengths = deserialize_ids(values)
    scores = segment_sums(model.token_scores(ids, lengths), lengths)
    bigrams = _pairs(ids, lengths, len(model.slots))
    gains = frequent_gains.of(bigrams)
    is_unmatched = gains == 0
    return to_struct_array(
        score=scores + segment_sums(gains, lengths),
        others=to_list_array(
            bigrams[is_unmatched], segment_sums(is_unmatched, lengths)
        ),
    )


def _assign_frequency_classes(slot_counts: np.ndarray, n_classes: int) -> np.ndarray:
    """Bin consecutive slots evenly by cumulative sqrt(count); frequent slots get small classes."""
    sqrt_counts = np.sqrt(slot_counts)
    quantiles = np.ceil(np.cumsum(sqrt_counts) / sqrt_counts.sum() * n_classes - 1e-9)
    return np.unique(quantiles, return_inverse=True)[1]


def _train_round(
    model: BackOffModel, corpus: TokenizedCorpus, learning_rate: float
) -> BackOffModel:
    """Run one round of local SGD and average the per-task models, weighted by token count.

    Tasks emit weight deltas, so embeddings for ids that a task never saw are not shuffled.
    """
    model_broadcast = broadcast_model(corpus.rows.sparkSession, model)

    def train_partition(texts: TaskTexts) -> np.ndarray:
        base_model = model_broadcast.value
        rng = np.random.default_rng(0)
        n_tokens = 0
        weights = {name: value.copy() for name, value in base_model.weights.items()}
        dense_weights = dict(weights)
        embedding = dense_weights.pop("embedding")
        dense_optimizer = Adam(dense_weights)
        embedding_optimizer = RowAdam(embedding)
        for ids, lengths in texts:
            n_tokens += len(ids)
            for inputs, targets, mask in (
                base_model.windows(ids, lengths).shuffled(rng).batches()
            ):
                rows, positions = _factorize_slots(inputs, len(embedding))
                batch_weights = dense_weights | {
                    "embedding": embedding.take(rows, axis=0)
                }
                grads = compute_gradients(
                    batch_weights, positions, base_model.classes.take(targets), mask
                )
                embedding_optimizer.step(rows, grads.pop("embedding"), learning_rate)
                dense_optimizer.step(grads, learning_rate)
        deltas = (
            (weights[name] - value).ravel()
            for name, value in base_model.weights.items()
        )
        return n_tokens * np.concatenate([[1.0], *deltas])

    ends = counts_to_offsets([1, *(value.size for value in model.weights.values())])[1:]
    (n_tokens,), *delta_sums = np.split(
        _sum_over_partitions(corpus, ends[-1], train_partition), ends[:-1]
    )
    if n_tokens == 0:
        return model
    averaged_weights = {
        name: value + (delta_sum / n_tokens).astype(np.float32).reshape(value.shape)
        for (name, value), delta_sum in zip(model.weights.items(), delta_sums)
    }
    return replace(model, weights=averaged_weights)


def _factorize_slots(slots: np.ndarray, n_slots: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct slots and their inverse indices, without sorting."""
    is_present = np.zeros(n_slots, bool)
    positions = np.empty(n_slots, np.intp)
    is_present.put(slots, True)
    distinct = np.flatnonzero(is_present)
    positions[distinct] = np.arange(len(distinct))
    return distinct, positions.take(slots)


def _sum_over_partitions(
    corpus: TokenizedCorpus,
    n_cells: int,
    partition_fn: Callable[[TaskTexts], np.ndarray],
) -> np.ndarray:
    """Apply ``partition_fn`` to each partition's texts and sum the resulting vectors in Spark."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vector = partition_fn(
            deserialize_ids(chunk)
            for batch in batches
            for chunk in iter_slices(batch["ids"])
        )
        indices = np.flatnonzero(vector)
        yield pa.record_batch({"cell": indices, "value": vector[indices]})

    partial_sums_df = corpus.rows.select("ids").mapInArrow(
        map_partition, "cell bigint, value double"
    )
    return _sum_by_cell(partial_sums_df, n_cells)


def _sum_by_cell(df: DataFrame, n_cells: int) -> np.ndarray:
    """Sum ``value`` by ``cell`` index and collect the result as a dense vector."""
    totals = df.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    vector = np.zeros(n_cells)
    vector[totals["cell"].to_numpy()] = totals["value"].to_numpy()
    return vector
