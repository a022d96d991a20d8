"""SentencePiece encoding and decoding, with large documents distributed across tasks.

An encoding is the best path through :mod:`classmill.llm.piece_lattice`. A large document is split
into chunks at fixed offsets, even inside words. The state at a chunk boundary is the piece that
reaches or crosses it, plus its overhang: the number of characters past the boundary. Then:

1. each chunk computes its transfer matrix, the best score from each entry state to each exit state;
2. a document's matrices are multiplied pairwise in the max-plus semiring, and this tree reduction
   yields the best path's boundary states;
3. each chunk backtracks to recover its pieces between its entry and exit states.

A small document is a single chunk whose states are known, so it needs only the last step.
"""

from collections.abc import Iterator, Sequence
from functools import cached_property
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from classmill.llm.batches import (
    to_binary_array,
    broadcast_model,
    flat_byte_view,
    to_list_array,
    counts_to_offsets,
    sliced_udf,
    iter_slices,
)
from classmill.llm.frames import select_id_and_text
from classmill.llm.piece_lattice import NO_PIECE, PieceLattice, code_points
from classmill.llm.subwords import (
    id_bytes,
    assemble_token_ids,
    deserialize_ids,
    serialize_ids,
)
from classmill.llm.words import TokenizedTexts
from classmill.operators.partitioning import ensure_parallelism
from classmill.sources.scratch import checkpoint

ENCODING_SLICE_BYTES = 6 << 20
DECODING_SLICE_ROWS = 64
SEARCH_BYTES = 1 << 18
SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"

# A boundary state is encoded as (piece + 1) * OVERHANG_RADIX + the piece's overhang in characters.
OVERHANG_RADIX = 1 << 10
START_STATE = 0

# A transfer matrix is stored sparsely, as (entry state, exit state, score) for each finite cell.
TransferMatrix = list[tuple[int, int, float]]
_MATRIX_CELL_TYPE = pa.struct(
    {"entry": pa.int64(), "exit": pa.int64(), "score": pa.float64()}
)


class PieceModel:
    """A SentencePiece unigram or BPE model without user-defined symbols.

    The SentencePiece library is only used to load the model and normalise text. Out-of-vocabulary
    characters use byte fallback if the model has byte pieces, and otherwise map to one unknown ID.
    """

    def __init__(self, path: str):
        self._library = processor = SentencePieceProcessor(model_file=path)
        piece_ids = list(range(processor.vocab_size()))
        self._pieces = processor.id_to_piece(piece_ids)
        predicates = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        is_special = np.any([predicate(piece_ids) for predicate in predicates], axis=0)
        vocab = {
            self._pieces[piece_id]: piece_id
            for piece_id in np.flatnonzero(~is_special).tolist()
        }
        self.lattice = PieceLattice(
            vocab, np.array(processor.get_score(piece_ids)), self._is_byte_pair()
        )
        self._byte_ids = np.flatnonzero(processor.is_byte(piece_ids))

    def _is_byte_pair(self) -> bool:
        """Detect BPE by its lack of n-best encoding, as SentencePiece does not expose the model type."""
        try:
            return not self._library.nbest_encode_as_ids("a", 2)
        except RuntimeError:
            return True

    def normalised(self, texts: pa.Array) -> list[str]:
        """Normalise texts for the lattice, replacing spaces with ``SPACE_MARK``."""
        return [self._library.normalize(text) for text in texts.to_pylist()]

    def encode(self, normalised: Sequence[str]) -> pa.ListArray:
        """Return each text's token IDs.

        Texts are split at positions that no piece spans, and each distinct segment is encoded once.
        """
        sizes = [self._part_sizes(text) for text in normalised]
        data = flat_byte_view(pa.array(normalised, pa.string()))
        segments = pc.dictionary_encode(
            to_binary_array(data, counts_to_offsets(np.concatenate(sizes)))
        )
        distinct = segments.dictionary.cast(pa.string())
        encoded = [
            self._encode_parts(batch)
            for batch in iter_slices(distinct, SEARCH_BYTES, row_bytes=1)
        ]
        words = TokenizedTexts(
            distinct, segments.indices.to_numpy(), np.array(list(map(len, sizes)))
        )
        ids, counts = deserialize_ids(
            assemble_token_ids(words, pa.concat_arrays(encoded))
        )
        return to_list_array(ids.view(np.int32), counts)

    def _part_sizes(self, text: str) -> np.ndarray:
        data = np.frombuffer(text.encode(), np.int8)
        split_offsets = np.flatnonzero(data >= -0x40)[
            self.lattice.cuts(code_points(text))
        ]
        bounds = np.concatenate([[0], split_offsets, [len(data)]])
        return bounds[1:] - bounds[:-1]

    def _encode_parts(self, segments: pa.Array) -> pa.Array:
        """Encode segments. An unknown character is always its own segment, as no piece contains it."""
        pieces, counts = self.lattice.best_pieces(
            segments.to_numpy(zero_copy_only=False)
        )
        encoded = serialize_ids(pieces, counts)
        is_unknown = pc.equal(encoded, np.int32(NO_PIECE).tobytes())
        fallback_ids = [
            (
                self._byte_ids[list(char.encode())]
                if len(self._byte_ids)
                else self._library.unk_id()
            )
            for char in segments.filter(is_unknown).to_pylist()
        ]
        return pc.replace_with_mask(
            encoded, is_unknown, pa.array(map(id_bytes, fallback_ids), pa.binary())
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of IDs to bytes, stripping the leading space added during encoding."""
        flat_ids, surfaces = ids.flatten(), self._surfaces
        is_valid = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(surfaces))
        ).fill_null(False)
        piece_bytes = surfaces.take(
            pc.if_else(is_valid, flat_ids, self._library.unk_id())
        )
        decoded = pc.binary_join(
            to_list_array(piece_bytes, ids.value_lengths().fill_null(0).to_numpy()), b""
        )
        if self._library.normalize("a").startswith(SPACE_MARK):
            decoded = pc.replace_substring_regex(decoded, "^ ", "", max_replacements=1)
        return pc.if_else(ids.is_valid(), decoded, None)

    @cached_property
    def _surfaces(self) -> pa.Array:
        surfaces = [
            (
                b""
                if self._library.is_control(piece_id)
                else piece.replace(SPACE_MARK, " ").encode()
            )
            for piece_id, piece in enumerate(self._pieces)
        ]
        surfaces[self._library.unk_id()] = self._library.decode(
            [self._library.unk_id()]
        ).encode()
        for byte, piece_id in enumerate(self._byte_ids):
            surfaces[piece_id] = bytes([byte])
        return pa.array(surfaces, pa.binary())


class PieceCodec:
    """Encodes and decodes with a broadcast model, so only the driver needs the model file.

    Texts larger than ``giant_bytes`` are split into chunks of ``chunk_chars`` characters. Neither
    setting changes BPE output; in a unigram model they only affect ties between equally scored paths.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        giant_bytes: int = 32_768,
        chunk_chars: int = 4096,
    ):
        self._model = broadcast_model(spark, PieceModel(path))
        self._giant_bytes = giant_bytes
        self._chunk_chars = chunk_chars

    def encode(
        self,
        docs: DataFrame,
        key: str = "doc_id",
        text: str = "text",
        verify: bool = False,
    ) -> DataFrame:
        """Return ``doc_id``, ``text_sha256`` and the token ``ids`` for each input row.

        If ``verify`` is set, the IDs are decoded in the same pass and ``decoded_sha256`` is added.

        Null and empty texts produce no IDs, and very long texts are encoded in full. Duplicate rows
        and rows with a null key are preserved. Other columns are ignored, and empty input produces
        empty output.
        """
        texts = ensure_parallelism(select_id_and_text(docs, key, text)).withColumn(
            "text_sha256", F.sha2("text", 256)
        )
        is_large = F.octet_length("text") > self._giant_bytes
        encoded_large = self._encode_in_chunks(texts.where(is_large))
        encoded = self._encode_whole(texts.where(~is_large), verify).union(
            encoded_large.withColumn("decoded", self.decode(F.col("ids")))
        )
        if verify:
            encoded = encoded.withColumn("decoded_sha256", F.sha2("decoded", 256))
        return encoded.drop("decoded")

    def decode(self, ids: Column) -> Column:
        """Decode an array of token IDs to text, returning null for null input.

        Control IDs are dropped, null and out-of-range IDs decode as the unknown token, and invalid
        UTF-8 becomes U+FFFD. As in SentencePiece, a ``SPACE_MARK`` in the original becomes a space.
        """
        model = self._model

        @F.arrow_udf("binary")
        def decode_to_bytes(id_lists: pa.Array) -> pa.Array:
            offsets = range(0, len(id_lists) + 1, DECODING_SLICE_ROWS)
            slices = (id_lists.slice(offset, DECODING_SLICE_ROWS) for offset in offsets)
            return pa.concat_arrays(list(map(model.value.decode, slices)))

        return F.make_valid_utf8(decode_to_bytes(ids).cast("string"))

    def _encode_whole(self, texts: DataFrame, verify: bool) -> DataFrame:
        model = self._model

        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keys = batch.drop_columns("text")
                for text_slice in iter_slices(batch["text"], ENCODING_SLICE_BYTES):
                    ids = model.value.encode(model.value.normalised(text_slice))
                    decoded = (
                        model.value.decode(ids)
                        if verify
                        else pa.nulls(len(ids), pa.binary())
                    )
                    slice_keys = keys[: len(ids)]
                    keys = keys[len(ids) :]
                    yield slice_keys.append_column("ids", ids).append_column(
                        "decoded", decoded
                    )

        output_schema = f"{texts.drop('text').schema.toNullable().toDDL()}, ids array<int>, decoded binary"
        decoded = F.make_valid_utf8(F.col("decoded").cast("string"))
        return texts.mapInArrow(encode_batches, output_schema).withColumn(
            "decoded", decoded
        )

    def _encode_in_chunks(self, large_docs: DataFrame) -> DataFrame:
        model = self._model
        chunk_chars = self._chunk_chars
        doc_keys = ["doc_id", "text_sha256"]

        def split_into_chunks(texts: pa.Array) -> pa.Array:
            overlap = model.value.lattice.longest
            chunks = [
                [
                    (
                        text[max(start - overlap, 0) : start],
                        text[start:end],
                        text[end : end + overlap],
                    )
                    for start, end in pairwise(
                        range(0, max(len(text), 1) + chunk_chars, chunk_chars)
                    )
                ]
                for text in model.value.normalised(texts)
            ]
            return pa.array(chunks, pa.list_(pa.list_(pa.string())))

        @F.arrow_udf("array<struct<entry: bigint, exit: bigint, score: double>>")
        def compute_transfer_matrices(chunks: pa.Array) -> pa.Array:
            matrices = transfer_matrices(model.value.lattice, chunks.to_pylist())
            return pa.array(matrices, pa.list_(_MATRIX_CELL_TYPE))

        @F.arrow_udf("array<bigint>")
        def compute_overhangs(doc_matrices: pa.Array) -> pa.Array:
            states = (
                boundary_states(
                    [
                        [tuple(cell.values()) for cell in matrix]
                        for matrix in matrices.as_py()
                    ]
                )
                for matrices in doc_matrices
            )
            return pa.array(
                (np.array(path) % OVERHANG_RADIX for path in states),
                pa.list_(pa.int64()),
            )

        chunks = checkpoint(
            large_docs.withColumn(
                "chunks", sliced_udf(split_into_chunks, "array<array<string>>")("text")
            )
            .selectExpr(*doc_keys, "posexplode(chunks) AS (position, chunk)")
            .groupBy(*doc_keys, "position", "chunk")
            .agg(F.count("*").alias("n_rows"))
            .withColumn("matrix", compute_transfer_matrices("chunk"))
        )
        chunk_bounds = (
            chunks.groupBy(*doc_keys)
            .agg(
                F.expr(
                    "sort_array(collect_list(struct(position, matrix))).matrix AS matrices"
                )
            )
            .select(
                *doc_keys,
                compute_overhangs.asNondeterministic()("matrices").alias("skips"),
            )
            .selectExpr(*doc_keys, "skips", "slice(skips, 2, size(skips)) AS extras")
            .selectExpr(
                *doc_keys, "posexplode(arrays_zip(skips, extras)) AS (position, ends)"
            )
            .selectExpr("struct(doc_id, text_sha256, position) AS place", "ends.*")
        )
        encode_udf = sliced_udf(
            lambda texts: model.value.encode(texts.to_pylist()),
            "array<int>",
            ENCODING_SLICE_BYTES,
        )
        return (
            chunks.withColumn("place", F.struct(*doc_keys, "position"))
            .join(chunk_bounds, "place")
            .withColumn(
                "ids",
                encode_udf(
                    F.expr("substr(chunk[1] || left(chunk[2], extras), skips + 1)")
                ),
            )
            .groupBy(*doc_keys, "n_rows")
            .agg(
                F.expr(
                    "flatten(sort_array(collect_list(struct(position, ids))).ids) AS ids"
                )
            )
            .withColumn("copy", F.explode(F.sequence(F.lit(1), "n_rows")))
            .select(*doc_keys, "ids")
        )


def transfer_matrices(
    lattice: PieceLattice, chunks: Sequence[Sequence[str]]
) -> list[TransferMatrix]:
    """Compute the transfer matrix of each chunk, given as (left context, text, right context).

    All paths share the span between a chunk's first and last split points, so it only adds a
    constant. The matrix is then the outer sum of the scores up to the first split point and the
    scores from the last.
    """
    searches, plans = [], {}
    for prefix, body, suffix in set(map(tuple, chunks)):
        starts, ends, pieces = lattice.edges(
            code_points(prefix + (body + suffix)[: lattice.longest])
        )
        is_entry = (starts < len(prefix)) & (ends >= len(prefix))
        entries = [
            *zip(pieces[is_entry].tolist(), (ends[is_entry] - len(prefix)).tolist())
        ]
        split_points = lattice.cuts(code_points(body)).tolist()
        head, limit = (
            (body[: split_points[0]], split_points[0])
            if split_points
            else (body + suffix, len(body))
        )
        entries = entries or [(NO_PIECE, 0)]
        plans[prefix, body, suffix] = entries, len(searches), bool(split_points)
        searches += [
            (head[overhang:], piece, limit - overhang) for piece, overhang in entries
        ]
        if split_points:
            searches.append(
                (
                    body[split_points[-1] :] + suffix,
                    NO_PIECE,
                    len(body) - split_points[-1],
                )
            )
    exit_states = list(_find_exit_states(lattice, searches))

    def build_matrix(
        entries: list[tuple[int, int]], search_offset: int, has_split: bool
    ) -> TransferMatrix:
        tail_exits = exit_states[search_offset + len(entries)] if has_split else None
        return [
            (_encode_state(*entry), exit_state, head_score + tail_score)
            for search_idx, entry in enumerate(entries, search_offset)
            for head_state, head_score in exit_states[search_idx]
            for exit_state, tail_score in tail_exits or [(head_state, 0.0)]
        ]

    matrices = {chunk: build_matrix(*plan) for chunk, plan in plans.items()}
    return [matrices[tuple(chunk)] for chunk in chunks]


def _find_exit_states(
    lattice: PieceLattice, searches: Sequence[tuple[str, int, int]]
) -> Iterator[list[tuple[int, float]]]:
    """For each (text, previous piece, limit), yield the reachable states at the limit with scores."""
    pending = iter(searches)
    for batch in iter_slices(
        pa.array(text for text, *_ in searches), SEARCH_BYTES, row_bytes=1
    ):
        texts, prev_pieces, limits = zip(*islice(pending, len(batch)))
        paths = lattice.search(texts, np.array(prev_pieces), np.array(limits))
        for offset, length, limit in zip(
            paths.firsts.tolist(), paths.lengths.tolist(), limits
        ):
            yield [
                (
                    _encode_state(paths.pieces[offset + end], end - limit),
                    paths.scores[offset + end],
                )
                for end in range(max(limit, 0), length + 1)
                if paths.scores[offset + end] > -np.inf
            ]


def _encode_state(piece: int, overhang: int) -> int:
    return int(piece + 1) * OVERHANG_RADIX + overhang


def boundary_states(matrices: Sequence[TransferMatrix]) -> list[int]:
    """Return the best path's state before each chunk and after the last one."""
    paths = _max_plus_product(matrices)[START_STATE]
    return [START_STATE, *max(paths.values())[1]]


def _max_plus_product(
    matrices: Sequence[TransferMatrix],
) -> dict[int, dict[int, tuple[float, list[int]]]]:
    """Compute the max-plus product by divide and conquer, storing each cell's best state sequence."""
    product: dict[int, dict[int, tuple[float, list[int]]]] = {}
    if len(matrices) == 1:
        for entry_state, exit_state, score in matrices[0]:
            product.setdefault(entry_state, {})[exit_state] = score, [exit_state]
        return product
    left = _max_plus_product(matrices[: len(matrices) // 2])
    right = _max_plus_product(matrices[len(matrices) // 2 :])
    for entry_state, left_row in left.items():
        row = product[entry_state] = {}
        for mid_state, (score, left_path) in left_row.items():
            for exit_state, (right_score, right_path) in right.get(
                mid_state, {}
            ).items():
                if exit_state not in row or score + right_score > row[exit_state][0]:
                    row[exit_state] = score + right_score, left_path + right_path
    return product
