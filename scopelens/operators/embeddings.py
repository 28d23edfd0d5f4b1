"""Dense excerpt vectors from a frozen text encoder, as batch inference.

The encoder is caller-supplied: ``make_encoder()`` runs once per Python
worker and returns a function from a list of normalised texts to an
(n, d) float array (for a transformer: the first-token hidden state with
inputs cut at 128 tokens). Spark feeds it Arrow batches through
``predict_batch_udf`` and caches the loaded encoder per worker.

``piece_encoder`` builds such a function from a stored ONNX model and its word
pieces.
"""

from __future__ import annotations

from collections import defaultdict
from typing import Callable

import numpy as np
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from scopelens.functions.text import normalize_text


def embed(rows: DataFrame, make_encoder: Callable[[], Callable], text_col: str = "text_excerpt",
          batch_size: int = 8, out_col: str = "embedding") -> DataFrame:
    """Adds ``out_col`` (array<float>) encoding the normalised ``text_col``."""

    def loader():
        encode = make_encoder()

        def predict(texts: np.ndarray) -> np.ndarray:
            return np.asarray(encode([str(t) for t in texts]), dtype=np.float32)
        return predict

    udf = predict_batch_udf(loader, return_type=ArrayType(FloatType()), batch_size=batch_size)
    return rows.withColumn(out_col, udf(normalize_text(F.col(text_col))))


def stored_encoder(encoders: DataFrame) -> tuple[list[str], bytes]:
    """Word pieces and ONNX model of the encoder with the smallest ``encoder_id``."""
    row = encoders.orderBy("encoder_id").select("vocab", "model").first()
    if row is None:
        raise ValueError("no text encoder is stored")
    return list(row.vocab), bytes(row.model)


def piece_encoder(spark: SparkSession, vocab: list[str], model: bytes, max_pieces: int = 128) -> Callable[[], Callable]:
    """Encoder factory for an ONNX model over word pieces.

    Words are cut from the left into the longest pieces of ``vocab``; later pieces
    start with ``##``. Texts of equal length go through the model together, so none
    is padded and no text changes another's vector.
    """
    shipped = spark.sparkContext.broadcast((vocab, model))

    def make():
        import onnxruntime
        from tokenizers import Tokenizer, models, pre_tokenizers

        pieces, network = shipped.value
        places = {piece: i for i, piece in enumerate(pieces)}
        cutter = Tokenizer(models.WordPiece(places, unk_token="[UNK]", max_input_chars_per_word=100))
        cutter.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = options.inter_op_num_threads = 1
        session = onnxruntime.InferenceSession(network, options, providers=["CPUExecutionProvider"])

        def encode(texts: list[str]) -> np.ndarray:
            found, sizes = [None] * len(texts), defaultdict(list)
            for i, cut in enumerate(cutter.encode_batch(texts, add_special_tokens=False)):
                ids = [places["[CLS]"], *cut.ids[:max_pieces - 2], places["[SEP]"]]
                sizes[len(ids)].append((i, ids))
            for same in sizes.values():
                ids = np.array([ids for _, ids in same], dtype=np.int64)
                hidden, = session.run(["last_hidden_state"], {"input_ids": ids, "attention_mask": np.ones_like(ids)})
                for (i, _), state in zip(same, hidden):
                    found[i] = state[0]
            return np.stack(found)
        return encode
    return make
