"""Byte-level BPE encoding and decoding, with a precomputed lexicon of frequent words.

Spark counts words across the corpus. The most frequent are encoded once and compiled into a
transducer that every executor memory-maps. Other words are encoded on the fly, so the token ids
match the ``tokenizers`` library regardless of the lexicon's contents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockstrata.llm import batches, corpus
from stockstrata.llm.lexicon import Lexicon, compile_lexicon
from stockstrata.llm.pretokenizer import chunk_texts, split_words
from stockstrata.llm.vocabulary import Vocabulary
from stockstrata.storage.staging import new_scratch_folder, staged

LEXICON_WORDS = 100_000
LEXICON_WORD_BYTES = 48

SLICE_BYTES = 1 << 20


@dataclass(frozen=True)
class Tokenizer:
    """A vocabulary and lexicon distributed to the executors. See ``build_tokenizer``."""

    vocabulary: Broadcast[Vocabulary]
    lexicon_file: str

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as token ids. Null or empty text gives an empty array.

        Special tokens that appear in the text are encoded, but none are added.
        """
        return batches.batch_udf(self._encode, "array<int>", SLICE_BYTES)(
            corpus.sanitize_utf8(text)
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to text, including special tokens. A null array gives an empty string.

        Null and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
        """
        return batches.batch_udf(self._decode, "string")(F.coalesce(ids, F.array()))

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode text in one UDF call, returning a struct of ``ids`` and ``decoded``."""
        udf = batches.batch_udf(
            self._round_trip, "ids array<int>, decoded string", SLICE_BYTES
        )
        return udf(corpus.sanitize_utf8(text))

    def ids_of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode a batch of texts inside a task, returning flat token ids and per-text offsets."""
        chunks, offsets = chunk_texts(
            texts, self.vocabulary.value.special, 2 * SLICE_BYTES
        )
        ids, counts = map(np.concatenate, zip(*map(self._ids_and_counts, chunks)))
        return ids, batches.sizes_to_offsets(counts)[offsets]

    def _ids_and_counts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        vocabulary = self.vocabulary.value
        words, word_offsets = split_words(texts, vocabulary.special)
        words = words.dictionary_encode()
        unique_words = words.dictionary
        word_indices, ids = Lexicon(SparkFiles.get(self.lexicon_file)).look_up(
            unique_words
        )
        misses = np.flatnonzero(
            np.bincount(word_indices, minlength=len(unique_words)) == 0
        )
        miss_indices, miss_ids = vocabulary.merge(unique_words.take(misses))
        word_indices = np.concatenate([word_indices, misses[miss_indices]])
        ids_by_word = _group_ids_by_word(
            word_indices, np.concatenate([ids, miss_ids]), len(unique_words)
        )
        encoded = ids_by_word.take(words.indices)
        return encoded.flatten().to_numpy(), np.diff(
            batches.get_offsets(encoded)[word_offsets]
        )

    def _encode(self, texts: pa.Array) -> pa.Array:
        ids, offsets = self.ids_of(texts)
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids)

    def _round_trip(self, texts: pa.Array) -> pa.Array:
        ids = self._encode(texts)
        return batches.struct_array(ids=ids, decoded=self._decode(ids))

    def _decode(self, id_lists: pa.Array) -> pa.Array:
        tokens = self.vocabulary.value.tokens
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        token_bytes = tokens.take(pa.array(ids, mask=(ids < 0) | (ids >= len(tokens))))
        data, token_offsets = batches.flat_bytes(token_bytes)
        offsets = batches.get_offsets(id_lists)
        texts = batches.binary_array(
            data, token_offsets[offsets - offsets[0]]
        ).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())


def build_tokenizer(
    docs_df: DataFrame,
    tokenizer_path: str | None = None,
    lexicon_words: int = LEXICON_WORDS,
) -> Tokenizer:
    """Compile a lexicon of the most frequent words in ``text`` and distribute it to executors.

    The lexicon file stays in the shared directory so that executors added later can fetch it.

    Args:
        docs_df: The corpus. Null texts contribute no words.
        tokenizer_path: Path to the vocabulary file. Defaults to the one ``Vocabulary`` specifies.
        lexicon_words: Maximum number of words to compile, each up to ``LEXICON_WORD_BYTES`` bytes.
            Words tied at the cutoff are all excluded. This bounds the data collected to the driver
            and affects encoding speed, but never the output.
    """
    spark = docs_df.sparkSession
    vocabulary = Vocabulary(tokenizer_path)
    words = _find_frequent_words(docs_df, list(vocabulary.special), lexicon_words)
    ids = _group_ids_by_word(
        *vocabulary.merge(pa.array(words, pa.binary())), len(words)
    ).to_pylist()
    scratch_dir = new_scratch_folder(spark, "lexicon")
    lexicon_path = scratch_dir / f"{scratch_dir.name}.bin"
    lexicon_path.create_bytes(compile_lexicon(dict(zip(words, ids))))
    spark.sparkContext.addFile(str(lexicon_path.absolute()))
    return Tokenizer(batches.broadcast(spark, vocabulary), lexicon_path.name)


def encode_documents(
    docs_df: DataFrame,
    tokenizer_path: str | None = None,
    lexicon_words: int = LEXICON_WORDS,
) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` to all rows, even duplicates. Null text has no tokens."""
    tokenizer = build_tokenizer(docs_df, tokenizer_path, lexicon_words)
    encoded_df = docs_df.withColumn("token_ids", tokenizer.encode("text"))
    return encoded_df.withColumn("n_tokens", F.size("token_ids").cast("long"))


def round_trip_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's token count and the hashes of its token ids and decoded text."""
    docs_df = corpus.read_table(spark, corpus_dir, "documents")
    return corpus.with_struct_fields(
        docs_df, build_tokenizer(docs_df).round_trip("text")
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _find_frequent_words(
    docs_df: DataFrame, special: list[bytes], limit: int
) -> list[bytes]:
    """Return up to ``limit`` top words, using a histogram cutoff to avoid collecting the rest."""
    count_words = partial(_count_words, special=special)
    texts_df = docs_df.select(corpus.sanitize_utf8("text").alias("text"))
    words_df = batches.map_batches(texts_df, count_words, "word binary, uses long")
    short_words_df = words_df.where(F.octet_length("word") <= LEXICON_WORD_BYTES)
    with staged(
        short_words_df.groupBy("word").agg(F.sum("uses").alias("uses"))
    ) as counts_df:
        histogram = sorted(counts_df.groupBy("uses").count().collect(), reverse=True)
        cumulative = zip(histogram, accumulate(n_words for _, n_words in histogram))
        cutoff = next(
            (bucket.uses for bucket, n_words in cumulative if n_words > limit), 0
        )
        frequent_df = counts_df.where(F.col("uses") > cutoff).select("word")
        return frequent_df.toArrow()["word"].to_pylist()


def _count_words(
    batch: pa.RecordBatch, special: list[bytes]
) -> Iterator[pa.RecordBatch]:
    chunks, _ = chunk_texts(batch["text"], special, batches.SLICE_SIZE)
    words = pa.chunked_array([split_words(chunk, special)[0] for chunk in chunks])
    yield pa.record_batch(pc.value_counts(words).flatten(), names=["word", "uses"])


def _group_ids_by_word(
    word_indices: np.ndarray, ids: np.ndarray, n_words: int
) -> pa.Array:
    order = np.argsort(word_indices, kind="stable")
    return batches.group_items_by_row(
        ids[order].astype(np.int32), word_indices[order], n_words
    )
