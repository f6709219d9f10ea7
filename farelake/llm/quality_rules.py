"""Reject documents that are too short, too repetitive, or outside the perplexity bounds of their language.

Documents are scored by two language models. The word model keeps every word in its vocabulary, however
rare, so gibberish or text in the wrong language has far higher perplexity than prose. However, it scores
a table of real words about the same as prose. The shape model therefore scores structure: it keeps a
language's most frequent words and replaces the rest with their word shapes, which gives lists, tables and
symbol runs far lower perplexity than prose. A document must pass both.

A model has low perplexity on its own training data, so each language is split into two folds, and each
fold is scored by the model trained on the other. Duplicates and most near duplicates share a fold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.llm.corpus import (
    read_table,
    limit_arrow_batch_size,
    materialize_decisions,
    text_columns,
    select_texts,
)
from farelake.llm.counting import (
    find_count_threshold,
    count_frequent_keys,
    filter_by_min_share,
)
from farelake.llm.kneser_ney import (
    Trigrams,
    count_trigrams,
    sum_rare_costs,
    split_costs_by_frequency,
    compute_trigram_costs,
)
from farelake.llm.text_arrays import (
    TextBuffer,
    lookup_sorted,
    splitmix64,
    reduce_groups,
    mark_duplicates,
    slices,
    count_repeated_ngram_words,
)
from farelake.llm.trigram_blocks import NUM_CODES, Codebook
from farelake.llm.trigram_shards import ShardLayout, hot_word_threshold
from farelake.llm.word_model import compute_mean_costs
from farelake.llm.worker_memory import releasing_memory
from farelake.operators.lookup import lookup_join
from farelake.storage.scratch import ddl, materialize, shuffle_cleanup

SYMBOLS = b"#*$%&|<>"
MAX_VOCABULARY = 500_000


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for :func:`apply_quality_rules`.

    The shape model keeps words with a relative frequency of at least ``min_word_share`` in some language;
    the word model keeps all words. A language with at least ``min_documents`` documents gets perplexity
    bounds of ``median ** lower_band`` and ``median ** upper_band``. ``max_ngrams`` limits how many n-grams
    are broadcast per model and does not affect results.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    min_word_share: float = 0.001
    max_ngrams: int = 2_000_000
    lower_band: float = 0.65
    upper_band: float = 1.3
    min_documents: int = 20


def _build_byte_class_table(*classes: bytes) -> np.ndarray:
    """Build a lookup table from byte value to 1-based class ID, with 0 for unlisted bytes."""
    table = np.zeros(256, np.uint8)
    for class_id, members in enumerate(classes, 1):
        table[list(members)] = class_id
    return table


# A word shape encodes first byte class, last byte class and length bucket. Words with a symbol share one token.
_IS_SYMBOL = _build_byte_class_table(SYMBOLS).tobytes()
_FIRST_BYTE_CLASSES = _build_byte_class_table(
    bytes(range(65, 91)), b"0123456789", b"\"'([{-+=/\\_~^`@"
)
_LAST_BYTE_CLASSES = _build_byte_class_table(b".", b",;:", b"!?")
_LENGTH_BUCKETS = np.searchsorted([2, 4, 6, 8, 11, 15, 30], np.arange(32))
_SYMBOL_TOKEN = 1
_SHAPE_TOKEN_OFFSET = 2
_WORD_TOKEN_OFFSET = _SHAPE_TOKEN_OFFSET + 4 * 4 * 8

_KEY_COLUMNS = ("doc_id", "content_hash", "language")
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


class _TokenizedBatch:
    """A batch of documents, tokenized once and reused for all metrics."""

    def __init__(self, batch: pa.RecordBatch) -> None:
        self.batch = batch
        self.texts = TextBuffer(batch["text"])
        self.words = self.texts.words()
        self.hashes = self.words.hashes()

    def halves(self) -> np.ndarray:
        """Return each document's fold ID: its language hash XOR the lowest bit of its minimum bigram hash."""
        min_hashes = reduce_groups(
            np.minimum,
            self.words.window_hashes(self.hashes, 2),
            self.words.bounds,
            np.uint64,
        )
        return self.batch["language"].to_numpy() ^ (min_hashes & 1).view(np.int64)

    def symbols(self) -> np.ndarray:
        """Return the offsets of all bytes that are in ``SYMBOLS``."""
        return np.flatnonzero(
            np.frombuffer(self.texts.data.tobytes().translate(_IS_SYMBOL), bool)
        )

    def shape_trigrams(self, vocabulary: np.ndarray) -> Trigrams:
        data = self.texts.data
        starts = self.words.starts
        lengths = self.words.lengths
        boundary_codes = (
            _FIRST_BYTE_CLASSES.take(data.take(starts)) * 32
            + _LAST_BYTE_CLASSES.take(data.take(starts + lengths - 1)) * 8
        )
        tokens = (
            boundary_codes
            + _LENGTH_BUCKETS.take(lengths, mode="clip")
            + _SHAPE_TOKEN_OFFSET
        )
        # Prefilter on the low 16 hash bits so that most words skip the vocabulary search.
        prefilter = np.zeros(2**16, bool)
        prefilter[vocabulary.astype(np.uint16)] = True
        candidates = np.flatnonzero(
            prefilter.take(self.hashes.view(np.int64) & 2**16 - 1)
        )
        token_ids = np.arange(len(vocabulary)) + _WORD_TOKEN_OFFSET
        tokens[candidates] = lookup_sorted(
            vocabulary, token_ids, self.hashes[candidates], tokens[candidates]
        )
        tokens[np.searchsorted(starts, self.symbols(), "right") - 1] = _SYMBOL_TOKEN
        return Trigrams.of(
            splitmix64(tokens.astype(np.uint64)), self.words.counts(), self.halves()
        )

    def counts(self) -> dict[str, np.ndarray]:
        words = self.words
        lines = self.texts.lines()
        text = self.batch["text"]
        has_word = (
            np.diff(
                np.searchsorted(words.starts, lines.starts), append=len(words.starts)
            )
            > 0
        )
        # Whitespace is ASCII, so every UTF-8 continuation byte belongs to a word.
        continuation_bytes = (
            pc.binary_length(text).to_numpy() - pc.utf8_length(text).to_numpy()
        )
        return {
            "n_words": words.counts(),
            "word_chars": words.total(words.lengths) - continuation_bytes,
            "n_symbols": self.texts.count(self.symbols()),
            "n_dup_lines": lines.total(
                mark_duplicates(lines.hashes(), lines.owners())[1] & has_word
            ),
            "n_repeat_words": count_repeated_ngram_words(words, self.hashes),
        }


def _extract_word_hashes(
    batch: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    tokenized = _TokenizedBatch(batch)
    return tokenized.hashes, tokenized.words.counts(), tokenized.halves()


def _build_vocabulary(word_counts: DataFrame, min_share: float) -> np.ndarray:
    """Return the sorted hashes of words whose frequency reaches ``min_share`` in both folds of some language.

    Words from a heavily duplicated text are frequent in only one fold and would be unseen by the other fold's model.
    """
    by_language = filter_by_min_share(word_counts, min_share).groupBy(
        F.shiftright("group", 1), "key"
    )
    word_stats = by_language.agg(
        F.sum("count").alias("count"), F.count("*").alias("halves")
    )
    common_words = materialize(word_stats.filter("halves = 2").select("key", "count"))
    top_words = common_words.filter(
        F.col("count") >= find_count_threshold(common_words, MAX_VOCABULARY)
    )
    return np.unique(
        top_words.select("key").toArrow()["key"].to_numpy().view(np.uint64)
    )


def _content_hash(docs: DataFrame) -> Column:
    """Build a hash column to distinguish rows that share a ``doc_id`` but may be scored differently."""
    return F.xxhash64(*text_columns(docs, "lang")).alias("content_hash")


def compute_quality_metrics(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute word, symbol and repetition counts and both perplexities per row, without shuffling any text."""
    keyed_docs = select_texts(docs, "lang").select(
        "doc_id", "text", F.xxhash64("lang").alias("language"), _content_hash(docs)
    )
    texts = keyed_docs.select("text", "language")
    spark = docs.sparkSession

    def compute_word_costs() -> DataFrame:
        return compute_mean_costs(
            keyed_docs.drop("doc_id"),
            "content_hash",
            _extract_word_hashes,
            layout,
            rules.max_ngrams,
        )

    def extract_shape_trigrams(batch: pa.RecordBatch) -> Trigrams:
        return _TokenizedBatch(batch).shape_trigrams(vocabulary.value)

    # Run the models sequentially so that their shuffle files are never on disk at the same time.
    with shuffle_cleanup(spark), limit_arrow_batch_size(spark):
        word_counts = count_frequent_keys(
            texts,
            _extract_word_hashes,
            rules.min_word_share,
            hot_word_threshold() // 2,
            1 / NUM_CODES,
        )
        layout = ShardLayout.of(word_counts)
        word_costs = materialize_decisions(spark, compute_word_costs)
        vocabulary = spark.sparkContext.broadcast(
            _build_vocabulary(word_counts, rules.min_word_share)
        )
        n_tokens = _WORD_TOKEN_OFFSET + len(vocabulary.value)
        codebook = Codebook.of_words(
            layout.codebook.pairs, splitmix64(np.arange(n_tokens, dtype=np.uint64))
        )
        trigram_counts = count_trigrams(
            texts, extract_shape_trigrams, codebook, layout.shards * layout.waves
        )
        common_shape_costs, rare_shape_costs = split_costs_by_frequency(
            compute_trigram_costs(trigram_counts, n_tokens), rules.max_ngrams
        )

    @releasing_memory
    def compute_batch_metrics(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tokenized in map(_TokenizedBatch, slices(batches)):
            columns = {
                name: tokenized.batch[name] for name in _KEY_COLUMNS
            } | tokenized.counts()
            columns["shape_cost"], columns["shapes"] = tokenized.shape_trigrams(
                vocabulary.value
            ).common_costs(*common_shape_costs.value)
            yield pa.record_batch(columns)

    schema = dict.fromkeys([*_KEY_COLUMNS, *_COUNT_COLUMNS], "bigint") | {
        "shape_cost": "double",
        "shapes": "array<bigint>",
    }
    with_row_id = keyed_docs.mapInArrow(compute_batch_metrics, ddl(schema)).withColumn(
        "row", F.monotonically_increasing_id()
    )
    with limit_arrow_batch_size(spark):
        metrics = materialize(with_row_id)
    common_shape_costs.destroy()
    vocabulary.destroy()
    joined = metrics.join(
        sum_rare_costs(metrics, "shapes", rare_shape_costs), "row", "left"
    )
    return lookup_join(joined, word_costs, "content_hash").selectExpr(
        *_KEY_COLUMNS,
        *_COUNT_COLUMNS,
        "exp((shape_cost + nvl(rare_cost, 0)) / (n_words + 1)) AS perplexity",
        "exp(mean_cost) AS word_perplexity",
    )


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return quality metrics and a ``kept`` flag for each row of ``docs`` (``doc_id``, ``text``, ``lang``).

    Words are split on ASCII whitespace. ``word_chars`` counts their code points, ``n_symbols`` the
    characters in ``SYMBOLS``, ``n_dup_lines`` the non-blank lines that duplicate an earlier line, and
    ``n_repeat_words`` the words covered by a repeated trigram. ``base_failed`` flags documents with
    too few words or too many repeated words. Other documents are kept if their shape model ``perplexity``
    is between ``min_perplexity`` and ``max_perplexity`` inclusive and their ``word_perplexity`` is at most
    ``max_word_perplexity``, or if the bounds are null because too few documents in the language pass the base
    checks. Word perplexity has no lower bound, since that would reject prose that is quoted elsewhere.

    A null or empty text has no words and fails. A null language is treated as a separate language. Duplicate
    rows are counted and scored individually, and ``content_hash`` distinguishes rows that share only an ID.
    """
    base_failed_expr = f"n_words < {rules.min_words} OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
    metrics = materialize(
        compute_quality_metrics(docs, rules).withColumn(
            "base_failed", F.expr(base_failed_expr)
        )
    )
    # The median stores a count per distinct value. Rounding to thousandths leaves a few thousand per language at any scale.
    medians = (
        metrics.filter("NOT base_failed")
        .groupBy("language")
        .agg(
            F.expr("median(round(1000 * ln(perplexity))) AS median"),
            F.expr("median(round(1000 * ln(word_perplexity))) AS word_median"),
            F.count("*").alias("documents"),
        )
    )
    bounds = medians.filter(F.col("documents") >= rules.min_documents).select(
        "language",
        F.exp(F.col("median") / 1000 * rules.lower_band).alias("min_perplexity"),
        F.exp(F.col("median") / 1000 * rules.upper_band).alias("max_perplexity"),
        F.exp(F.col("word_median") / 1000 * rules.upper_band).alias(
            "max_word_perplexity"
        ),
    )
    in_bounds_expr = "perplexity BETWEEN min_perplexity AND max_perplexity AND word_perplexity <= max_word_perplexity"
    kept_expr = f"NOT base_failed AND nvl({in_bounds_expr}, true) AS kept"
    shape_columns = ("perplexity", "min_perplexity", "max_perplexity")
    word_columns = ("word_perplexity", "max_word_perplexity")
    return lookup_join(metrics, materialize(bounds), "language").selectExpr(
        "doc_id",
        *_COUNT_COLUMNS,
        "base_failed",
        kept_expr,
        *shape_columns,
        "content_hash",
        *word_columns,
    )


def drop_rejected(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return the rows that pass :func:`apply_quality_rules`. Rows sharing a ``doc_id`` are filtered independently."""
    join_keys = ["doc_id", "content_hash"]
    rejected = materialize_decisions(
        docs.sparkSession,
        lambda: apply_quality_rules(docs, rules)
        .filter("NOT kept")
        .select(join_keys)
        .distinct(),
    )
    keyed_docs = docs.filter("doc_id IS NOT NULL").select(
        "doc_id", _content_hash(docs), F.struct("*").alias("document")
    )
    return lookup_join(keyed_docs, rejected, join_keys, "left_anti").select(
        "document.*"
    )


def perplexity_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Evaluate every document against the length, repetition and per-language perplexity rules."""
    return apply_quality_rules(read_table(spark, source_dir, "documents"))
