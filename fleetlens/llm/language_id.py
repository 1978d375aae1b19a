"""Language identification for whole texts and for spans of multilingual texts.

Each word's script determines its candidate languages, which are scored by naive Bayes over
character n-grams. Viterbi decoding then labels the words, with a penalty for each language switch.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, floor, lit, pmod, struct, xxhash64

from fleetlens.llm.arrays import (
    to_list_array,
    get_text_buffers,
    split_batches,
    mix64,
    lengths_to_offsets,
    parent_indices,
    run_start_mask,
)
from fleetlens.llm.frames import sanitize_utf8, with_text_columns
from fleetlens.llm.viterbi import viterbi
from fleetlens.llm.words import Words
from fleetlens.operators.joins import broadcast_if_small
from fleetlens.sources.scratch import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 256

# Inclusive code point ranges of the Unicode blocks for common scripts.
SCRIPTS = {
    "Latin": [(0x0041, 0x02AF), (0x1E00, 0x1EFF)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x137F)],
    "Kana": [(0x3040, 0x30FF)],
    "Han": [(0x3400, 0x9FFF), (0x20000, 0x323AF)],
    "other": [],
}

_FEATURE_BITS = 17
_LONGEST_NGRAM = 4
_SMOOTHING = 0.01
# A language uses a script if at least this fraction of its words are written in it.
_MIN_SCRIPT_FRACTION = 0.02
# Maximum penalty one word can give a language, unless the word's script excludes that language.
_MAX_EVIDENCE = 6.0
_EXCLUSION_PENALTY = 1000.0
_DOCS_PER_GROUP = 500
# Scoring batch size, measured as text bytes times the number of languages.
_SCORING_BATCH_SIZE = 12 << 20

_SPANS_TYPE = "array<struct<start: long, end: long, lang: string>>"
_RESULT_SCHEMA = f"lang_pred string, score double, spans {_SPANS_TYPE}"


@dataclass(frozen=True)
class LanguageModel:
    """Hashed n-gram log probabilities and script usage for each language."""

    languages: list[str]
    log_probabilities: np.ndarray
    uses_script: np.ndarray


def train_language_model(
    docs: DataFrame,
    docs_per_language: int = 4000,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "lang",
) -> LanguageModel:
    """Train a model on the full text of up to roughly `docs_per_language` documents per label.

    Documents are sampled by id hash. Rows with no label or no letters are ignored.
    """
    labelled = docs.select(
        xxhash64(id_column).alias("draw"),
        col(label_column).cast("string").alias("lang"),
        sanitize_utf8(text_column).alias("text"),
    ).filter(col("lang") != UNDETERMINED)
    doc_counts = materialize(labelled.groupBy("lang").count())
    if doc_counts.count() > MAX_LANGUAGES:
        raise ValueError(f"{label_column} holds more than {MAX_LANGUAGES} languages")
    feature_counts = (
        labelled.join(broadcast_if_small(doc_counts), "lang")
        .withColumn("draw", pmod("draw", "count"))
        .filter(col("draw") < docs_per_language)
        .select("lang", floor(col("draw") / _DOCS_PER_GROUP).alias("part"), "text")
        .groupBy("lang", "part")
        .applyInArrow(_count_features, "lang string, feature long, count long")
        .groupBy("lang", "feature")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    languages = pc.unique(feature_counts["lang"]).sort()
    count_matrix = np.zeros(
        (len(languages), (1 << _FEATURE_BITS) + len(SCRIPTS)), np.float32
    )
    rows = pc.index_in(feature_counts["lang"], languages).to_numpy()
    count_matrix[rows, feature_counts["feature"].to_numpy()] = feature_counts[
        "count"
    ].to_numpy()
    ngram_freqs, script_freqs = (
        block / block.sum(axis=1, keepdims=True)
        for block in np.hsplit(count_matrix, [1 << _FEATURE_BITS])
    )
    log_probabilities = np.log(ngram_freqs + _SMOOTHING / (1 << _FEATURE_BITS))
    return LanguageModel(
        languages.to_pylist(), log_probabilities, script_freqs >= _MIN_SCRIPT_FRACTION
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    switch_penalty: float = 12.0,
    text_column: str = "text",
) -> DataFrame:
    """Add `spans`, `lang_pred` and `score` using only each row's full text, without a shuffle.

    Spans are (start, end, lang), with code point offsets and an exclusive end. `lang_pred` is the
    language whose spans contain the most letters, with ties broken alphabetically. `score` (0 to 1)
    is that language's fraction of the letters times its probability on those words. Letters in a
    script the language does not use contribute nothing, so text in an unknown script scores 0.

    Texts that are null, empty or have no letters get `und`, score 0 and no spans, as do all texts
    if the model has no languages. All rows, including duplicates, and other columns are preserved.
    Existing columns with the three output names are overwritten.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))
    batch_bytes = _SCORING_BATCH_SIZE // max(len(model.languages), 4)

    def identify(batches: Iterator[pa.Array]) -> Iterator[dict]:
        for texts in split_batches(batches, batch_bytes):
            yield _identify_batch(
                Words(texts), LanguageModel(**broadcast_model.value), switch_penalty
            )

    if not model.languages:
        defaults = struct(lit(UNDETERMINED), lit(0.0), array()).cast(
            f"struct<{_RESULT_SCHEMA}>"
        )
        return docs.withColumns(
            {name: defaults[name] for name in ("lang_pred", "score", "spans")}
        )
    return with_text_columns(docs, text_column, identify, _RESULT_SCHEMA)


class _BatchVocabulary:
    """The distinct words in a batch, with their letter counts, scripts and hashed n-grams."""

    def __init__(self, words: Words):
        encoded = words.encoded()
        self.of_word = encoded.indices.to_numpy().astype(np.int64)
        terms = pc.utf8_lower(encoded.dictionary.cast(pa.string()))
        padded = pc.binary_join_element_wise(" ", terms, " ", "")
        utf32_bytes = get_text_buffers(padded)[0].tobytes().decode().encode("utf-32-le")
        code_points = np.frombuffer(utf32_bytes, np.uint32)
        script_ids = _get_script_ids(code_points)
        self._is_letter = script_ids >= 0
        self._points = np.where(self._is_letter, code_points, ord(" ")).astype(
            np.uint64
        )
        self._owners = parent_indices(pc.utf8_length(padded).to_numpy())
        letter_term_ids = self._owners[self._is_letter]
        self.letters = np.bincount(letter_term_ids, minlength=len(terms))
        self.script = np.full(len(terms), -1)
        self.script[self.letters > 0] = script_ids[self._is_letter][
            run_start_mask(letter_term_ids)
        ]

    def ngrams(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each n-gram length, yield the term and feature ids of n-grams containing a letter."""
        hashes = mix64(self._points)
        has_letter = self._is_letter
        for length in range(1, _LONGEST_NGRAM + 1):
            term_ids = self._owners[length - 1 :]
            valid_indices = np.flatnonzero(
                has_letter & (term_ids == self._owners[: len(term_ids)])
            )
            yield term_ids[valid_indices], (
                hashes[valid_indices] >> (64 - _FEATURE_BITS)
            ).view(np.int64)
            hashes = mix64(hashes[:-1] + self._points[length:])
            has_letter = has_letter[:-1] | self._is_letter[length:]

    def scores(self, model: LanguageModel) -> np.ndarray:
        """Return log likelihoods by language and term, relative to the best candidate language."""
        scores = np.zeros((len(model.languages), len(self.letters)), np.float32)
        for term_ids, features in self.ngrams():
            for row, log_probabilities in zip(scores, model.log_probabilities):
                row += np.bincount(term_ids, log_probabilities[features], len(row))
        is_candidate = model.uses_script[:, self.script] & (self.letters > 0)
        # Average over n-gram lengths, since each length covers the same letters.
        scores /= _LONGEST_NGRAM
        scores -= scores.max(axis=0, where=is_candidate, initial=scores.min(initial=0))
        scores = np.where(
            is_candidate, np.maximum(scores, -_MAX_EVIDENCE), -_EXCLUSION_PENALTY
        )
        return scores * is_candidate.any(axis=0)


def _get_script_ids(code_points: np.ndarray) -> np.ndarray:
    """Return the script id of each code point, or -1 for non-letters."""
    counts = np.bincount(code_points)
    lookup = np.full(len(counts), len(SCRIPTS) - 1, np.int8)
    for script_id, blocks in enumerate(SCRIPTS.values()):
        for first, last in blocks:
            lookup[first : last + 1] = script_id
    lookup[
        [
            code_point
            for code_point in np.flatnonzero(counts).tolist()
            if not chr(code_point).isalpha()
        ]
    ] = -1
    return lookup[code_points]


def _count_features(docs: pa.Table) -> pa.Table:
    """Count n-gram features, followed by script features, in documents of one language."""
    counts = np.zeros((1 << _FEATURE_BITS) + len(SCRIPTS), np.int64)
    for texts in split_batches(docs["text"].chunks):
        vocab = _BatchVocabulary(Words(texts))
        term_counts = np.bincount(vocab.of_word)
        has_letters = vocab.letters > 0
        for term_ids, features in vocab.ngrams():
            np.add.at(counts, features, term_counts[term_ids])
        np.add.at(
            counts,
            (1 << _FEATURE_BITS) + vocab.script[has_letters],
            term_counts[has_letters],
        )
    observed_features = np.flatnonzero(counts)
    language = pa.repeat(docs["lang"][0], len(observed_features))
    return pa.table(
        {
            "lang": language,
            "feature": observed_features,
            "count": counts[observed_features],
        }
    )


def _identify_batch(words: Words, model: LanguageModel, switch_penalty: float) -> dict:
    vocab = _BatchVocabulary(words)
    num_texts = len(words.counts)
    scores = vocab.scores(model).take(vocab.of_word, axis=1)
    labels = viterbi(scores, words.counts, switch_penalty)

    text_ids = parent_indices(words.counts)
    letter_counts = vocab.letters[vocab.of_word]
    in_script = model.uses_script[labels, vocab.script[vocab.of_word]]
    first_words = np.flatnonzero(run_start_mask(text_ids, labels))
    span_text_ids = text_ids[first_words]
    span_labels = labels[first_words]
    letters_by_lang = np.zeros((num_texts, len(model.languages)))
    np.add.at(
        letters_by_lang,
        (span_text_ids, span_labels),
        np.add.reduceat(letter_counts * in_script, first_words),
    )
    total_letters = np.bincount(
        span_text_ids, np.add.reduceat(letter_counts, first_words), num_texts
    )
    predictions = letters_by_lang.argmax(axis=1)

    log_likelihoods = np.zeros(letters_by_lang.shape)
    is_predicted = span_labels == predictions[span_text_ids]
    np.add.at(
        log_likelihoods,
        span_text_ids[is_predicted],
        np.add.reduceat(scores, first_words, axis=1).T[is_predicted],
    )
    likelihoods = np.exp(log_likelihoods - log_likelihoods.max(axis=1, keepdims=True))
    probability = likelihoods[np.arange(num_texts), predictions] / likelihoods.sum(
        axis=1
    )

    lang_names = pa.array([*model.languages, UNDETERMINED])
    span_mask = total_letters[span_text_ids] > 0
    last_words = np.append(first_words, len(labels))[1:] - 1
    spans = {
        "start": _to_code_point_offsets(
            words, span_text_ids, words.starts[first_words]
        )[span_mask],
        "end": _to_code_point_offsets(words, span_text_ids, words.ends[last_words])[
            span_mask
        ],
        "lang": lang_names.take(span_labels[span_mask]),
    }
    span_offsets = lengths_to_offsets(
        np.bincount(span_text_ids[span_mask], minlength=num_texts)
    )
    return {
        "lang_pred": lang_names.take(
            np.where(total_letters > 0, predictions, len(model.languages))
        ),
        "score": probability
        * letters_by_lang.max(axis=1)
        / np.maximum(total_letters, 1),
        "spans": to_list_array(pa.record_batch(spans).to_struct_array(), span_offsets),
    }


def _to_code_point_offsets(
    words: Words, text_ids: np.ndarray, byte_positions: np.ndarray
) -> np.ndarray:
    """Convert byte positions in the batch to code point offsets within each text."""
    continuations = np.flatnonzero((words.data & 0xC0) == 0x80)
    bounds = np.stack([words.byte_offsets[text_ids], byte_positions])
    return np.diff(bounds - np.searchsorted(continuations, bounds), axis=0)[0]
