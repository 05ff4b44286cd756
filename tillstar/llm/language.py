"""Word-level language identification.

A word's script determines its candidate languages, which are scored on character trigram and whole-word features.
Viterbi decoding with a language switch penalty turns these scores into spans.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.documents import SLICE_BYTES, annotate, slice_texts, text_bytes
from tillstar.llm.words import GOLDEN_RATIO_64, LETTERS, TokenizedTexts, tokenize_texts

UNDETERMINED = "und"
MAX_LANGUAGES = 256

# The first code point of each Unicode range and its script. A range ends where the next begins.
SCRIPT_RANGES = (
    (0x0000, "Latin"),
    (0x0370, "Greek"),
    (0x0400, "Cyrillic"),
    (0x0530, "Armenian"),
    (0x0590, "Hebrew"),
    (0x0600, "Arabic"),
    (0x0700, "other"),
    (0x0750, "Arabic"),
    (0x0780, "other"),
    (0x0900, "Devanagari"),
    (0x0980, "Bengali"),
    (0x0A00, "Gurmukhi"),
    (0x0A80, "Gujarati"),
    (0x0B00, "Oriya"),
    (0x0B80, "Tamil"),
    (0x0C00, "Telugu"),
    (0x0C80, "Kannada"),
    (0x0D00, "Malayalam"),
    (0x0D80, "Sinhala"),
    (0x0E00, "Thai"),
    (0x0E80, "Lao"),
    (0x0F00, "Tibetan"),
    (0x1000, "Myanmar"),
    (0x10A0, "Georgian"),
    (0x1100, "Hangul"),
    (0x1200, "Ethiopic"),
    (0x13A0, "other"),
    (0x1780, "Khmer"),
    (0x1800, "other"),
    (0x1E00, "Latin"),
    (0x1F00, "Greek"),
    (0x2000, "other"),
    (0x3040, "Kana"),
    (0x3100, "other"),
    (0x3400, "Han"),
    (0xA000, "other"),
    (0xAC00, "Hangul"),
    (0xD800, "other"),
    (0xF900, "Han"),
    (0xFB00, "Latin"),
    (0xFB13, "other"),
    (0xFB50, "Arabic"),
    (0xFF00, "other"),
    (0x20000, "Han"),
)
SCRIPTS = sorted({script for _, script in SCRIPT_RANGES})
_RANGE_STARTS = np.array([start for start, _ in SCRIPT_RANGES], np.uint64)
_RANGE_SCRIPTS = np.array([SCRIPTS.index(script) for _, script in SCRIPT_RANGES])

_FEATURE_BITS = 18
_FEATURES = 1 << _FEATURE_BITS
_MIN_SCRIPT_SHARE = 0.01
_BORROWED_SHARE = 0.01
_MAX_EVIDENCE_PER_WORD = 5.0
_EXCLUDED_SCORE = -1e4

# Viterbi is vectorized across the texts of a slice, so slices are as large as this limit on scores allows.
_SCORES_PER_SLICE = 32 << 20


@dataclass(frozen=True)
class LanguageModel:
    """Log probabilities by hashed feature and language (1 MB per language), plus a script-by-language mask.

    `languages` is sorted by descending frequency, which is also the tie-breaking order.
    """

    languages: tuple[str, ...]
    log_probabilities: np.ndarray
    written_in: np.ndarray

    def word_scores(self, tokens: TokenizedTexts) -> np.ndarray:
        """Return each word's log odds relative to its best language. An extra last column covers unknown scripts."""
        trigrams, word_ids = _extract_features(tokens)
        char_scores = self.log_probabilities.take(trigrams, axis=0)
        # Each letter appears in three trigrams, so divide by 3 to avoid overcounting.
        scores = (
            np.add.reduceat(char_scores, tokens.starts)
            + self.log_probabilities.take(word_ids, axis=0)
        ) / 3
        candidates = self.written_in.take(_detect_scripts(tokens), axis=0)
        scores -= np.where(candidates, scores, np.float32(-1e30)).max(
            axis=1, initial=-1e30, keepdims=True
        )
        scores = np.where(
            candidates, np.maximum(scores, -_MAX_EVIDENCE_PER_WORD), _EXCLUDED_SCORE
        )
        return np.column_stack(
            [scores, candidates.any(axis=1) * np.float32(_EXCLUDED_SCORE)]
        )


def train_language_model(
    docs: DataFrame, documents_per_language: int = 10_000
) -> LanguageModel:
    """Train a model from the feature counts of `text`, sampling about `documents_per_language` documents per `lang`.

    Rows whose language is null or `und` are ignored. If no rows remain, the model predicts `und` for every text.
    """
    labeled = docs.select(
        "lang", text_bytes().alias("text"), F.xxhash64("doc_id", "text").alias("lot")
    )
    labeled = labeled.filter(F.col("lang") != UNDETERMINED)
    doc_counts = (
        labeled.groupBy("lang")
        .count()
        .orderBy(F.desc("count"), "lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"The column lang holds more than {MAX_LANGUAGES} languages.")
    languages = tuple(language for language, _ in doc_counts)
    counts = np.zeros((_FEATURES + 1 + len(SCRIPTS), len(languages)), np.float32)
    if languages:
        lang_id = (
            F.array_position(F.lit(list(languages)), F.col("lang")).cast("int") - 1
        )
        num_docs = F.lit([count for _, count in doc_counts])[lang_id]
        sample = labeled.filter(
            F.pmod("lot", num_docs) < documents_per_language
        ).select(lang_id.alias("column"), "text")
        partial_counts = sample.mapInArrow(
            _count_features, "feature bigint, column bigint, count bigint"
        )
        total_counts = (
            partial_counts.groupBy("feature", "column").sum("count").toArrow()
        )
        features, lang_ids, totals = (
            values.to_numpy() for values in total_counts.columns
        )
        counts[features, lang_ids] = totals

    feature_counts = counts[:_FEATURES]
    script_counts = counts[_FEATURES + 1 :]
    totals = np.maximum(feature_counts.sum(axis=0, dtype=np.float64), 1).astype(
        np.float32
    )
    frequencies = feature_counts / totals
    # Smooth with frequencies pooled across languages, so an unseen feature does not favor any of them.
    smoothing = _BORROWED_SHARE * frequencies.sum(
        axis=1, keepdims=True
    ) + 1 / totals.max(initial=1)
    separator_row = np.zeros((1, len(languages)), np.float32)
    log_probabilities = np.vstack([np.log(frequencies + smoothing), separator_row])
    return LanguageModel(
        languages,
        log_probabilities,
        script_counts > _MIN_SCRIPT_SHARE * script_counts.sum(axis=0),
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = 12.0
) -> DataFrame:
    """Add `lang_pred`, `score` and `spans` columns, computed over the full text of each document.

    `spans` lists (start, end, lang) with zero-based code point offsets and an exclusive `end`. Words in a script that
    no trained language uses form `und` spans. `lang_pred` is the trained language covering the most letters, with ties
    broken by training frequency. `score` is its fraction of all letters times the probability that those letters
    belong to it rather than to another language.

    Null texts and texts without letters get `und`, a score of 0 and no spans. All rows are preserved, including
    duplicates. Existing columns are kept unless an output column of the same name replaces them.
    """
    schema_ddl = "lang_pred string, score double, spans array<struct<start: bigint, end: bigint, lang: string>>"
    slice_bytes = max(_SCORES_PER_SLICE // (len(model.languages) + 4), SLICE_BYTES)
    return annotate(
        docs,
        lambda texts: _predict_languages(texts, model, switch_penalty),
        schema_ddl,
        slice_bytes,
    )


def viterbi_spans(
    scores: np.ndarray, bounds: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starting word index and the state of each span on the best paths, in order.

    Text i corresponds to `scores[bounds[i] : bounds[i + 1]]`. Because the switch penalty is uniform, a switch always
    comes from the highest-scoring state, so backtracking only needs the start of that state's last span.
    """
    lengths = np.diff(bounds)
    longest_first = np.argsort(-lengths, kind="stable")
    text_starts = bounds[:-1][longest_first]
    active_counts = np.searchsorted(
        -lengths[longest_first], -np.arange(lengths.max(initial=0))
    )
    path_scores = np.zeros((len(lengths), scores.shape[1]), scores.dtype)
    state_starts = np.repeat(text_starts[:, None], scores.shape[1], axis=1)
    row_offsets = np.arange(len(lengths)) * scores.shape[1]
    best_states = np.zeros(len(scores), np.intp)
    backpointers = np.zeros(len(scores), np.intp)
    for step, num_active in enumerate(active_counts.tolist()):
        positions = text_starts[:num_active] + step
        state_starts = np.where(
            path_scores[:num_active] < -penalty,
            positions[:, None],
            state_starts[:num_active],
        )
        path_scores = np.maximum(path_scores[:num_active], -penalty) + scores.take(
            positions, axis=0
        )
        best_states[positions] = best = path_scores.argmax(axis=1)
        flat_indices = row_offsets[:num_active] + best
        backpointers[positions] = state_starts.take(flat_indices)
        path_scores -= path_scores.take(flat_indices)[:, None]

    states = np.full(len(scores), -1)
    text_starts, ends = bounds[:-1], bounds[1:]
    while (unfinished := ends > text_starts).any():
        text_starts = text_starts[unfinished]
        last = ends[unfinished] - 1
        ends = backpointers[last]
        states[ends] = best_states[last]
    span_starts = np.flatnonzero(states >= 0)
    return span_starts, states[span_starts]


def _extract_features(tokens: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return hashed IDs for the trigram centered on each character and for each word. Separators get a sentinel ID."""
    code_points = tokens.points
    shift = np.uint64(64 - _FEATURE_BITS)
    packed = (
        (np.roll(code_points, 1) << np.uint64(42))
        | (code_points << np.uint64(21))
        | np.roll(code_points, -1)
    )
    trigrams = ((packed * np.uint64(GOLDEN_RATIO_64)) >> shift).view(np.int64)
    return np.where(code_points > 0, trigrams, _FEATURES), (
        tokens.hashes >> shift
    ).view(np.int64)


def _detect_scripts(tokens: TokenizedTexts) -> np.ndarray:
    return _RANGE_SCRIPTS[
        np.searchsorted(_RANGE_STARTS, tokens.points[tokens.starts], side="right") - 1
    ]


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield feature counts per batch and language. Per-script word counts use the IDs after the hashed features."""
    for batch in batches:
        lang_ids = batch["column"].to_numpy()
        for lang_id in np.unique(lang_ids).tolist():
            counts = np.zeros(_FEATURES + 1 + len(SCRIPTS), np.int64)
            for texts in slice_texts(
                batch["text"].filter(lang_ids == lang_id).to_pylist()
            ):
                tokens = tokenize_texts(texts, LETTERS)
                occurrences = np.concatenate(
                    [
                        *_extract_features(tokens),
                        _FEATURES + 1 + _detect_scripts(tokens),
                    ]
                )
                counts += np.bincount(occurrences, minlength=len(counts))
            features = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "feature": features,
                    "column": np.full(len(features), lang_id),
                    "count": counts[features],
                }
            )


def _predict_languages(
    texts: Sequence[bytes], model: LanguageModel, penalty: float
) -> list:
    chunks = []
    for batch in slice_texts(texts):
        tokens = tokenize_texts(batch, LETTERS)
        offsets = tokens.origins[tokens.owners]
        chunks.append(
            (
                model.word_scores(tokens),
                tokens.starts - offsets,
                tokens.ends - offsets,
                np.diff(tokens.bounds),
            )
        )
    scores, starts, ends, word_counts = map(np.concatenate, zip(*chunks))
    bounds = np.concatenate([[0], np.cumsum(word_counts)])
    first_words, states = viterbi_spans(scores, bounds, penalty)
    span_bounds = np.searchsorted(first_words, bounds)
    text_indices = np.repeat(np.arange(len(texts)), np.diff(span_bounds))

    labels = np.array([*model.languages, UNDETERMINED], object)
    num_languages = len(model.languages)
    letter_counts, log_odds = np.zeros((2, len(texts), num_languages + 1))
    np.add.at(
        letter_counts,
        (text_indices, states),
        np.add.reduceat(ends - starts, first_words),
    )
    letter_fractions = letter_counts / np.maximum(
        letter_counts.sum(axis=1, keepdims=True), 1
    )
    letter_fractions[:, num_languages] = 0
    predictions = np.where(
        word_counts > 0, letter_fractions.argmax(axis=1), num_languages
    )
    is_predicted_lang = states == predictions[text_indices]
    np.add.at(
        log_odds,
        text_indices[is_predicted_lang],
        np.add.reduceat(scores, first_words)[is_predicted_lang],
    )
    odds = np.exp(log_odds - log_odds.max(axis=1, keepdims=True))
    confidence = (letter_fractions * odds / odds.sum(axis=1, keepdims=True))[
        np.arange(len(texts)), predictions
    ]

    last_words = np.append(first_words, len(ends))[1:] - 1
    fields = [
        starts[first_words],
        ends[last_words],
        pa.array(labels[states], pa.string()),
    ]
    spans = pa.ListArray.from_arrays(
        span_bounds, pa.StructArray.from_arrays(fields, ["start", "end", "lang"])
    )
    return [labels[predictions], confidence, spans]
