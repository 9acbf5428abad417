"""Language identification by multinomial naive Bayes over hashed character n-grams."""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, lit

from orderflow.llm.arrays import mix, sizes_to_offsets, offsets_to_segment_ids
from orderflow.llm.batches import concat_text_bytes, map_text_blocks
from orderflow.llm.columns import text_or_empty, expand_struct
from orderflow.llm.hashed_features import (
    MAX_CELLS,
    GroupedCounts,
    SparseCounts,
    count_by_label,
    count_hashed_features,
)

UNDETERMINED = "und"

# Reserved codes at the start of every alphabet.
_END, _SPACE = 0, 1

_BLOCK_BYTES = 1 << 17

# Chunk size, in characters, for counting n-grams in very long texts.
_PIECE = 1 << 20


@dataclass(frozen=True)
class LanguageProfiles:
    """Per-language log priors and log probabilities of n-gram buckets, one row per language."""

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    longest: int
    bits: int


def train_language_profiles(
    docs: DataFrame, longest: int = 4, bits: int = 17, smoothing: float = 0.01
) -> LanguageProfiles:
    """Train language profiles on the `text` of every document with a non-null `lang`.

    N-grams of 1 to `longest` characters are hashed into 2^bits buckets. Each language's
    distribution is interpolated with the pooled distribution, which gets weight `smoothing`, so an
    n-gram unseen in training favours no language, even with imbalanced classes.
    """
    labelled_docs = docs.where(col("lang").isNotNull())
    lang = col("lang").cast("string")
    # Collect at most one language over the limit, which is enough for count_by_label to raise.
    doc_counts = dict(labelled_docs.groupBy(lang).count().take((MAX_CELLS >> bits) + 1))
    languages = sorted(doc_counts)
    label = array_position(lit(languages).cast("array<string>"), lang) - 1
    extract_features = partial(
        character_ngrams, longest=longest, bits=bits, grouped=True
    )
    counts = count_by_label(
        labelled_docs, label, len(languages), extract_features, bits, _BLOCK_BYTES
    )

    pooled = counts.sum(axis=0) + 1
    background = smoothing * pooled / pooled.sum()
    log_probabilities = np.empty(counts.shape, np.float32)
    for row, lang_counts in zip(log_probabilities, counts):
        row[:] = np.log(
            (1 - smoothing) * lang_counts / max(lang_counts.sum(), 1) + background
        )
    log_priors = np.log(
        [doc_counts[language] / sum(doc_counts.values()) for language in languages]
    )
    return LanguageProfiles(languages, log_priors, log_probabilities, longest, bits)


def identify_language(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add `lang_pred`, the most likely language of the whole `text`, and its posterior `score`.

    Texts that are null, empty or have no letters get `und` and 0, as do all texts if the profiles
    have no languages. Ties are broken alphabetically. Only `text` is read, duplicate rows get
    identical results, and no shuffle is needed.
    """
    log_probs_bc = docs.sparkSession.sparkContext.broadcast(profiles.log_probabilities)
    languages = np.array(profiles.languages, object)
    log_priors = profiles.log_priors
    longest, bits = profiles.longest, profiles.bits

    def predict(texts: pa.Array) -> tuple:
        if not len(languages):
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        features = character_ngrams(texts, longest, bits, grouped=True)
        log_joint = (
            np.array([features.dot(row) for row in log_probs_bc.value])
            + log_priors[:, None]
        )
        posterior = 1 / np.exp(log_joint - log_joint.max(axis=0)).sum(axis=0)
        has_letters = [any(map(str.isalpha, text)) for text in texts.to_pylist()]
        return (
            np.where(has_letters, languages[log_joint.argmax(axis=0)], UNDETERMINED),
            posterior * has_letters,
        )

    schema = "lang_pred string, score double"
    return expand_struct(
        docs, map_text_blocks(text_or_empty(), predict, schema, _BLOCK_BYTES)
    )


def character_ngrams(
    texts: pa.Array, longest: int, bits: int, grouped: bool = False
) -> SparseCounts | GroupedCounts:
    """Count hashed n-grams in each lowercased text, with one space around each run of letters.

    The n-grams starting at a position are determined by the window of `longest` characters there,
    and most windows repeat. With `grouped`, each distinct window is hashed and stored once, unless
    the input is very long or the possible windows cannot be encoded as 64-bit keys.
    """
    codes, alphabet = _encode_texts(texts)
    offsets = np.append(0, (codes == _END).nonzero()[0] + 1)
    padded = np.append(codes, np.full(longest - 1, _END, codes.dtype))
    columns = [padded[shift : shift + len(codes)] for shift in range(longest)]

    def iter_ngram_hashes(
        positions: np.ndarray | slice, rows: np.ndarray
    ) -> Iterator[tuple]:
        hashes, in_bounds = 0, True
        for column in columns:
            char_codes = column[positions]
            hashes = mix(hashes, alphabet.take(char_codes))
            in_bounds = in_bounds & (char_codes != _END)
            yield rows[in_bounds], hashes[in_bounds]

    if grouped and len(codes) <= _PIECE and len(alphabet) ** longest < 1 << 64:
        window_idx, positions = _distinct_windows(columns, len(alphabet))
        ngram_hashes = iter_ngram_hashes(positions, np.arange(len(positions)))
        return GroupedCounts(
            offsets,
            window_idx,
            count_hashed_features(len(positions), ngram_hashes, bits, merge=False),
        )

    text_idx = offsets_to_segment_ids(offsets)
    chunks = (slice(start, start + _PIECE) for start in range(0, len(codes), _PIECE))
    counts = [
        count_hashed_features(
            len(texts), iter_ngram_hashes(chunk, text_idx[chunk]), bits
        )[1:]
        for chunk in chunks
    ]
    return SparseCounts(len(texts), *map(np.concatenate, zip(*counts)))


def _distinct_windows(
    columns: list[np.ndarray], n_codes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate windows; return the window index at each position and one position per window."""
    keys = columns[0].astype(np.min_scalar_type(n_codes ** len(columns)))
    for column in columns[1:]:
        keys = keys * n_codes + column
    encoded = pa.array(keys).dictionary_encode()
    window_idx = encoded.indices.to_numpy().astype(np.int64)
    positions = np.empty(len(encoded.dictionary), np.int64)
    positions[window_idx] = np.arange(len(window_idx))
    return window_idx, positions


def _encode_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Apply `_encode_letters`, with one space around each letter run and `_END` after each text."""
    data, _ = concat_text_bytes(texts, b"   ")
    code_points = np.frombuffer(
        (" " + data[:-1].decode()).encode("utf-32-le"), np.uint32
    )
    codes, alphabet = _encode_letters(code_points)
    codes[sizes_to_offsets(pc.utf8_length(texts).to_numpy() + 3)[1:] - 1] = _END
    keep_mask = np.append(True, (codes[1:] != _SPACE) | (codes[:-1] != _SPACE))
    return codes[keep_mask], alphabet


def _encode_letters(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode code points and return the codes and their alphabet.

    Letters and combining marks are lowercased; all other characters become spaces.
    """
    lookup = np.bincount(code_points)
    letter_to_code = {0: _END, ord(" "): _SPACE}
    for code_point in lookup.nonzero()[0].tolist():
        is_letter = unicodedata.category(chr(code_point))[0] in "LM"
        letter = chr(code_point).lower()[0] if is_letter else " "
        lookup[code_point] = letter_to_code.setdefault(ord(letter), len(letter_to_code))
    codes = lookup.astype(np.min_scalar_type(len(letter_to_code))).take(code_points)
    return codes, np.fromiter(letter_to_code, np.uint64)
