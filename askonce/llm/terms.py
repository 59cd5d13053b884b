"""Extract 32-bit hashed text features (terms) for linear models.

Terms are lowercase words, word prefixes that generalize to unseen inflections, and coarse bins of
text length, lexical diversity and letter ratio. A word or prefix that is frequent in the text
produces a second term, which distinguishes a topic from an incidental mention.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from askonce.llm import arrays

_STEM_BYTES = (4, 5, 6, 7)
# A term is frequent if it occurs at least twice and at least once per this many words.
_FREQUENT_WORDS = 300
_FREQUENT_FLAG = np.uint32(1)

# Latin-1, general and CJK punctuation separates words, as does all non-alphanumeric ASCII.
_UNICODE_PUNCTUATION = r"[\x{80}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"
_WORD_BYTE_TABLE = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))


def extract_terms(
    texts: pa.Array, vocabulary: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct terms and their row indices, in ascending row order.

    If ``vocabulary`` is given, terms outside it may be omitted.
    """
    terms, rows, word_counts = _extract_term_occurrences(texts)
    if vocabulary is not None:
        in_vocabulary = pc.is_in(
            terms, pa.array(vocabulary & ~_FREQUENT_FLAG)
        ).to_numpy(zero_copy_only=False)
        terms = terms[in_vocabulary]
        rows = rows[in_vocabulary]
    pairs = np.sort(rows << 32 | terms)
    starts, counts = arrays.runs(arrays.changes(pairs))
    pairs = pairs[starts]
    is_frequent = (counts > 1) & (counts * _FREQUENT_WORDS >= word_counts[pairs >> 32])
    pairs = np.sort(np.append(pairs, pairs[is_frequent] | _FREQUENT_FLAG))
    return pairs.astype(np.uint32), pairs >> 32


def _extract_term_occurrences(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _UNICODE_PUNCTUATION, " "
    )
    data, offsets = arrays.flatten_bytes(normalized)
    in_word = np.frombuffer(data.tobytes().translate(_WORD_BYTE_TABLE), bool)
    starts, lengths, counts = arrays.find_word_spans(in_word, offsets)
    all_rows = np.arange(len(counts))
    word_rows = np.repeat(all_rows, counts)
    word_hashes = arrays.hash_spans(data, starts, lengths)
    prefixes = arrays.sliding_uint64(data)[starts]

    hashes, rows = [word_hashes], [word_rows]
    for prefix_length in _STEM_BYTES:
        long_word_idx = np.flatnonzero(lengths > prefix_length)
        hashes.append(arrays.mix64(prefixes[long_word_idx] << 64 - 8 * prefix_length))
        rows.append(word_rows[long_word_idx])

    pairs = np.sort(word_rows << 32 | word_hashes.astype(np.uint32))
    lexical_diversity = np.bincount(
        pairs[arrays.changes(pairs)] >> 32, minlength=len(counts)
    ) / (counts + 1)
    letter_ratio = np.bincount(word_rows, lengths, len(counts)) / (np.diff(offsets) + 1)
    for feature_id, values in enumerate(
        [np.log2(counts + 1), 10 * lexical_diversity, 20 * letter_ratio], start=1
    ):
        hashes.append(arrays.mix64(values.astype(np.int64) + (feature_id << 8)))
        rows.append(all_rows)
    return (
        np.concatenate(hashes).astype(np.uint32) & ~_FREQUENT_FLAG,
        np.concatenate(rows),
        counts,
    )
