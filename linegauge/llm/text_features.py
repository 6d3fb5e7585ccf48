"""Text quality features that separate prose from low-quality content in any space-delimited language."""

import string

import numpy as np

from linegauge.llm.words import Words, rolling_hashes, sorted_distinct

_BYTE_CLASSES = {
    "lower_case_share": string.ascii_lowercase.encode(),
    "upper_case_share": string.ascii_uppercase.encode(),
    "vowel_share": b"aeiouAEIOU",
    "digit_share": string.digits.encode(),
    "white_space_share": string.whitespace.encode(),
    "full_stop_share": b".",
    "comma_share": b",;:",
    "exclamation_share": b"!?",
    "symbol_share": b"#$%&*+=@^_`|~\\/<>[]{}",
    "non_ascii_share": bytes(range(128, 256)),
}
_BYTE_CLASS_CODES = [
    np.frombuffer(class_bytes, np.uint8) for class_bytes in _BYTE_CLASSES.values()
]
_SENTENCE_ENDS = (b".", b"!", b"?", b'"')

FEATURES = (
    *_BYTE_CLASSES,
    "byte_entropy",
    "words",
    "mean_word_bytes",
    "longest_word_bytes",
    "short_word_share",
    "distinct_word_share",
    "top_word_share",
    "distinct_trigram_share",
    "words_per_line",
    "distinct_line_share",
    "ended_line_share",
)


def text_features(texts: list[bytes]) -> np.ndarray:
    """Compute one row of `FEATURES` per text. Word and line features are zero for a text with no words."""
    byte_counts = np.array(
        [np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in texts]
    )
    byte_shares = byte_counts / np.maximum(byte_counts.sum(axis=1, keepdims=True), 1)
    entropy = -(
        byte_shares
        * np.log2(byte_shares, out=np.zeros_like(byte_shares), where=byte_counts > 0)
    ).sum(axis=1)

    words = Words(texts)
    hashes = words.hashes()
    lengths = words.ends - words.starts
    trigrams = rolling_hashes(hashes, 3)
    structure_features = [
        _compute_structure_features(
            text,
            hashes[start:stop],
            lengths[start:stop],
            trigrams[start : max(stop - 2, start)],
        )
        for text, (start, stop) in zip(texts, words.ranges())
    ]
    class_shares = [byte_shares[:, codes].sum(axis=1) for codes in _BYTE_CLASS_CODES]
    return np.column_stack([*class_shares, entropy, structure_features]).astype(
        np.float32
    )


def _compute_structure_features(
    text: bytes, word_hashes: np.ndarray, lengths: np.ndarray, trigrams: np.ndarray
) -> tuple[float, ...]:
    n_words = len(word_hashes)
    if not n_words:
        return (0.0,) * 10
    frequencies = np.unique(word_hashes, return_counts=True)[1]
    lines = [line for line in map(bytes.strip, text.splitlines()) if line]
    return (
        n_words,
        lengths.sum() / n_words,
        lengths.max(),
        np.count_nonzero(lengths <= 3) / n_words,
        len(frequencies) / n_words,
        frequencies.max() / n_words,
        len(sorted_distinct(trigrams)) / len(trigrams) if len(trigrams) else 1.0,
        n_words / len(lines),
        len(set(lines)) / len(lines),
        sum(line.endswith(_SENTENCE_ENDS) for line in lines) / len(lines),
    )
