"""Detect credentials in text using known patterns and a token randomness score.

Two first-order character-level Markov chains are trained from labelled samples: one on random
strings and one on ordinary identifiers. A long token is flagged as a secret when it is much more
likely under the first model than under the second.
"""

import re
from dataclasses import dataclass
from functools import partial
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    initcap,
    inline,
    lit,
    lower,
    octet_length,
    regexp_replace,
    replace,
    sha2,
    struct,
    translate,
    unhex,
    upper,
    when,
)

from cleanmart.llm import arrays
from cleanmart.llm.tallies import count_features_by_class
from cleanmart.llm.texts import Texts, with_text_columns

# Secret kind -> (regex whose ``value`` group captures the secret, minimum secret length).
PATTERNS = {
    "assign": (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?"""
        r"(?P<value>[A-Za-z0-9+/_.=-]+)",
        6,
    ),
    "access": (r"(?P<value>AKIA[A-Z0-9]+)", 20),
    "hex": (r"(?P<value>[0-9a-f]{24,})", 24),
}
LEARNED_KIND = "random"

# Characters that can appear in a token, grouped by class.
CHARACTER_CLASSES = (ascii_lowercase, ascii_uppercase, digits, "_-", "+/")

SECRETS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"
Span = tuple[str, int, int]

_ALPHABET = "".join(CHARACTER_CLASSES)
_OUT_OF_ALPHABET = len(_ALPHABET)
_SYMBOL_OF_BYTE = np.full(256, _OUT_OF_ALPHABET, np.uint16)
_SYMBOL_OF_BYTE[list(_ALPHABET.encode())] = np.arange(len(_ALPHABET))
_SECRET_FIELDS = pa.struct(
    {"kind": pa.string(), "start": pa.int32(), "end": pa.int32()}
)


@dataclass(frozen=True)
class Sensitivity:
    """Minimum length and log-likelihood ratio (nats per character) to flag a token as random."""

    min_length: int = 20
    min_log_ratio: float = 0.5


def _transitions(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return the (previous, current) transition index of each byte, with per-text offsets."""
    symbols = _SYMBOL_OF_BYTE[texts.data]
    prev_symbols = np.append(np.uint16(_OUT_OF_ALPHABET), symbols)
    prev_symbols[texts.bounds] = _OUT_OF_ALPHABET
    return prev_symbols[:-1] * (_OUT_OF_ALPHABET + 1) + symbols, texts.bounds


def _estimate_transition_probs(counts: np.ndarray) -> np.ndarray:
    """Estimate transition probabilities by averaging character-level and class-level models.

    The class-level model keeps words from unseen languages from being scored as random.
    """
    class_sizes = np.array([len(chars) for chars in CHARACTER_CLASSES])
    membership = np.repeat(np.eye(len(class_sizes)), class_sizes, axis=0)
    class_transitions = membership.T @ counts @ membership + 1
    class_transitions /= class_transitions.sum(axis=1, keepdims=True)
    class_probs = membership @ (class_transitions / class_sizes) @ membership.T
    char_probs = (counts + class_probs) / (counts.sum(axis=1, keepdims=True) + 1)
    return (char_probs + class_probs) / 2


def train_markov_chains(samples: DataFrame) -> np.ndarray:
    """Return the log-likelihood ratio (random vs. ordinary) of each transition.

    Every token in a sample's ``text`` is labelled by the boolean ``is_random`` column. Samples with
    a null text or label are ignored. With no samples, every ratio is zero.
    """
    labelled_df = samples.select("text", col("is_random").alias("label")).dropna()
    num_states = _OUT_OF_ALPHABET + 1
    counts = count_features_by_class(
        labelled_df, lambda texts: [_transitions(texts)], num_states**2
    )
    p_ordinary, p_random = map(
        _estimate_transition_probs,
        counts.reshape(2, num_states, num_states)[:, :-1, :-1],
    )
    return np.pad(np.log(p_random / p_ordinary), (0, 1)).ravel()


def samples_from_corpus(documents: DataFrame) -> DataFrame:
    """Generate two labelled training samples per document from an unlabelled corpus.

    The ordinary sample is the text with its words joined in a common identifier style. Tokens that
    mix letters and digits are dropped because they may be secrets. The random sample is a digest of
    the text, encoded in an alphabet commonly used for keys.
    """
    text = col("text").cast("string")
    words = regexp_replace(text, r"(?<![\w+/])[A-Za-z_+/]*+\d++[A-Za-z][\w+/]*+", "")
    ordinary_styles = [
        words,
        replace(initcap(words), lit(" ")),
        replace(upper(words), lit(" "), lit("_")),
        *(replace(words, lit(" "), lit(separator)) for separator in "_-/"),
    ]
    digest = sha2(text, 256)
    base64 = F.base64(unhex(digest))
    random_styles = [
        base64,
        translate(base64, "+/", "-_"),
        upper(base64),
        lower(base64),
        digest,
    ]

    def build_sample(styles: list[Column], is_random: bool) -> Column:
        styled = lit(None)
        for index, style in enumerate(styles):
            styled = when(octet_length(text) % len(styles) == index, style).otherwise(
                styled
            )
        return struct(styled.alias("text"), lit(is_random).alias("is_random"))

    return documents.select(
        inline(
            array(
                build_sample(ordinary_styles, False), build_sample(random_styles, True)
            )
        )
    )


def _find_pattern_matches(text: str, whole_matches: bool) -> list[Span]:
    return [
        (kind, *match.span(0 if whole_matches else "value"))
        for kind, (pattern, min_length) in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if len(match["value"]) >= min_length
    ]


def _find_random_tokens(
    texts: Texts, log_ratios: np.ndarray, sensitivity: Sensitivity
) -> list[list]:
    """Return the text index and code point range of each token classified as random."""
    transition_ids, _ = _transitions(texts)
    in_token = _SYMBOL_OF_BYTE[texts.data] != _OUT_OF_ALPHABET
    starts, ends = arrays.find_true_runs(in_token, texts.bounds)
    is_long = ends - starts >= max(sensitivity.min_length, 2)
    starts, num_transitions = starts[is_long], (ends - starts)[is_long] - 1
    scores = log_ratios[
        transition_ids[arrays.concat_ranges(starts + 1, num_transitions)]
    ]
    means = (
        arrays.run_sums(scores, arrays.lengths_to_bounds(num_transitions), np.float64)
        / num_transitions
    )
    starts, lengths = (
        arr[means >= sensitivity.min_log_ratio] for arr in (starts, num_transitions + 1)
    )

    text_idx = np.searchsorted(texts.bounds, starts, "right") - 1
    continuations = np.flatnonzero(~texts.starts_character())
    text_starts = texts.bounds[text_idx]
    num_continuations = np.searchsorted(continuations, starts) - np.searchsorted(
        continuations, text_starts
    )
    starts = starts - text_starts - num_continuations
    return np.stack([text_idx, starts, starts + lengths], axis=1).tolist()


def _sort_and_deduplicate_spans(spans: list[Span]) -> list[Span]:
    """Sort spans by start and drop model-detected spans already covered by a pattern match."""
    deduplicated, max_end = [], 0
    for kind, start, end in sorted(spans, key=lambda span: span[1]):
        if kind != LEARNED_KIND or end > max_end:
            deduplicated.append((kind, start, end))
        max_end = max(max_end, end)
    return deduplicated


def _mask_spans(text: str | None, spans: list[Span], mask: str) -> str | None:
    parts, max_end = [], 0
    for _, start, end in spans:
        if start > max_end or not parts:
            parts += [text[max_end:start], mask]
        max_end = max(max_end, end)
    return text and "".join([*parts, text[max_end:]])


def scan_secrets(
    documents: DataFrame,
    log_ratios: np.ndarray,
    sensitivity: Sensitivity = Sensitivity(),
    mask: str | None = None,
    whole_matches: bool = False,
) -> DataFrame:
    """Add a ``secrets`` column with the ``kind``, ``start`` and exclusive ``end`` of each secret.

    Offsets are in code points. Secrets are sorted by start, then by kind in ``PATTERNS`` order.
    Matches of the same kind are leftmost and non-overlapping. Tokens flagged by the Markov chains
    are reported as ``LEARNED_KIND`` unless a pattern match already covers them. If ``mask`` is set,
    it replaces each contiguous range of ``text`` covered by secrets. The span of an assignment
    covers only its value, or starts at its keyword if ``whole_matches`` is true.

    An existing ``secrets`` column is overwritten. Each row is scanned independently and in full, so
    duplicate rows get identical results and ids may be null. Null text stays null and has no
    secrets. Empty input produces an empty result.
    """

    def scan_chunk(column: pa.Array) -> dict:
        texts = column.to_pylist()
        spans_by_text = [
            _find_pattern_matches(text or "", whole_matches) for text in texts
        ]
        for text_idx, start, end in _find_random_tokens(
            Texts.of(column), log_ratios, sensitivity
        ):
            spans_by_text[text_idx].append((LEARNED_KIND, start, end))
        spans_by_text = list(map(_sort_and_deduplicate_spans, spans_by_text))
        result = {"secrets": pa.array(spans_by_text, pa.list_(_SECRET_FIELDS))}
        if mask is not None:
            result["text"] = pa.array(
                map(partial(_mask_spans, mask=mask), texts, spans_by_text), pa.string()
            )
        return result

    schema = f"secrets {SECRETS_SCHEMA}" + ("" if mask is None else ", text string")
    return with_text_columns(documents, scan_chunk, schema)
