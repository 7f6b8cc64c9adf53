"""Dense toxicity features, computed once per distinct token in a batch of texts."""

import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# One lexicon holds whole words (None). The others hold fixed-length stems to match inflections.
STEM_LENGTHS = (None, 4, 5, 6)

# Second-person pronouns and possessives in English, French, German and Spanish.
SECOND_PERSON_PRONOUNS = """
    you your yours yourself yourselves youre u ur
    tu te toi ton ta tes vous votre vos
    du dich dir dein deine ihr euch euer
    tú ti tus usted ustedes vosotros
""".split()

# Digits and symbols commonly substituted for letters.
LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
    "!": "i",
}

CONTEXT_WINDOW_WORDS = 5

_EDGE_PUNCTUATION = re.sub("[@$]", "", string.punctuation) + "¡¿«»„“”‘’…–—"
_ELONGATION_PATTERN = "|".join(letter * 3 for letter in string.ascii_lowercase)
_LEETSPEAK_TRANSLATION = str.maketrans(LEETSPEAK_MAP)
_SYMBOL_RUNS = re.compile(r"\W{3,}")
_NOT_LETTERS = re.compile(r"[\W\d_]")
_REPEATED_CHARS = re.compile(r"(.)\1{2,}")
_PLAIN_COMPOUND = re.compile(r"[^\W\d_]+['’-][^\W\d_]+")


@dataclass(frozen=True)
class Lexicon:
    """Terms that indicate toxicity, each with an evidence score."""

    terms: pa.Array
    evidence: np.ndarray

    def evidence_for(self, terms: pa.Array) -> np.ndarray:
        """Return the evidence score of each term, or 0 for null and unknown terms."""
        indices = pc.index_in(terms, self.terms.cast(terms.type)).fill_null(-1)
        return np.append(self.evidence, 0.0)[indices.to_numpy()]


class TokenizedTexts:
    """Dictionary-encoded texts. Token ``i`` is ``spellings[codes[i]]`` in text ``owners[i]``."""

    def __init__(self, texts: pa.Array) -> None:
        tokens = pc.utf8_split_whitespace(texts)
        encoded = tokens.flatten().dictionary_encode()
        self.n_texts = len(texts)
        self.owners = np.repeat(
            np.arange(len(texts)), pc.list_value_length(tokens).to_numpy()
        )
        self.codes = encoded.indices.to_numpy()
        self.spellings = encoded.dictionary

        lowered = pc.utf8_lower(pc.utf8_trim(self.spellings, _EDGE_PUNCTUATION))
        needs_cleaning = pc.or_(
            pc.invert(pc.utf8_is_alpha(lowered)),
            pc.match_substring_regex(lowered, _ELONGATION_PATTERN),
        )
        deobfuscated = [
            _deobfuscate_word(word)
            for word in lowered.filter(needs_cleaning).to_pylist()
        ]
        normalized = pa.array([word for word, _ in deobfuscated], lowered.type)
        self.plain = pc.replace_with_mask(lowered, needs_cleaning, normalized)
        self.disguised = _to_numpy_mask(needs_cleaning)
        self.disguised[self.disguised] = [
            is_obfuscated for _, is_obfuscated in deobfuscated
        ]

    def terms(self, stem_length: int | None) -> pa.Array:
        """Return each distinct token's normalized form or stem, or null if it is too short."""
        terms = (
            pc.utf8_slice_codeunits(self.plain, 0, stem_length)
            if stem_length
            else self.plain
        )
        return pc.if_else(
            pc.greater_equal(pc.utf8_length(terms), stem_length or 1), terms, None
        )

    def positions(self, vocab_mask: np.ndarray) -> np.ndarray:
        """Return the positions of the tokens selected by a vocabulary mask."""
        return np.flatnonzero(vocab_mask[self.codes])

    def total(self, vocab_values: np.ndarray) -> np.ndarray:
        """Sum a value per vocabulary entry over the tokens of each text."""
        positions = self.positions(vocab_values != 0)
        return np.bincount(
            self.owners[positions], vocab_values[self.codes[positions]], self.n_texts
        )

    def highest(self, positions: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Return each text's maximum value at the given token positions, defaulting to 0."""
        maxima = np.zeros(self.n_texts)
        np.maximum.at(maxima, self.owners[positions], values)
        return maxima

    def closeness(self, positions: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return each position's inverse distance to the nearest other target in the same text."""
        proximity = np.zeros(len(positions))
        for neighbor_idx in (
            np.searchsorted(targets, positions) - 1,
            np.searchsorted(targets, positions, "right"),
        ):
            if len(targets):
                nearest = targets.take(neighbor_idx, mode="clip")
                is_valid = (self.owners[nearest] == self.owners[positions]) & (
                    nearest != positions
                )
                proximity = np.maximum(
                    proximity, is_valid / np.abs(nearest - positions).clip(1)
                )
        return proximity


def dense_features(texts: pa.Array, lexicons: Sequence[Lexicon]) -> np.ndarray:
    """Compute one feature row per text. Empty texts get all zeros.

    The first features are match count, match density, evidence density and maximum evidence, for
    all lexicons combined and then for each one. Next come the maximum proximity between matches,
    the maximum proximity of a match to a second-person pronoun, and the density of matches near
    one. Last are the rates of second-person pronouns, capitalization, punctuation and obfuscation.
    """
    tokens = TokenizedTexts(texts)
    n_tokens = np.bincount(tokens.owners, minlength=len(texts)).clip(1)
    evidence_by_lexicon = [
        lexicon.evidence_for(tokens.terms(stem_length))
        for stem_length, lexicon in zip(STEM_LENGTHS, lexicons, strict=True)
    ]
    combined_evidence = np.max(evidence_by_lexicon, axis=0)
    columns, in_lexicon = [], combined_evidence > 0
    for evidence in (combined_evidence, *evidence_by_lexicon):
        positions = tokens.positions(evidence > 0)
        n_matches = tokens.total(evidence > 0)
        max_evidence = tokens.highest(positions, evidence[tokens.codes[positions]])
        columns += [
            n_matches,
            n_matches / n_tokens,
            tokens.total(evidence) / n_tokens,
            max_evidence,
        ]

    is_second_person = _to_numpy_mask(
        pc.is_in(tokens.plain, pa.array(SECOND_PERSON_PRONOUNS, tokens.plain.type))
    )
    positions = tokens.positions(in_lexicon)
    pronoun_proximity = tokens.closeness(positions, tokens.positions(is_second_person))
    columns += [
        tokens.highest(positions, tokens.closeness(positions, positions)),
        tokens.highest(positions, pronoun_proximity),
        np.bincount(
            tokens.owners[positions],
            pronoun_proximity >= 1 / CONTEXT_WINDOW_WORDS,
            len(texts),
        )
        / n_tokens,
    ]

    vocab = tokens.spellings
    lengths = pc.utf8_length(vocab).to_numpy()
    token_features = (
        is_second_person,
        _to_numpy_mask(pc.utf8_is_upper(vocab)) & (lengths > 2),
        _to_numpy_mask(pc.utf8_is_title(vocab)),
        pc.count_substring(vocab, "!").to_numpy(),
        pc.count_substring(vocab, "?").to_numpy(),
        lengths - pc.utf8_length(pc.utf8_trim(vocab, _EDGE_PUNCTUATION)).to_numpy(),
        tokens.disguised,
        tokens.disguised & in_lexicon,
    )
    return np.column_stack(
        [*columns, *(tokens.total(feature) / n_tokens for feature in token_features)]
    )


def _to_numpy_mask(mask: pa.Array) -> np.ndarray:
    return mask.to_numpy(zero_copy_only=False, writable=True)


def _deobfuscate_word(word: str) -> tuple[str, bool]:
    """Normalize leetspeak, symbols and repeated letters; return the word and an obfuscation flag."""
    word = _SYMBOL_RUNS.sub("", word)
    if not _NOT_LETTERS.sub("", word):
        return "", False
    normalized = _REPEATED_CHARS.sub(
        r"\1", _NOT_LETTERS.sub("", word.translate(_LEETSPEAK_TRANSLATION))
    )
    return normalized, normalized != word and not _PLAIN_COMPOUND.fullmatch(word)
