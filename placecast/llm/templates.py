"""Text templates: token sequences in which numbers, units and names are masked with typed placeholders."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from placecast.llm import ragged
from placecast.llm.text import Words, hash_strings

# Numbers that are commonly spelled out.
NUMBER_WORDS = (
    "zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen "
    "eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen"
).split()

# Units of length, mass, volume, time, currency, etc. Plurals with a trailing "s" also match.
UNITS = (
    "mm cm m km meter metre centimeter centimetre kilometer kilometre inch inches ft foot feet yard mile "
    "mg g kg gram kilogram oz ounce lb pound ton tonne ml liter litre gallon "
    "sec second min minute hr hour day week month year "
    "dollar cent euro yen usd eur gbp percent degree mph watt volt kwh kb mb gb"
).split()

# Words whose capitalization indicates the start of a sentence rather than a name.
SENTENCE_OPENERS = (
    "the an this that these those each every all some no it he she we they you his her their there "
    "what which who when where why how if then and but or so after before in on at by for from of to with "
    "is are was were do does did can will find compute calculate solve write explain let given suppose"
).split()

# Each numeral, unit symbol or character of an unspaced script is its own token. Other non-letters are delimiters.
_TOKEN_SPLIT_PATTERN = (
    r"(\pN+(?:[.,]\pN+)*|[\p{Sc}%°\p{Han}\p{Hiragana}\p{Katakana}])|[^\pL\pM]"
)

# A window with fewer fixed (unmasked) words than this would match any numeric table or list of names.
_MIN_FIXED_WORDS = 2


class Templates:
    """Token hashes for a batch of texts, both unmasked (``literal``) and masked with placeholders.

    Case and punctuation are ignored, except that capitalization marks a name. Names cannot be detected in an
    uppercased or lowercased copy, so every window is also emitted with names unmasked. A window that is almost all
    placeholders cannot locate a copy and is only emitted unmasked; ``compare_aligned_tokens`` matches it as a template.
    """

    def __init__(self, texts: pa.Array):
        words = Words.of(texts)
        tokens = Words.of(
            pc.replace_substring_regex(
                pc.utf8_normalize(words.distinct, "NFKD"), _TOKEN_SPLIT_PATTERN, r" \1 "
            )
        )
        tokens_per_word = tokens.counts[words.ids]
        ids = tokens.ids[
            ragged.concat_ranges(tokens.bounds[words.ids], tokens_per_word)
        ]
        self.bounds = ragged.lengths_to_bounds(tokens_per_word)[words.bounds]
        self.literal, self._with_names, self._without_names = (
            hashes[ids] for hashes in _token_hashes(tokens.distinct)
        )

    @property
    def forms(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Token hashes in three forms: literal, with numbers and units masked, and with names also masked."""
        return self.literal, self._with_names, self._without_names

    def windows(
        self, starts: np.ndarray, size: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield starts and template hashes for the windows, then for name-masked variants of those with a name."""
        hashes = ragged.window_hashes(self._with_names, starts, size)
        fixed_counts = self._fixed_words(self._with_names, starts, size)
        if len(generic_windows := np.flatnonzero(fixed_counts < _MIN_FIXED_WORDS)):
            hashes[generic_windows] = ragged.window_hashes(
                self.literal, starts[generic_windows], size
            )
        yield starts, hashes

        non_name_counts = self._fixed_words(self._without_names, starts, size)
        name_window_starts = starts[
            (non_name_counts < fixed_counts) & (non_name_counts >= _MIN_FIXED_WORDS)
        ]
        yield name_window_starts, ragged.window_hashes(
            self._without_names, name_window_starts, size
        )

    def in_new_stretch(
        self, text_id: int, positions: np.ndarray, min_length: int
    ) -> np.ndarray:
        """Flag ``positions`` within the text's first occurrence of an n-gram of at least ``min_length`` tokens."""
        ngram_hashes = self.literal[self.bounds[text_id] : self.bounds[text_id + 1]]
        length = 1
        while length < min_length:
            if length >= len(ngram_hashes):
                return np.ones(len(positions), bool)
            ngram_hashes = (
                ragged.mix64(ngram_hashes[:-length], length) + ngram_hashes[length:]
            )
            length = 2 * length
        first_occurrences = (
            np.sort(np.unique(ngram_hashes, return_index=True)[1])
            + self.bounds[text_id]
        )
        return (
            positions
            - first_occurrences[
                np.searchsorted(first_occurrences, positions, side="right") - 1
            ]
            < length
        )

    def _fixed_words(
        self, template: np.ndarray, starts: np.ndarray, size: int
    ) -> np.ndarray:
        prefix_sums = ragged.lengths_to_bounds(template == self.literal)
        return (prefix_sums[size:] - prefix_sums[:-size])[starts]


def compare_aligned_tokens(
    originals: Sequence[np.ndarray],
    copies: Sequence[np.ndarray],
    bounds: np.ndarray,
    window: int,
) -> dict[str, np.ndarray]:
    """Compare pairs of non-empty, equal-length texts token by token. Both sides are passed as their ``forms``.

    For each pair, count the tokens ``covered`` by windows with matching templates, those ``anchored`` by matching
    windows with enough fixed words, how many of each are unchanged, and those in ``verbatim`` windows.
    A pair ``is_consistent`` if its covered tokens map one-to-one; ``first`` is the offset of the first covered token.
    """
    lengths = np.diff(bounds)
    pair_ids = ragged.segment_ids(bounds)
    window_sizes = np.minimum(lengths, window)
    starts = ragged.concat_ranges(bounds[:-1], lengths - window_sizes + 1)
    ends = starts + window_sizes[pair_ids[starts]]

    def count_per_window(mask: np.ndarray) -> np.ndarray:
        prefix_sums = ragged.lengths_to_bounds(mask)
        return prefix_sums[ends] - prefix_sums[starts]

    def to_token_mask(window_mask: np.ndarray) -> np.ndarray:
        n_starts, n_ends = (
            np.bincount(edges[window_mask], minlength=len(pair_ids) + 1)
            for edges in (starts, ends)
        )
        return np.cumsum(n_starts - n_ends)[:-1] > 0

    unchanged = originals[0] == copies[0]
    covered, anchored = np.zeros((2, len(pair_ids)), bool)
    for original, copy in zip(originals[1:], copies[1:], strict=True):
        is_match = count_per_window(original != copy) == 0
        covered |= to_token_mask(is_match)
        anchored |= to_token_mask(
            is_match & (count_per_window(original == originals[0]) >= _MIN_FIXED_WORDS)
        )

    def count_distinct(hashes: np.ndarray) -> np.ndarray:
        first_occurrences = np.unique(
            hashes[covered] + pair_ids[covered].view(np.uint64), return_index=True
        )[1]
        return np.bincount(pair_ids[covered][first_occurrences], minlength=len(lengths))

    mapping_counts = count_distinct(ragged.mix64(originals[0]) + copies[0])
    covered_positions = np.append(np.flatnonzero(covered), len(pair_ids))
    return {
        "first": covered_positions[np.searchsorted(covered_positions, bounds[:-1])]
        - bounds[:-1],
        "covered": ragged.sums(covered, bounds),
        "covered_unchanged": ragged.sums(covered & unchanged, bounds),
        "anchored": ragged.sums(anchored, bounds),
        "anchored_unchanged": ragged.sums(anchored & unchanged, bounds),
        "verbatim": ragged.sums(
            to_token_mask(count_per_window(~unchanged) == 0), bounds
        ),
        "is_consistent": np.minimum(
            count_distinct(originals[0]), count_distinct(copies[0])
        )
        == mapping_counts,
    }


def _token_hashes(tokens: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash each token in three forms: literal, with numbers and units masked, and with names also masked."""
    # Lowercasing alone is not enough: uppercasing merges the two Greek sigmas and expands the German sharp s to "SS".
    folded = pc.replace_substring(
        pc.replace_substring(pc.utf8_lower(tokens), "ς", "σ"), "ß", "ss"
    )

    def to_mask(condition: pa.Array) -> np.ndarray:
        return condition.to_numpy(zero_copy_only=False)

    def is_in(words: list[str]) -> np.ndarray:
        return to_mask(pc.is_in(folded, pa.array(words, folded.type)))

    is_number = to_mask(pc.match_substring_regex(tokens, r"^\pN")) | is_in(NUMBER_WORDS)
    is_unit = to_mask(pc.match_substring_regex(tokens, r"^[\p{Sc}%°]")) | is_in(
        UNITS + [f"{unit}s" for unit in UNITS]
    )
    is_capitalized = to_mask(pc.utf8_is_upper(pc.utf8_slice_codeunits(tokens, 0, 1)))
    is_name = (
        is_capitalized & ~to_mask(pc.utf8_is_upper(tokens)) & ~is_in(SENTENCE_OPENERS)
    )

    literal = hash_strings(folded)
    number, unit, name = hash_strings(pa.array(["<number>", "<unit>", "<name>"]))
    with_names = np.select([is_number, is_unit], [number, unit], literal)
    return (
        literal,
        with_names,
        np.select([is_number, is_unit, is_name], [number, unit, name], literal),
    )
