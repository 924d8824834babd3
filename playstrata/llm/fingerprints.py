"""One-permutation MinHash document fingerprints, using only built-in Spark expressions.

Each word shingle is hashed once. The top bits of the hash select a bin, which keeps its minimum
hash (Li, Owen and Zhang, 2012). Empty bins are filled by optimal densification: each copies the
first non-empty bin in its own probe sequence (Shrivastava, 2017). Only a few low bits of each bin
are stored, and similarity estimates correct for random collisions (Li and König, 2010).

All computation is per row, so there is no shuffle and no hot key.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from playstrata.llm.columns import evaluate_once, text_or_empty

_HASHED_PROBES = 8


@dataclass(frozen=True)
class OnePermutationMinHash:
    """MinHash over ``shingle_words``-word shingles, with ``bins`` bins of ``bits`` bits each."""

    bins: int = 256
    bits: int = 4
    shingle_words: int = 5

    def __post_init__(self) -> None:
        are_powers_of_two = self.bins.bit_count() == 1 and self.bits in (1, 2, 4, 8, 16)
        if (
            not are_powers_of_two
            or self.bins * self.bits < 64
            or self.shingle_words < 1
        ):
            raise ValueError(
                "bins and bits must be powers of two that fill at least 64 bits"
            )

    def fingerprint(self, text: Column | str) -> Column:
        """Compute the fingerprint of the full text, packed into an array of 64-bit integers.

        Text is lowercased and split on ASCII whitespace. A text with fewer than ``shingle_words``
        words forms a single shingle, so null, empty and blank texts share a fingerprint. Identical
        texts always have the same fingerprint.
        """
        words = F.regexp_extract_all(F.lower(text_or_empty(text)), F.lit(r"\S+"), 0)
        hashes = F.sort_array(evaluate_once(words, self._shingle_hashes))
        return evaluate_once(evaluate_once(hashes, self._least_per_bin), self._packed)

    def likeness(self, left: Column | str, right: Column | str) -> Column:
        """Estimate the Jaccard similarity (0 to 1) of two shingle sets from their fingerprints.

        Returns 1 for identical fingerprints and null if either is null.
        """
        low_bit_mask = (2**64 - 1) // (2**self.bits - 1) if self.bits > 1 else -1

        def count_mismatches(acc: Column, xor_word: Column) -> Column:
            shifted = (
                F.shiftrightunsigned(xor_word, shift) for shift in range(self.bits)
            )
            mismatch_bits = reduce(lambda a, b: a.bitwiseOR(b), shifted)
            return acc + F.bit_count(mismatch_bits.bitwiseAND(low_bit_mask))

        xor_words = F.zip_with(left, right, lambda a, b: a.bitwiseXOR(b))
        baseline_mismatches = self.bins * (1 - 2.0**-self.bits)
        estimate = (
            1 - F.aggregate(xor_words, F.lit(0), count_mismatches) / baseline_mismatches
        )
        return evaluate_once(
            estimate, lambda value: F.when(value < 0, 0.0).otherwise(value)
        )

    def _shingle_hashes(self, words: Column) -> Column:
        def hash_shingle(start: Column) -> Column:
            next_words = (
                F.get(words, start + offset) for offset in range(1, self.shingle_words)
            )
            return F.shiftrightunsigned(F.xxhash64(F.get(words, start), *next_words), 1)

        last_start = F.greatest(F.size(words) - self.shingle_words, F.lit(0))
        return F.transform(F.sequence(F.lit(0), last_start), hash_shingle)

    def _bin(self, value: Column) -> Column:
        return F.shiftright(value, 64 - self.bins.bit_length())

    def _bins_since_previous(
        self, hashes: Column, value: Column, index: Column
    ) -> Column:
        return self._bin(value) - F.coalesce(
            self._bin(F.get(hashes, index - 1)), F.lit(-1)
        )

    def _least_per_bin(self, hashes: Column) -> Column:
        return F.filter(
            hashes, lambda value, i: self._bins_since_previous(hashes, value, i) > 0
        )

    def _slots(self, min_hashes: Column) -> Column:
        """Place each minimum hash at its bin index, padding the gaps with nulls."""

        def pad_with_nulls(value: Column, index: Column) -> Column:
            gap = (self._bins_since_previous(min_hashes, value, index) - 1).cast("int")
            return F.array_append(
                F.array_repeat(F.lit(None).cast("bigint"), gap), value
            )

        return F.flatten(F.transform(min_hashes, pad_with_nulls))

    def _densified(self, min_hashes: Column, slots: Column, bin_id: Column) -> Column:
        """Return the bin's hash, falling back to the first non-empty bin in its probe sequence.

        The sequence starts with a few hashed probes, then covers all bins in hash order. It always
        terminates and depends only on the bin ID, so similar texts are densified consistently.
        """
        probes = (F.hash(bin_id, F.lit(attempt)) for attempt in range(_HASHED_PROBES))
        probed_values = (
            F.get(slots, probe.bitwiseAND(self.bins - 1)) for probe in probes
        )
        ranked = F.transform(
            min_hashes,
            lambda value: F.struct(
                F.xxhash64(bin_id, self._bin(value)), value.alias("hash")
            ),
        )
        return F.coalesce(
            F.get(slots, bin_id), *probed_values, F.array_min(ranked)["hash"]
        )

    def _packed(self, min_hashes: Column) -> Column:
        bins_per_word = 64 // self.bits

        def pack_bins(slots: Column) -> Column:
            def append_bin(acc: Column, bin_id: Column) -> Column:
                # Rehash with the bin ID so bins that copy the same hash collide independently.
                value = F.xxhash64(self._densified(min_hashes, slots, bin_id), bin_id)
                return F.shiftleft(acc, self.bits).bitwiseOR(
                    value.bitwiseAND(2**self.bits - 1)
                )

            def pack_word(first_bin: Column) -> Column:
                bin_ids = F.sequence(first_bin, first_bin + (bins_per_word - 1))
                return F.aggregate(bin_ids, F.lit(0).cast("bigint"), append_bin)

            return F.transform(
                F.sequence(F.lit(0), F.lit(self.bins - 1), F.lit(bins_per_word)),
                pack_word,
            )

        return evaluate_once(self._slots(min_hashes), pack_bins)


def as_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as a lowercase hexadecimal string."""
    hex_words = F.transform(fingerprint, lambda word: F.lpad(F.hex(word), 16, "0"))
    return F.lower(F.array_join(hex_words, ""))
