"""Fingerprint documents with Order MinHash (Marcais, DeBlasio, Pandey and Kingsford, 2019).

A text is a sequence of k-mers (runs of k words). Each k-mer is tagged with its occurrence number, which makes repeats
distinct. A signature selects the smallest few tagged k-mers under a random permutation, sorts them by position in the
text and hashes that tuple. Two texts match on a signature only if they share those k-mers in the same order, so
similarity decreases with edit distance, even when passages are only reordered.

All permutations come from one hash function: its values form a hash ring, and each signature starts at its own
offset. Each permutation is uniformly random, and a text needs two sorts regardless of the number of signatures.
The implementation uses only column expressions and requires no shuffle.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.columns import (
    to_positional_columns,
    count_below,
    restore_columns,
    text_or_empty,
)

# Thai, Lao, Myanmar, Khmer, Chinese and Japanese are written without spaces, so each character is treated as a word.
_UNSPACED_SCRIPT_CHARS = r"฀-໿က-႟ក-៿⺀-鿿"
_WORD_PATTERN = rf"[^\s{_UNSPACED_SCRIPT_CHARS}]+|\S"

_POSITION_BITS = 32
_POSITION_MASK = (1 << _POSITION_BITS) - 1


@dataclass(frozen=True)
class OrderMinHash:
    """An Order MinHash family. Fingerprints are only comparable within the same family.

    Attributes:
        kmer_words: Number of words per k-mer.
        tuple_size: Number of k-mers per signature. A value of 1 ignores order.
        n_signatures: Number of 32-bit signatures per fingerprint.
        seed: Seed for the random permutations.
    """

    kmer_words: int = 2
    tuple_size: int = 2
    n_signatures: int = 128
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.kmer_words, self.tuple_size, self.n_signatures) < 1:
            raise ValueError("kmer_words, tuple_size and n_signatures must be positive")

    @property
    def origins(self) -> list[int]:
        """The starting offset of each signature on the signed 64-bit hash ring."""
        return [
            ((index << _POSITION_BITS) // self.n_signatures << _POSITION_BITS)
            - (1 << 63)
            for index in range(self.n_signatures)
        ]

    def fingerprint(self, text: Column) -> Column:
        """Compute the array of signatures for a text.

        A text shorter than a k-mer is treated as one k-mer, and tuples repeat k-mers when there are too few. Null,
        empty and blank texts have the same fingerprint.
        """
        words = F.regexp_extract_all(
            F.coalesce(text, F.lit("")), F.lit(_WORD_PATTERN), 0
        )
        kmers = F.sort_array(_evaluate_once(words, self._kmers))
        ring = F.sort_array(_evaluate_once(kmers, self._numbered))
        origins = F.lit(np.array(self.origins, np.int64))
        return _evaluate_once(
            ring,
            lambda entries: F.transform(
                origins, lambda origin: self._signature(entries, origin)
            ),
        )

    def _kmers(self, words: Column) -> Column:
        starts = F.sequence(
            F.lit(0), F.greatest(F.size(words) - self.kmer_words, F.lit(0))
        )
        return F.transform(
            starts,
            lambda start: _pack_entry(
                F.xxhash64(
                    *(F.get(words, start + offset) for offset in range(self.kmer_words))
                ),
                start,
            ),
        )

    def _numbered(self, kmers: Column) -> Column:
        """Rehash each sorted k-mer with its occurrence number, its index within a run of equal k-mers."""

        def rehash_run(start: Column, end: Column) -> Column:
            return F.transform(
                F.slice(kmers, start + 1, end - start),
                lambda kmer, occurrence: _pack_entry(
                    F.xxhash64(_unpack_hash(kmer), occurrence, F.lit(self.seed)),
                    _unpack_position(kmer),
                ),
            )

        indices = F.sequence(F.lit(0), F.size(kmers))
        run_boundaries = F.filter(
            indices,
            lambda i: ~_unpack_hash(F.get(kmers, i)).eqNullSafe(
                _unpack_hash(F.get(kmers, i - 1))
            ),
        )
        return _evaluate_once(
            run_boundaries,
            lambda bounds: F.flatten(
                F.transform(
                    F.slice(bounds, 2, F.size(bounds)),
                    lambda end, run_index: rehash_run(bounds[run_index], end),
                )
            ),
        )

    def _signature(self, ring: Column, origin: Column) -> Column:
        def hash_tuple(start: Column) -> Column:
            min_entries = [
                ring[(start + offset) % F.size(ring)]
                for offset in range(self.tuple_size)
            ]
            position_keyed = [
                F.shiftleft(entry, _POSITION_BITS).bitwiseOR(_unpack_hash(entry))
                for entry in min_entries
            ]
            return F.hash(
                F.transform(
                    F.sort_array(F.array(*position_keyed)),
                    lambda kmer: kmer.bitwiseAND(_POSITION_MASK),
                )
            )

        return _evaluate_once(count_below(ring, origin), hash_tuple)


def fingerprint_documents(
    docs: DataFrame, family: OrderMinHash = OrderMinHash(), text_col: str = "text"
) -> DataFrame:
    """Add or replace the ``fingerprint`` column. The fingerprint depends only on the text."""
    fingerprint = family.fingerprint(text_or_empty(text_col)).alias("fingerprint")
    return docs.select(*to_positional_columns(docs), fingerprint).select(
        *restore_columns(docs, "fingerprint")
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of signatures that match between two fingerprints, from 0 to 1."""
    return F.size(
        F.filter(
            F.zip_with(left, right, lambda x, y: x == y), lambda is_match: is_match
        )
    ) / F.size(left)


def as_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as a string with eight lowercase hex digits per signature."""
    digits = F.transform(
        fingerprint,
        lambda signature: F.lpad(F.hex(signature.bitwiseAND(_POSITION_MASK)), 8, "0"),
    )
    return F.lower(F.array_join(digits, ""))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Pass ``value`` to ``func`` as a lambda variable, so Spark does not re-evaluate it for each array element."""
    return F.transform(F.array(value), lambda bound_value: func(bound_value))[0]


def _pack_entry(kmer_hash: Column, position: Column) -> Column:
    """Pack a k-mer into a long that sorts by hash: hash in the high 32 bits, text position in the low 32 bits."""
    return kmer_hash.bitwiseAND(~_POSITION_MASK).bitwiseOR(position)


def _unpack_hash(entry: Column) -> Column:
    return F.shiftrightunsigned(entry, _POSITION_BITS)


def _unpack_position(entry: Column) -> Column:
    return entry.bitwiseAND(_POSITION_MASK)
